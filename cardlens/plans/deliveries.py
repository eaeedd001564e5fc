"""End-to-end pipeline that builds the category report and the graph from client, user, card and lookup files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from cardlens.functions.columns import or_zero
from cardlens.functions.money import total
from cardlens.graph.model import PaymentGraph, write_graph, vertex_id
from cardlens.operators.ranks import last_per_key
from cardlens.plans.categories import run_spend_by_category
from cardlens.sources.client_files import parse_and_materialize, get_rejected_records
from cardlens.sources.flat_files import load_cards, load_users
from cardlens.sources.lookup_files import load_lookup_folder
from cardlens.sources.schemas import PAYMENT_COLUMNS
from cardlens.sources.whole_files import read_whole_files
from cardlens.storage.scratch import discard
from cardlens.storage.store import Store

KEY = ["transaction_id"]
RECORD_ORDER = ["file_path", "line"]


def write_latest_records(files: DataFrame, store: Store) -> None:
    """Write deduplicated valid records to `transactions` and rejected input to `quarantine`.

    The last valid record for each transaction ID is kept, ordered by file path and line number.
    """
    parsed_lines = parse_and_materialize(files)
    valid_records = parsed_lines.filter("is_good").select(
        *KEY, *PAYMENT_COLUMNS, *RECORD_ORDER
    )
    with store.commit() as commit:
        commit.replace(
            "transactions", last_per_key(valid_records, KEY, RECORD_ORDER), key=KEY
        )
        commit.replace("quarantine", get_rejected_records(parsed_lines))
    discard(parsed_lines)


def join_report_with_graph(report: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each MCC's card count, distinct owner count and total edge amount from the graph to the category report."""
    owners = edges.filter(col("etype") == "owns").select(
        col("dst").alias("src"), col("src").alias("owner")
    )
    graph_totals = (
        edges.filter(col("etype") == "spent_in")
        .join(owners, "src", "left")
        .groupBy("dst")
        .agg(
            count("*").alias("n_cards"),
            count_distinct("owner").alias("n_owners"),
            total("amount").alias("sum"),
        )
    )
    joined = report.join(
        graph_totals, vertex_id("category", "mcc") == col("dst"), "left"
    )
    return joined.select(
        *report.columns,
        or_zero("n_cards"),
        or_zero("n_owners"),
        or_zero("sum").alias("edge_amount"),
    )


def files_to_report_and_graph(
    spark: SparkSession,
    client_files: str | DataFrame,
    *,
    users: str,
    cards: str,
    lookup: str,
    output: str | None = None,
) -> DataFrame:
    """Load per-client, user, card and lookup files, write the category report and the graph, and join them by MCC.

    `client_files` is a directory or a DataFrame of files. The loaded tables are also persisted, so the store can be
    the source of any other job. A rejected lookup file aborts the run before the report and the graph are replaced.
    """
    output = Store(spark, output).path
    if (
        rejected_file := load_lookup_folder(spark, lookup, output=output)
        .dropna(subset="error")
        .first()
    ):
        raise ValueError(
            f"The lookup file {rejected_file.file_path} was refused: {rejected_file.error}."
        )
    load_users(spark, users, output=output)
    load_cards(spark, cards, output=output)
    files = (
        read_whole_files(spark, client_files)
        if isinstance(client_files, str)
        else client_files
    )
    write_latest_records(files, Store(spark, output))
    report = run_spend_by_category(spark, output, output=output)
    store = Store(spark, output)
    write_graph(PaymentGraph.load(spark, output, attributes=True), store)
    return join_report_with_graph(report, store.read("edges"))
