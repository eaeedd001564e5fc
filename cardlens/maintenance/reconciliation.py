"""Reconcile row counts and amounts across raw, corrected and clean transactions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cardlens.functions.activity import volume
from cardlens.functions.dates import trunc_to_month
from cardlens.functions.money import total
from cardlens.maintenance.fixes import FIX_ORDER, TRANSACTION_KEY
from cardlens.operators.ranks import last_per_key
from cardlens.plans.quality import write_curated_tables, with_status
from cardlens.sources.datasets import Datasets
from cardlens.sources.schemas import PAYMENT_COLUMNS
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import Store

REPORT_TABLE = "monthly_reconciliation"


def monthly_totals(sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_<set>` and `<set>_amount` for each transaction set, per `month` and `mcc` present in any of them."""
    month = trunc_to_month("ts").alias("month")
    labeled_dfs = [
        df.select(month, "mcc", "amount", lit(name).alias("set"))
        for name, df in sets.items()
    ]
    totals_by_set = (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("month", "mcc", "set")
        .agg(*volume())
    )

    def pivot_aggs(name: str) -> list[Column]:
        count, amount = (
            when(col("set") == name, col(measure)).otherwise(0)
            for measure in ("n_tx", "net_amount")
        )
        return [F.sum(count).alias(f"n_{name}"), total(amount).alias(f"{name}_amount")]

    return totals_by_set.groupBy("month", "mcc").agg(
        *[column for name in sets for column in pivot_aggs(name)]
    )


def find_unbalanced_rows(report: DataFrame) -> DataFrame:
    """Return the rows where `raw - removed + added != quarantined + clean`, by count or by amount."""

    def is_unbalanced(column_template: str) -> Column:
        names = ("raw", "removed", "added", "quarantined", "clean")
        raw, removed, added, quarantined, clean = (
            col(column_template.format(name)) for name in names
        )
        return raw - removed + added != quarantined + clean

    return report.filter(is_unbalanced("n_{}") | is_unbalanced("{}_amount"))


def run_reconcile_monthly_spend(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Correct and curate the transactions, and write a monthly report of what each step removed, added or quarantined.

    The corrected `transactions`, `clean`, `quarantine` and the report are replaced atomically, and only if they balance.
    """
    datasets = Datasets(spark, data)
    store = Store(spark, output)
    raw = materialize(datasets.transactions(*PAYMENT_COLUMNS))
    fixes = materialize(
        last_per_key(datasets.typed("transaction_fixes"), TRANSACTION_KEY, FIX_ORDER)
    )
    removed = raw.join(fixes, TRANSACTION_KEY, "left_semi")
    added = fixes.filter(~col("voided")).select(*raw.columns)
    with store.commit() as commit:
        commit.replace(
            "transactions",
            raw.join(fixes, TRANSACTION_KEY, "left_anti").union(added),
            key=TRANSACTION_KEY,
        )
        validated = with_status(
            commit.read("transactions"),
            datasets.cards("client_id"),
            datasets.user_ids(),
        )
        write_curated_tables(commit, validated, raw.columns, validated.columns)
        curated_tables = {
            "quarantined": commit.read("quarantine"),
            "clean": commit.read("clean"),
        }
        commit.replace(
            REPORT_TABLE,
            monthly_totals(
                {"raw": raw, "removed": removed, "added": added} | curated_tables
            ),
        )
        if row := find_unbalanced_rows(commit.read(REPORT_TABLE)).first():
            raise RuntimeError(
                f"The totals do not balance; nothing was committed: {row}"
            )
    discard(raw, fixes)
    return store.read(REPORT_TABLE)
