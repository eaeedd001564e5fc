"""Tests for raw file ingestion and client-partitioned transaction storage. The malformed files are synthetic."""

import math
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardlens.session import preferring
from cardlens.sources.client_files import EXPECTED_HEADER, load_client_folder
from cardlens.sources.client_store import (
    read_clients,
    run_read_selected_clients,
    run_write_transactions,
)
from cardlens.sources.datasets import Datasets
from cardlens.sources.flat_files import (
    load_cards,
    load_client_datasets,
    load_users,
    write_files,
)
from cardlens.sources.lookup_files import load_lookup_folder
from cardlens.sources.schemas import SCHEMAS
from cardlens.storage.store import Store
from cardlens.streaming.files import stream_client_folder
from tests.support import assert_same_rows, at, make_datasets, tuples


def write_text_file(folder: Path, name: str, text: str) -> str:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_profiles_round_trip_in_every_format(
    spark, awkward_data, tmp_path, file_format
):
    strings = [
        "a\r\nb",
        "a\rb",
        "\n",
        '"',
        '""',
        "\\",
        'a\\"',
        "#hash",
        " ,",
        "null",
        "\\N",
        "x" * 5000,
        "😀\t",
    ]
    extra_rows = [{"address": text, "longitude": -math.inf} for text in strings] + [{}]
    users_df = (
        Datasets(spark, awkward_data)
        .raw("user_data")
        .union(spark.createDataFrame(extra_rows, SCHEMAS["user_data"]))
    )
    write_files(users_df.repartition(3), str(tmp_path / "files"), file_format)
    loaded_df = load_users(spark, str(tmp_path / "files"), file_format=file_format)
    assert loaded_df.schema == SCHEMAS["user_data"]
    assert_same_rows(
        tuples(loaded_df),
        [[None if value == "" else value for value in row] for row in tuples(users_df)],
    )


@pytest.mark.parametrize("start", ["current_age,id", "user,current_age"])
def test_rejects_profile_header_with_wrong_column_names_or_order(
    spark, tmp_path, start
):
    header = ",".join([start, *SCHEMAS["user_data"].names[2:]])
    with pytest.raises(Exception, match="header"):
        load_users(
            spark,
            write_text_file(tmp_path / "in", "users.csv", f"{header}\n1,2{',' * 12}\n"),
            output=str(tmp_path / "out"),
        )
    assert "users" not in Store(spark, str(tmp_path / "out"))


def test_load_cards_renames_and_validates_columns(spark, tmp_path):
    input_dir = write_text_file(
        tmp_path, "cards.csv", 'id,owner,colour\n1,5000000000," red, dark"\n2,,\n'
    )
    schema = "id bigint, owner bigint, colour string"
    column_mapping = {"id": "card_id", "owner": "client_id"}
    cards_df = load_cards(spark, input_dir, schema=schema, rename=column_mapping)
    assert cards_df.columns == ["card_id", "client_id", "colour"]
    assert tuples(cards_df) == [(1, 5_000_000_000, " red, dark"), (2, None, None)]
    with pytest.raises(ValueError, match="client_id"):
        load_cards(spark, input_dir, schema=schema, rename={"id": "card_id"})
    with pytest.raises(Exception, match="header"):
        load_cards(
            spark,
            input_dir,
            schema="owner bigint, id bigint, colour string",
            rename=column_mapping,
        )


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_rejects_files_missing_key_columns(spark, tmp_path, file_format):
    path = str(tmp_path / "my files" / "client_1_transactions_data")
    write_files(
        spark.sql("SELECT 1L AS no, CAST(NULL AS BIGINT) AS owner"), path, file_format
    )
    for loader, source, missing_columns in (
        (load_cards, path, "card_id and client_id"),
        (load_users, path, "id"),
        (load_client_datasets, str(tmp_path / "my files"), "transaction_id"),
    ):
        with pytest.raises(ValueError, match=f"lacks {missing_columns}"):
            loader(spark, source, file_format=file_format)
    cards_df = load_cards(
        spark,
        path,
        file_format=file_format,
        rename={"no": "card_id", "owner": "client_id"},
    )
    assert tuples(cards_df.select("card_id", "client_id")) == [(1, None)]


def test_detects_parquet_file_missing_key_column_among_files_with_null_keys(
    spark, tmp_path
):
    cards_df = spark.range(12, numPartitions=12).selectExpr(
        "id AS card_id", "CAST(NULL AS BIGINT) AS client_id"
    )
    cards_df.write.parquet(str(tmp_path / "ownerless"))
    assert load_cards(spark, f"{tmp_path}/*", file_format="parquet").count() == 12
    cards_df.limit(1).drop("client_id").write.parquet(str(tmp_path / "short"))
    with pytest.raises(ValueError, match=r"/short/part-\S+ lacks client_id\."):
        load_cards(spark, f"{tmp_path}/*", file_format="parquet")


def test_load_lookup_folder_parses_valid_files_and_flags_invalid_ones(spark, tmp_path):
    write_text_file(
        tmp_path / "in",
        "a b+c/codes.json",
        '{\r\n "0742": "Vets",\r\n "0743": "Vets"\r\n}',
    )
    write_text_file(tmp_path / "in", "cut.json", '{"0742": "Ve')
    write_text_file(tmp_path / "in", "empty.json", "")
    input_dir = write_text_file(tmp_path / "in", "twice.json", '{"1": "a", "1": "a"}')
    rows = tuples(load_lookup_folder(spark, input_dir, output=str(tmp_path / "out")))
    assert [(path.split("/in/")[1], *rest) for path, *rest in rows] == [
        ("a b+c/codes.json", "0742", "Vets", None),
        ("a b+c/codes.json", "0743", "Vets", None),
        ("cut.json", None, None, "malformed"),
        ("empty.json", None, None, "malformed"),
        ("twice.json", None, None, "repeated_code"),
    ]
    assert Store(spark, str(tmp_path / "out")).read("categories").count() == 2


def test_load_client_folder_quarantines_invalid_files_and_records(spark, tmp_path):
    csv_text = f'{EXPECTED_HEADER}\r\n1,2,2020-02-01 10:00:00,"$1,000.50",0742\r\n\r\n2,2,yesterday,$1,0742\r\n3,,,n/a,'
    write_text_file(
        tmp_path / "in", "batch_1/client_010_transactions_data.csv", csv_text
    )
    write_text_file(
        tmp_path / "in",
        "batch_1/client_2_transactions_data.csv",
        "card_id,transaction_id,ts,amount,mcc\n2,9,,,\n",
    )
    write_text_file(tmp_path / "in", "batch 2/client_3_transactions_data.csv", "")
    input_dir = write_text_file(
        tmp_path / "in", "client_x_transactions_data.csv", csv_text
    )
    loaded_df = load_client_folder(spark, input_dir, output=str(tmp_path / "out"))
    assert tuples(loaded_df.drop("file_path")) == [
        (10, 1, 2, at("2020-02-01 10:00"), Decimal("1000.50"), "0742"),
        (10, 3, None, None, None, None),
    ]
    assert tuples(
        Store(spark, str(tmp_path / "out")).read("quarantine").drop("file_path")
    ) == [
        (1, "bad_header", "card_id,transaction_id,ts,amount,mcc"),
        (1, "empty", ""),
        (4, "bad_record", "2,2,yesterday,$1,0742"),
    ]


def test_load_client_datasets_reads_only_requested_files_and_folders(spark, tmp_path):
    write_text_file(
        tmp_path,
        "client_1_transactions_data.json",
        '{"no": 5, "amount": "$1,000", "ts": "2020-02-01T10:00:00"}',
    )
    write_text_file(
        tmp_path, "client_10_transactions_data/part-0.json", '{"no": 6, "mcc": "0742"}'
    )
    write_text_file(tmp_path, "client_x_transactions_data.json", "damaged")
    input_dir = write_text_file(tmp_path, "client_11_transactions_data.json", "damaged")
    schema = "no bigint, card_id bigint, ts timestamp_ntz, amount string, mcc string"
    options = {
        "file_format": "json",
        "schema": schema,
        "rename": {"no": "transaction_id"},
    }
    loaded_df = load_client_datasets(
        spark, input_dir, client_ids=[1, 10, 555], **options
    )
    assert tuples(loaded_df) == [
        (5, None, at("2020-02-01 10:00"), 1000, None, 1),
        (6, None, None, None, "0742", 10),
    ]
    with pytest.raises(Exception, match="client_11"):
        load_client_datasets(spark, input_dir, **options)


def test_stream_client_folder_upserts_latest_delivery(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    (tmp_path / "in").mkdir()
    assert stream_client_folder(
        spark, str(tmp_path / "in"), output=output_dir
    ).isEmpty()
    write_text_file(tmp_path / "in", "b/client_2_transactions_data.csv", "")
    input_dir = write_text_file(
        tmp_path / "in",
        "b/client_1_transactions_data.csv",
        f"{EXPECTED_HEADER}\n1,,,$1,\n2,,,$2,\nbad\n",
    )
    stream_client_folder(spark, input_dir, output=output_dir)
    write_text_file(
        tmp_path / "in",
        "a/client_1_transactions_data.csv",
        f"{EXPECTED_HEADER}\n1,,,$9,\n",
    )
    current_df = stream_client_folder(spark, input_dir, output=output_dir)
    assert tuples(current_df.select("transaction_id", "amount")) == [(1, 9), (2, 2)]
    assert tuples(Store(spark, output_dir).read("quarantine").select("error")) == [
        ("bad_record",),
        ("empty",),
    ]


def test_write_transactions_partitions_by_client_and_overwrites_only_on_request(
    spark, awkward_data, tmp_path
):
    write_summary = tuples(
        run_write_transactions(spark, awkward_data, output=str(tmp_path))
    )
    row_counts = {
        folder.name: pq.read_table(folder).num_rows
        for folder in tmp_path.glob("transactions/client_id=*")
    }
    assert row_counts == {
        f"client_id={client}": n_tx for client, n_tx, *_ in write_summary
    }
    with pytest.raises(FileExistsError):
        run_write_transactions(spark, awkward_data, output=str(tmp_path))
    assert (
        tuples(
            run_write_transactions(
                spark, awkward_data, output=str(tmp_path), replace=True
            )
        )
        == write_summary
    )
    assert tuples(
        read_clients(Store(spark, str(tmp_path)), [1, 1, 555])
        .select("client_id")
        .distinct()
    ) == [(1,)]


def test_client_partitions_round_trip_without_partition_listing(
    spark, tmp_path, as_if_large
):
    clients = [2**40] * 200 + [None, *range(-1, 40)]
    common_fields = {
        "ts": at("1500-03-10 02:30:00.000001"),
        "amount": "$1.25",
        "memo": "café",
    }
    rows = [
        {"transaction_id": i, "client_id": client} | common_fields
        for i, client in enumerate(clients)
    ]
    data_dir = make_datasets(tmp_path / "data", transactions_data=rows)
    output_dir = tmp_path / "by client"
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        summary_df = run_write_transactions(spark, data_dir, output=str(output_dir))
    assert not [file for file in summary_df.inputFiles() if "client_id=" in file]
    assert dict(tuples(summary_df.select("client_id", "n_tx"))) == {
        client: clients.count(client) for client in clients
    }
    assert len(list(output_dir.glob(f"transactions/client_id={2**40}/*.parquet"))) > 1
    store = Store(spark, str(output_dir))
    expected_df = Datasets(spark, data_dir).transactions()
    for stored_df in (read_clients(store), store.read("transactions")):
        assert stored_df.dtypes == expected_df.dtypes and tuples(stored_df) == tuples(
            expected_df
        )


def test_read_selected_clients_prunes_other_buckets(spark, awkward_data, tmp_path):
    def read_history():
        return tuples(
            run_read_selected_clients(
                spark, awkward_data, client_ids=[-1], output=str(tmp_path), buckets=5
            )
        )

    history = read_history()
    other_files = [
        file
        for file in tmp_path.glob("transactions/*/*.parquet")
        if file.parent.name != "client_bucket=4"
    ]
    for file in other_files:
        file.write_bytes(b"made unreadable for the test")
    assert other_files and history and read_history() == history
