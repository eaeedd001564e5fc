import subprocess
import sys
from datetime import date
from fractions import Fraction
from pathlib import Path

import pytest

import cardlens
from cardlens.cli import build_parser, execute
from cardlens.plans.deliveries import files_to_report_and_graph
from cardlens.sources.client_files import EXPECTED_HEADER
from cardlens.sources.schemas import SCHEMAS
from cardlens.storage.store import Store
from tests.support import tuples


@pytest.mark.parametrize(
    ("words", "name", "value"),
    [
        (["rfm_scores", "d", "--as-of", "2019-07-01"], "as_of", date(2019, 7, 1)),
        (
            ["read_selected_clients", "d", "--client-ids", "3", "-1"],
            "client_ids",
            [3, -1],
        ),
        (
            ["shared_merchant_pairs", "d", "--min-jaccard", "1/3"],
            "min_jaccard",
            Fraction(1, 3),
        ),
        (["write_transactions", "d", "--replace"], "replace", True),
        (["stream_card_bursts", "d", "--files-per-batch", "2"], "files_per_batch", 2),
        (
            ["load_cards", "d", "--rename", '{"id": "card_id"}'],
            "rename",
            {"id": "card_id"},
        ),
    ],
)
def test_options_are_parsed_by_type(words, name, value):
    assert getattr(build_parser().parse_args(words), name) == value


def test_jobs_share_one_store(spark, small_data, tmp_path, capsys):
    for job, *options in (
        ["top_categories", "--k", "1"],
        ["user_segments", "--dimensions", "birth_month"],
    ):
        execute(
            spark,
            build_parser().parse_args(
                [job, small_data, "--output", str(tmp_path), *options]
            ),
        )
    store = Store(spark, str(tmp_path))
    assert tuples(store.read("top_categories").select("rank").distinct()) == [(1,)]
    assert store.read("user_segments").columns[:2] == ["gid", "birth_month"]
    assert "income_sum" in capsys.readouterr().out


@pytest.fixture
def delivered(tmp_path) -> dict[str, str]:
    """Write synthetic files for the four input types. Transaction 1 is redelivered with a different amount."""
    contents = {
        "users": (
            "users.csv",
            f"{','.join(SCHEMAS['user_data'].names)}\n1{',' * 13}\n",
        ),
        "cards": (
            "cards.csv",
            f"{','.join(SCHEMAS['card_data'].names)}\n7,1,,,\n8,2,,,\n",
        ),
        "lookup": ("codes.json", '{"0742": "Vets", "0743": "Wine"}'),
        "first": (
            "in/a/client_1_transactions_data.csv",
            f"{EXPECTED_HEADER}\n1,7,,$1,0742\n2,8,,$2,0742\n3,9,,$4,0742\nbad",
        ),
        "again": (
            "in/b/client_1_transactions_data.csv",
            f"{EXPECTED_HEADER}\n1,7,,$8,0742\n4,7,,$16,9999",
        ),
    }
    for name, content in contents.values():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    return {kind: str(tmp_path / name) for kind, (name, _) in contents.items()} | {
        "clients": str(tmp_path / "in")
    }


def test_jobs_read_loader_output(spark, delivered, tmp_path):
    output_dir = str(tmp_path / "out")
    for job, source in (
        ("load_users", delivered["users"]),
        ("load_cards", delivered["cards"]),
        ("load_lookup_folder", delivered["lookup"]),
        ("load_client_folder", delivered["clients"]),
        ("spend_by_category", output_dir),
        ("build_graph_store", output_dir),
    ):
        execute(
            spark,
            build_parser().parse_args(
                [job, source, "--output", output_dir, "--show", "0"]
            ),
        )
    report = spark.read.parquet(f"{output_dir}/spend_by_category")
    assert tuples(report) == [("0742", "Vets", 3, 1, 14), ("9999", None, 1, 1, 16)]
    edges = tuples(
        spark.read.parquet(f"{output_dir}/edges").select("src", "dst", "amount")
    )
    assert edges == [
        ("card:7", "category:0742", 8),
        ("card:8", "category:0742", 2),
        ("user:1", "card:7", None),
    ]


def test_files_to_report_and_graph_is_idempotent(spark, delivered, tmp_path):
    paths = {kind: delivered[kind] for kind in ("users", "cards", "lookup")} | {
        "output": str(tmp_path / "out")
    }
    options = [f"--{kind}={path}" for kind, path in paths.items()]
    execute(
        spark,
        build_parser().parse_args(
            ["files_to_report_and_graph", delivered["clients"], *options]
        ),
    )
    result_df = files_to_report_and_graph(spark, delivered["clients"], **paths)
    assert tuples(result_df) == [
        ("0742", "Vets", 3, 1, 14, 2, 1, 10),
        ("9999", None, 1, 1, 16, 0, 0, 0),
    ]
    assert tuples(Store(spark, paths["output"]).read("quarantine").select("text")) == [
        ("bad",)
    ]


@pytest.mark.parametrize("name", ["recommend_categories", "infer_missing_category"])
def test_job_runs_in_fresh_process_from_another_directory(small_data, tmp_path, name):
    """Only the driver process can import the package here, and it runs no linear algebra before the job."""
    package_parent = str(Path(cardlens.__file__).parents[1])
    script = f"import sys; sys.path.insert(0, {package_parent!r}); from cardlens.cli import main; main()"
    command = [sys.executable, "-c", script, name, small_data, "--show", "2"]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=240, check=True
    )
    assert "only showing top 2 rows" in result.stdout
