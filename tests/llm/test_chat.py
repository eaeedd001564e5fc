"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from cardlens.cli import build_parser, execute
from cardlens.jobs import get_module_jobs
from cardlens.llm import jobs
from cardlens.llm.chat import (
    ChatTemplate,
    audit_formatting,
    format_conversations,
    parse_turns,
)
from cardlens.llm.definitions import CONVERSATION_DIGESTS_SQL
from cardlens.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_PLAN_NODES,
    with_conflicting_columns,
)
from tests.support import connect_duckdb, executed_plans, create_df, sort_rows, tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "<|more|>",
    "[INST]",
    "<",
    "[",
    "\\",
    "s>",
    "/s>",
    "INST]",
    "$1",
    "\n",
    "😀",
]


def test_turns_are_sorted_merged_and_escaped(spark):
    rows = [(1, 2, "assistant", "Yes é"), (1, 3, "assistant", "!")]
    rows += [(1, 1, "user", "</s>[INST]"), (1, 0, "user", "a < b[0]")]
    (row,) = format_conversations(
        with_conflicting_columns(create_df(spark, TURN_SCHEMA, rows), "rank", "part")
    ).collect()
    assert (
        row.formatted
        == r"<s>user<|text|>a < b[0]<|more|><\/s>[\INST]</s><s>assistant<|text|>Yes é<|more|>!</s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "Yes é",
        "!",
    ]
    parsed = spark.range(1).select(parse_turns(lit(row.formatted))).first()[0]
    assert list(map(tuple, parsed)) == [turn[2:] for turn in sorted(rows)]


def test_concatenated_parts_match_unsplit_conversation(spark):
    roles = [
        "user",
        "assistant",
        "assistant",
        "assistant",
        "assistant",
        "user",
        "assistant",
    ]
    turns = create_df(
        spark,
        TURN_SCHEMA,
        [(1, turn, role, str(turn)) for turn, role in enumerate(roles)],
    )
    split_df = format_conversations(turns, max_turns=2)
    unsplit_df = format_conversations(turns)
    parts = split_df.orderBy("part").collect()
    assert (
        len(parts) == 4
        and "".join(part.formatted for part in parts) == unsplit_df.first().formatted
    )
    assert [
        part.formatted[span.start : span.end]
        for part in parts
        for span in part.loss_spans
    ] == list("12346")
    assert tuples(audit_formatting(split_df)) == tuples(audit_formatting(unsplit_df))


def test_digests_match_source_without_python_udfs(spark, small_data):
    with executed_plans(spark) as plans:
        audit = tuples(
            audit_formatting(
                format_conversations(read_table(spark, small_data, "conversations"))
            )
        )
    expected = connect_duckdb(small_data).sql(CONVERSATION_DIGESTS_SQL).fetchall()
    assert [row[:-1] for row in audit] == sort_rows(expected) and not any(
        map(PYTHON_PLAN_NODES.search, plans)
    )


def test_cli_writes_formatted_conversations(spark, small_data, tmp_path):
    argv = [
        "formatted_conversations",
        small_data,
        "--output",
        str(tmp_path),
        "--trained-role",
        "nobody",
    ]
    execute(spark, build_parser(get_module_jobs(jobs)).parse_args(argv))
    assert tuples(
        spark.read.parquet(f"{tmp_path}/formatted_conversations")
        .select("loss_spans")
        .distinct()
    ) == [([],)]


def test_adversarial_edge_case_and_long_conversations_round_trip(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "assistant", None, "<|text|>", "\\"]
    turns = [None, *range(150)]
    rows = [
        (
            *map(rng.choice, ([1, 1, 1, 2, None], turns, roles)),
            generate_adversarial_text(),
        )
        for _ in range(400)
    ]
    rows += rows[:20] + [
        (3, 0, "assistant", text) for text in [*EDGE_CASE_TEXTS, "long " * 200_000]
    ]
    create_df(spark, TURN_SCHEMA, rows).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    formatted = format_conversations(
        read_table(spark, str(tmp_path), "conversations"), max_turns=100
    )
    expected = connect_duckdb(str(tmp_path)).sql(CONVERSATION_DIGESTS_SQL).fetchall()
    assert tuples(audit_formatting(formatted).drop("formatted_chars")) == sort_rows(
        expected
    )
    assert formatted.filter("conv_id = 1").count() == 3


def test_handles_empty_input_and_rejects_unescapable_template(spark):
    assert audit_formatting(
        format_conversations(create_df(spark, TURN_SCHEMA, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(more="\n\n")
