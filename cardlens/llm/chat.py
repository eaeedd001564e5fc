"""Format conversations for fine-tuning using only native Spark expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are merged into a block,
and the blocks are concatenated:

    <s>user<|text|>Hello<|more|>Anyone there?</s><s>assistant<|text|>Yes.</s>

Control tokens inside a text or role are escaped with a backslash after their first character. This prevents turn
injection and lets the turns be parsed back exactly. The text is otherwise unchanged.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    length,
    lit,
    max_by,
    min_by,
    overlay,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from cardlens.llm.arrays import let, exclusive_scan
from cardlens.llm.tables import whole_text
from cardlens.operators.sequences import (
    with_window_measures,
    lead_value,
    previous,
    running_sum,
)

MAX_TURNS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens that open a block, end its role, separate its turns and close it, plus reserved tokens to escape.

    Each token must have the form `<...>` or `[...]`, with no brackets or backslashes inside.
    """

    begin: str = "<s>"
    text: str = "<|text|>"
    more: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        tokens = self._controls()
        if len(set(tokens)) < len(tokens) or not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", t) for t in tokens
        ):
            raise ValueError(
                "Control strings must differ and have the form <...> or [...]."
            )

    def escape(self, text: Column) -> Column:
        """Insert a backslash into every control token, including tokens that are already escaped."""
        return regexp_replace(text, self._opening(r"\\*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove one backslash from every escaped control token. Inverse of `escape`."""
        return regexp_replace(text, "(" + self._opening(r"\\++") + r")\\", "$1")

    def _controls(self) -> tuple[str, ...]:
        return (self.begin, self.text, self.more, self.end, *self.reserved)

    def _opening(self, escape_regex: str) -> str:
        """Build a regex for a control token's first character when followed by `escape_regex` and the token's rest."""
        tails = "|".join(
            f"(?<={_quote_regex(t[0])}){escape_regex}{_quote_regex(t[1:])}"
            for t in self._controls()
        )
        return rf"[<\[](?={tails})"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Return the `formatted` text and the `loss_spans` covering `trained_role` texts, per `conv_id` and `part`.

    Spans have a `start` and an exclusive `end`, in code points. Conversations longer than `max_turns` continue in
    parts 1, 2 and so on, so that no task has to hold a whole conversation. Concatenating the parts gives the full
    text, and spans are relative to the start of their part. If a part starts mid-block, `open_block` holds that
    block's role header; otherwise it is empty. Every row counts as a turn; duplicates are not removed.
    Turns are ordered by `turn` with nulls last, then by role and text. Null roles and texts are treated as empty, and
    rows with a null `conv_id` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    normalized_df = turns_df.select("conv_id", "turn", role, whole_text())
    order_by = [col("turn").isNull(), "turn", "role", "text"]
    ranked_df = with_window_measures(
        normalized_df,
        ["conv_id"],
        order_by,
        rank=running_sum(lit(1)),
        before=previous("role"),
        after=lead_value("role"),
    )
    turn = struct("rank", "role", template.escape(col("text")).alias("text"))
    grouped = ranked_df.groupBy(
        "conv_id", expr(f"(rank - 1) div {max_turns}").alias("part")
    )
    # A part only needs to know whether the adjacent parts have the same role at the boundary.
    parts_df = grouped.agg(
        sort_array(collect_list(turn)).alias("turns"),
        min_by(col("role").eqNullSafe(col("before")), "rank").alias("continues"),
        max_by(col("role").eqNullSafe(col("after")), "rank").alias("is_continued"),
    )
    segments = let(
        merge_turns(col("turns")),
        lambda blocks: _build_segments(blocks, template, trained_role),
    )
    open_block = when(
        col("continues"), _role_header(col("turns")[0]["role"], template)
    ).otherwise("")
    formatted = inline(transform(array(segments), _concat_segments))
    return parts_df.select("conv_id", "part", formatted, open_block.alias("open_block"))


def merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into blocks, each with a `role` and its `texts`."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        def append_block(prev_blocks: Column, texts: Column) -> Column:
            return array_append(
                prev_blocks, struct(turn["role"].alias("role"), texts.alias("texts"))
            )

        last = try_element_at(blocks, lit(-1))
        merged = append_block(
            F.slice(blocks, 1, size(blocks) - 1),
            array_append(last["texts"], turn["text"]),
        )
        return when(last["role"] == turn["role"], merged).otherwise(
            append_block(blocks, array(turn["text"]))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def to_standalone_part(template: ChatTemplate = ChatTemplate()) -> Column:
    """Make a part's text parseable on its own by replacing the leading separator with `open_block`, if non-empty."""
    with_header = overlay("formatted", "open_block", 1, len(template.more))
    return when(col("open_block") == "", col("formatted")).otherwise(with_header)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation or `to_standalone_part` result into each original turn's `role` and `text`."""

    def parse_block(block: Column) -> Column:
        role = template.unescape(substr(block[0], lit(len(template.begin) + 1))).alias(
            "role"
        )
        texts = split(block[1], _quote_regex(template.more))
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    blocks = array_remove(split(formatted, _quote_regex(template.end)), "")
    return flatten(
        transform(
            blocks,
            lambda block: let(split(block, _quote_regex(template.text)), parse_block),
        )
    )


def extract_span_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each span."""
    escaped = transform(
        spans,
        lambda span: substring(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return transform(escaped, template.unescape)


def audit_formatting(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums for reconciliation against the source.

    Returns, per `conv_id`: `n_turns`, `turns_sha256` over each turn's role and text (each followed by a line feed),
    `loss_chars` and `loss_sha256` of the text in the loss spans, and `formatted_chars`. Hashing needs its whole
    input in a single value, so each conversation must be under 2 GB.
    """
    turns = parse_turns(to_standalone_part(template), template)
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join(
        extract_span_texts(col("formatted"), col("loss_spans"), template), ""
    )
    parts = sort_array(
        collect_list(struct("part", lines.alias("lines"), loss_text.alias("trained")))
    )
    formatted_chars = F.sum(length("formatted")).alias("formatted_chars")
    conversations_df = formatted_df.groupBy("conv_id").agg(
        parts.alias("parts"), formatted_chars
    )
    lines = flatten("parts.lines")
    loss_text = array_join("parts.trained", "")
    return conversations_df.select(
        "conv_id",
        size(lines).cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _role_header(role: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.begin), template.escape(role), lit(template.text))


def _build_segments(
    blocks: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """Return a part's delimiters and texts in order, each with an `is_trained` flag for the loss mask."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("is_trained"))

    def block_to_segments(block: Column, block_index: Column) -> Column:
        def turn_to_segments(text: Column, turn_index: Column) -> Column:
            is_continuation = (turn_index > 0) | ((block_index == 0) & col("continues"))
            prefix = when(is_continuation, template.more).otherwise(
                _role_header(block["role"], template)
            )
            return array(
                make_segment(prefix), make_segment(text, block["role"] == trained_role)
            )

        suffix = when(
            (block_index == size(blocks) - 1) & col("is_continued"), ""
        ).otherwise(template.end)
        return array_append(
            flatten(transform(block["texts"], turn_to_segments)), make_segment(suffix)
        )

    return flatten(transform(blocks, block_to_segments))


def _concat_segments(segments: Column) -> Column:
    def to_loss_span(segment: Column, start: Column) -> Column:
        end = start + length(segment["text"])
        return when(
            segment["is_trained"], struct(start.alias("start"), end.alias("end"))
        )

    starts = exclusive_scan(
        transform(segments["text"], lambda text: length(text)), lambda acc, x: acc + x
    )
    spans = array_compact(zip_with(segments, starts, to_loss_span))
    return struct(
        array_join(segments["text"], "").alias("formatted"), spans.alias("loss_spans")
    )
