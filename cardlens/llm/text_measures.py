"""Per-row text metrics, computed with native Spark expressions and no shuffle.

Words are delimited by ASCII whitespace (U+0009 to U+000D and U+0020). Lines are delimited by line feeds, and blank
lines are not counted.
"""

from collections.abc import Callable
from string import ascii_lowercase, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cardlens.llm.arrays import let

# Characters typical of markup, tables and spam.
SYMBOLS = "#*$%&|<>"

# Sentence-ending punctuation in Latin, Arabic, Indic and East Asian scripts, plus closing quotes.
SENTENCE_TERMINATORS = ".!?…؟।。！？\"'”’»」"

WINDOW_WORDS = 3


def text_metrics(text: Column) -> Column:
    """Return a struct of counts for a non-null text column. Characters are counted as code points.

    Words: `n_words`, `n_letterless_words` and `n_repeat_words` (covered by a trigram that occurs more than once).
    Characters: `word_chars` (total length of all words), `n_symbols`, `n_letters`, `n_capitals` and `n_digits`.
    Lines: `n_lines`, `n_ended_lines` (ending in a sentence terminator) and `n_dup_lines` (equal to an earlier line).
    """

    def compute_metrics(
        full_text: Column, words: Column, lines: Column, residual_chars: Column
    ) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(regexp_replace(residual_chars, f"[^{char_class}]+", ""))

        def build_struct(word_chars: Column) -> Column:
            counts = {
                "n_words": size(words),
                "word_chars": word_chars,
                "n_symbols": count_chars(SYMBOLS),
                "n_dup_lines": size(lines) - size(array_distinct(lines)),
                "n_repeat_words": count_repeated_words(words),
                "n_letterless_words": regexp_count(
                    concat(lit(" "), full_text), lit(r"\s[^\s\p{L}]++(?!\S)")
                ),
                "n_letters": word_chars
                - length(residual_chars)
                + count_chars(r"\p{L}"),
                "n_capitals": count_chars(r"\p{Lu}"),
                "n_digits": count_chars(r"\p{Nd}"),
                "n_lines": size(lines),
                "n_ended_lines": size(F.filter(lines, _has_sentence_terminator)),
            }
            return struct(
                *[count.cast("bigint").alias(name) for name, count in counts.items()]
            )

        return let(length(array_join(words, "")), build_struct)

    def analyze_text(full_text: Column) -> Column:
        words = regexp_extract_all(full_text, lit(r"\S+"), 0)
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(r"\S"))
        # Strip whitespace and non-uppercase letters first, so the other classes are counted on a much shorter string.
        residual_chars = regexp_replace(
            regexp_replace(full_text, f"[{ascii_lowercase} ]+", ""),
            r"[\s\p{Ll}\p{Lo}\p{M}]+",
            "",
        )
        parts = struct(
            words.alias("words"), lines.alias("lines"), residual_chars.alias("unusual")
        )
        return let(
            parts,
            lambda parsed: compute_metrics(
                full_text, parsed["words"], parsed["lines"], parsed["unusual"]
            ),
        )

    return let(text, analyze_text)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once, including its first occurrence.

    N-grams are first sorted as integer keys that pack a hash and a position. Only those with a duplicate hash are
    built as strings and sorted again, which rules out hash collisions and keeps the count exact.
    """

    def ngram_at(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(WINDOW_WORDS)]

    def key_to_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(concat_ws(" ", *ngram_at(pos)).alias("words"), pos.alias("place"))

    positions = sequence(lit(0), size(words) - WINDOW_WORDS)
    packed_keys = transform(
        positions,
        lambda pos: shiftleft(F.hash(*ngram_at(pos)).cast("bigint"), 32) + pos,
    )
    candidates = transform(
        _filter_duplicates_by_key(packed_keys, lambda key: shiftright(key, 32)),
        key_to_ngram,
    )
    starts = _filter_duplicates_by_key(
        candidates, lambda candidate: candidate["words"]
    )["place"]
    covered = flatten(
        transform(
            starts,
            lambda start: array(*[start + offset for offset in range(WINDOW_WORDS)]),
        )
    )
    return when(size(words) > WINDOW_WORDS, size(array_distinct(covered))).otherwise(0)


def _has_sentence_terminator(line: Column) -> Column:
    return let(
        rtrim(line, lit(whitespace)),
        lambda trimmed: greatest(*map(trimmed.endswith, SENTENCE_TERMINATORS)),
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array elements whose key occurs more than once. Elements must sort by their key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(get(sorted_values, i - 1)) == key(value)) | (
                key(get(sorted_values, i + 1)) == key(value)
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), keep_adjacent_duplicates)
