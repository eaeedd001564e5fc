"""Detect and redact personal data (PII) using only native Spark expressions.

Strict rules detect email addresses, IP addresses, card numbers and phone numbers. Their matches, along with key-like
values assigned to a label such as "token", seed a Snowball-style bootstrap (Agichtein and Gravano, 2000). Every
candidate identifier is linked to its surrounding lexical patterns, such as "call me at _". A pattern is trusted for
a kind if its known identifiers agree on that kind. Its remaining identifiers are then labeled with that kind and
provide support for further patterns in the next iteration. This detects formats that no rule covers, such as local
phone numbers.

Callers can also pass `seeds`, a DataFrame of known values with `identifier` and `kind` columns. For example, seeding
a few percent of customer numbers is enough to find the others that appear in the same context. Seeds that don't look
like identifiers, such as names, are matched wherever they occur as whole words.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cardlens.functions.columns import evaluate_once
from cardlens.llm.arrays import let, regex_match_spans, exclusive_scan
from cardlens.llm.tables import repartition_small_input, whole_text
from cardlens.operators.skew import SpreadRows, look_up
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics

# Determines whether offsets are measured in code points or bytes.
LengthFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class DetectionRule:
    """A regex for one kind of PII, a cheap prefilter (`sign`) that a text must pass, and a validator for matches."""

    pattern: str
    sign: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern: `min_support` distinct identifiers of one kind, and `min_confidence`.

    Confidence is the sum of those identifiers' scores divided by one plus the pattern's number of known identifiers
    of any kind. Unknown identifiers are only weak negative evidence, so each adds `unknown_weight` to the denominator,
    which is still enough to reject generic phrases. Confidence decays with each hop from the seeds, which prevents
    semantic drift.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    unknown_weight: float = 0.01


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return let(
            digit.cast("int") * (index % 2 + 1),
            lambda term: when(term > 9, term - 9).otherwise(term),
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


# Possessive quantifiers and lookbehinds don't change the matches. They keep matching linear and avoid stack overflows.
RULES = {
    "email": DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: lit(True),
    ),
    "ip": DetectionRule(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_digit, _has_valid_octets
    ),
    "card": DetectionRule(r"[0-9](?:[ -]?[0-9])++", _has_digit, _is_card_number),
    "phone": DetectionRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

# Candidate identifiers: a number written in digit groups, or six or more characters including a digit, "_" or "@".
IDENTIFIER_PATTERN = (
    r"(?<![\w.%+@-])(?:"
    r"\+?\(?[0-9]{1,5}+(?:(?:\) ?| ?\(|[ -])[0-9]{2,8}+){2,6}(?![\w@]|\.[0-9])"
    r"|(?=[A-Za-z.%+-]*+[0-9_@])[\w@+][\w.%+@-]{4,}[A-Za-z0-9](?![\w@])"
    r")"
)

# A long mix of letters and digits becomes a "secret" seed if it is assigned to one of these labels in any text.
SECRET_LABEL_PATTERN = r"^(?:api)?(?:token|secret|password|passwd|key) ?[:=] _$"
SECRET_VALUE_PATTERN = r"^(?=.*[0-9])(?=.*[A-Za-z]).{16}"

WORD_PATTERN = r"[\p{L}\p{N}]++"

# Context patterns are built from the words within this many characters of an identifier.
CONTEXT_CHARACTERS = 64


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add a `spans` column with the personal data in each row's full `text`, sorted in `RULES` order, then by start.

    Each span has `kind`, `start` and exclusive `end` in code points, and `learned`, which is false for rule matches.
    Spans of different kinds may overlap, and kinds without a rule sort last. Null text has no spans. Duplicate texts
    get the same spans and count only once towards a pattern's support. Texts and identifiers may have any length.
    An existing `spans` column is replaced, and all other columns are preserved regardless of name or type. Empty input
    produces empty output.
    """
    return _add_span_columns(
        docs, bootstrap, seeds, length, lambda spans: {"spans": spans}
    )


def redact_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a tag for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one tag, and invalid UTF-8 bytes become U+FFFD. Texts without spans, including
    nulls, and all other columns are left unchanged.
    """
    return _add_span_columns(
        docs,
        bootstrap,
        seeds,
        octet_length,
        lambda spans: {"text": _redact_spans(spans)},
    )


def find_rule_spans(text: Column, length_fn: LengthFunction = length) -> Column:
    """Return the valid matches of each rule in a non-null text. Matches that fail validation are dropped, not retried."""

    def match_rule(full_text: Column, kind: str, rule: DetectionRule) -> Column:
        valid_matches = F.filter(
            regex_match_spans(full_text, rule.pattern, length_fn),
            lambda match: rule.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: _span_struct(
                lit(kind), match["start"], match["end"], learned=False
            ),
        )
        return when(rule.sign(full_text), spans).otherwise(array())

    return let(
        text,
        lambda full_text: concat(
            *[match_rule(full_text, kind, rule) for kind, rule in RULES.items()]
        ),
    )


def find_mentions(docs: DataFrame, length_fn: LengthFunction = length) -> DataFrame:
    """Return one row per candidate `identifier` occurrence, with its `text_key`, `start`, `end` and context `patterns`."""
    texts = repartition_small_input(docs.select(whole_text())).filter(
        col("text").rlike("[0-9_@]")
    )
    return _extract_mentions(
        texts.select(_text_hash().alias("text_key"), "text"),
        IDENTIFIER_PATTERN,
        length_fn,
    )


def find_seed_mentions(
    docs: DataFrame, seeds: DataFrame, length_fn: LengthFunction = length
) -> DataFrame | None:
    """Return mentions of the seeds that `find_mentions` would miss, or None if there are no such seeds.

    A text is searched for a seed only if it contains the seed's longest word. Raises ValueError if a seed has no
    letter or digit.
    """
    seed = col("identifier")
    words = regexp_extract_all(seed, lit(WORD_PATTERN), 0)
    longest_word = array_max(
        transform(words, lambda word: struct(length(word), word.alias("word")))
    )["word"]
    unmatched_seeds = _deduplicate_seeds(seeds).filter(
        ~regexp_substr(seed, lit(IDENTIFIER_PATTERN)).eqNullSafe(seed)
    )
    phrases, metrics = materialize_with_metrics(
        unmatched_seeds.select(seed, longest_word.alias("word")),
        seeds=count("*"),
        worded=count("word"),
    )
    if metrics["worded"] < metrics["seeds"]:
        raise ValueError("Every seed needs a letter or a digit.")
    if not metrics["seeds"]:
        return None
    texts = repartition_small_input(docs.select(whole_text())).select(
        _text_hash().alias("text_key"), "text"
    )
    text_words = texts.select(
        "text_key",
        explode(array_distinct(regexp_extract_all("text", lit(WORD_PATTERN), 0))),
    )
    candidates = look_up(
        text_words.toDF("text_key", "word"), phrases, ["word"], ["text_key"], "inner"
    ).drop("word")
    escaped_seed = regexp_replace(seed, r"\p{Punct}", r"\\$0")
    seed_regex = concat(
        lit(r"(?<![\p{L}\p{N}])"), escaped_seed, lit(r"(?![\p{L}\p{N}])")
    )
    return _extract_mentions(
        texts.join(materialize(candidates.distinct()), "text_key"),
        seed_regex,
        length_fn,
    )


def discover_identifiers(
    mentions: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return `identifier`, `kind` and `score` for seeds that match no rule and identifiers learned from trusted patterns.

    Seeds score 1, and learned identifiers score the confidence of their best pattern. Iterates until no new identifiers
    are found. Seeds with a null field are ignored, and a seed with several kinds gets the alphabetically first one.
    """
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "identifier").distinct()
    )
    # A pattern needs more than `min_support` identifiers to discover a new one, so this prunes nearly all patterns.
    pattern_counts = materialize(
        edges.groupBy("pattern").count().filter(col("count") > bootstrap.min_support)
    )
    graph = materialize(
        look_up(edges, pattern_counts, ["pattern"], ["identifier"], "inner")
    )
    discard(edges, pattern_counts)
    by_pattern, by_identifier = (
        SpreadRows(graph, [key], graph.columns) for key in ("pattern", "identifier")
    )
    rule_kind = evaluate_once(_classify_by_rule(col("identifier")))
    rule_matches = (
        graph.select("identifier").distinct().withColumn("kind", rule_kind).dropna()
    )
    is_secret = exists(
        "patterns", lambda pattern: pattern.rlike(SECRET_LABEL_PATTERN)
    ) & col("identifier").rlike(SECRET_VALUE_PATTERN)
    extra_seeds = (
        mentions.filter(is_secret)
        .select("identifier", lit("secret").alias("kind"))
        .distinct()
    )
    if seeds is not None:
        extra_seeds = _deduplicate_seeds(seeds).union(
            extra_seeds.join(_deduplicate_seeds(seeds), "identifier", "left_anti")
        )
    extra_seeds = (
        extra_seeds.withColumn("rule", rule_kind)
        .filter("rule IS NULL")
        .select("identifier", "kind", lit(1.0), lit(1))
    )
    known = materialize(
        rule_matches.withColumns({"score": lit(1.0), "passes": lit(0)}).union(
            extra_seeds
        )
    )
    iteration = 1
    n_known = F.sum("support").over(Window.partitionBy("pattern"))
    confidence = col("score") / (
        n_known + bootstrap.unknown_weight * (col("count") - n_known) + 1
    )
    while True:
        trusted_patterns = (
            by_identifier.join(known)
            .groupBy("pattern", "kind", "count")
            .agg(count("*").alias("support"), F.sum("score").alias("score"))
            .withColumn("score", F.round(confidence, 9))
            .filter(
                (col("support") >= bootstrap.min_support)
                & (col("score") >= bootstrap.min_confidence)
            )
        )
        votes = by_pattern.join(
            trusted_patterns.select("pattern", struct("score", "kind").alias("vote"))
        )
        best_votes = (
            votes.groupBy("identifier")
            .agg(F.max("vote").alias("vote"))
            .join(known, "identifier", "left_anti")
        )
        iteration, previous_known = iteration + 1, known
        new_identifiers = best_votes.select(
            "identifier", "vote.kind", "vote.score", lit(iteration)
        )
        known, metrics = materialize_with_metrics(
            known.union(new_identifiers), last=F.max("passes")
        )
        discard(previous_known)
        if metrics["last"] != iteration:
            discard(graph)
            return known.filter(col("passes") > 0).drop("passes")


def _add_span_columns(
    docs: DataFrame,
    bootstrap: BootstrapConfig,
    seeds: DataFrame | None,
    length_fn: LengthFunction,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add the columns that `build_columns` derives from each row's spans. The join only shuffles if many are learned."""
    mentions = find_mentions(docs, length_fn)
    seed_mentions = (
        None if seeds is None else find_seed_mentions(docs, seeds, length_fn)
    )
    mentions = materialize(
        mentions if seed_mentions is None else mentions.union(seed_mentions)
    )
    discovered = discover_identifiers(mentions, bootstrap, seeds)
    if discovered.isEmpty():
        discard(mentions)
        return repartition_small_input(docs).withColumns(
            build_columns(find_rule_spans(whole_text(), length_fn))
        )
    span = _span_struct(col("kind"), col("start"), col("end"), learned=True)
    labeled_mentions = look_up(
        mentions.drop("patterns").distinct(),
        discovered,
        ["identifier"],
        ["text_key", "start"],
        "inner",
    )
    learned_spans = materialize(
        labeled_mentions.groupBy("text_key").agg(collect_list(span).alias("learned"))
    )
    discard(mentions)
    # Nest the passthrough columns in a struct to avoid name collisions in the join.
    passthrough_cols = [name for name in docs.columns if name != "text"]
    passthrough_struct = struct(
        *[docs["`" + name.replace("`", "``") + "`"] for name in passthrough_cols]
    ).alias("others")
    keyed_docs = repartition_small_input(docs).select(
        _text_hash().alias("text_key"), "text", passthrough_struct
    )
    spans = _sort_spans(
        concat(find_rule_spans(whole_text(), length_fn), coalesce("learned", array()))
    )
    output_cols = {
        name: col("others")[name] if name in passthrough_cols else col(name)
        for name in docs.columns
    } | build_columns(spans)
    with_row_hash = keyed_docs.withColumn("row", xxhash64(col("others").cast("string")))
    joined = look_up(with_row_hash, learned_spans, ["text_key"], ["row"])
    return joined.select(*[value.alias(name) for name, value in output_cols.items()])


def _extract_mentions(
    texts: DataFrame, pattern: Column | str, length_fn: LengthFunction
) -> DataFrame:
    matches = texts.select(
        "text_key", inline(regex_match_spans(col("text"), pattern, length_fn))
    )
    patterns = _context_patterns(
        right("before", lit(CONTEXT_CHARACTERS)), left("after", lit(CONTEXT_CHARACTERS))
    )
    return matches.select(
        "text_key",
        "start",
        "end",
        col("value").alias("identifier"),
        patterns.alias("patterns"),
    )


def _deduplicate_seeds(seeds: DataFrame) -> DataFrame:
    valid_seeds = seeds.select(
        *[col(name).cast("string") for name in ("identifier", "kind")]
    ).dropna()
    return valid_seeds.groupBy("identifier").agg(F.min("kind").alias("kind"))


def _span_struct(kind: Column, start: Column, end: Column, learned: bool) -> Column:
    return struct(
        kind.alias("kind"),
        start.alias("start"),
        end.alias("end"),
        lit(learned).alias("learned"),
    )


def _sort_spans(spans: Column) -> Column:
    # The sort key is the negated position in the reversed list, so kinds without a rule get 0 and sort last.
    kinds = lit(list(reversed(RULES)))
    keyed_spans = transform(
        spans,
        lambda span: struct(-array_position(kinds, span["kind"]), span.alias("span")),
    )
    return sort_array(keyed_spans)["span"]


def _text_hash() -> Column:
    return unhex(sha2(whole_text(), 224))


def _classify_by_rule(identifier: Column) -> Column:
    return get(find_rule_spans(identifier), 0)["kind"]


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the two preceding words, the word on each side, and a preceding label such as "phone:"."""
    separator = r"[^\p{L}\p{N}]"

    def extract_preceding(pattern: str) -> Column:
        return nullif(
            regexp_extract(
                before, rf"(?<![\p{{L}}\p{{N}}])({pattern}){separator}*+$", 1
            ),
            lit(""),
        )

    next_word = nullif(
        regexp_extract(after, rf"^{separator}*+({WORD_PATTERN})", 1), lit("")
    )
    patterns = [
        concat(
            extract_preceding(f"{WORD_PATTERN}{separator}++{WORD_PATTERN}"), lit(" _")
        ),
        concat(extract_preceding(WORD_PATTERN), lit(" _ "), next_word),
        concat(extract_preceding(rf"{WORD_PATTERN} ?[:=#]"), lit(" _")),
    ]
    return array_compact(
        array(*[lower(regexp_replace(pattern, r"\s+", " ")) for pattern in patterns])
    )


def _redact_spans(spans: Column) -> Column:
    """Replace spans in `text` with tags. Offsets are in bytes, which Spark indexes in O(1) versus O(n) for code points."""

    def replace_spans(text_bytes: Column, sorted_spans: Column) -> Column:
        def build_segment(span: Column, previous_end: Column) -> Column:
            preceding_text = substring(
                text_bytes, previous_end + 1, span["start"] - previous_end
            ).cast("string")
            return when(
                span["start"] >= previous_end,
                concat(preceding_text, lit("["), upper(span["kind"]), lit("]")),
            )

        segments = zip_with(
            sorted_spans,
            exclusive_scan(sorted_spans["end"], lambda acc, x: greatest(acc, x)),
            build_segment,
        )
        trailing_text = substring(
            text_bytes, array_max(sorted_spans["end"]) + 1, length(text_bytes)
        ).cast("string")
        return concat(array_join(segments, ""), trailing_text)

    def redact_if_needed(sorted_spans: Column) -> Column:
        redacted = let(
            whole_text().cast("binary"),
            lambda text_bytes: replace_spans(text_bytes, sorted_spans),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(col("text"))

    fields = ("start", "end", "kind")
    return let(
        sort_array(
            transform(
                spans, lambda span: struct(*[span[name].alias(name) for name in fields])
            )
        ),
        redact_if_needed,
    )
