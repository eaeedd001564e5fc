"""Text quality scoring by weak supervision, using only native Spark expressions.

Each rule is a labeling function that checks one ratio of text metrics and votes good, votes bad or abstains. No rule
can reject a text on its own. Each rule's accuracy on good and on bad texts is estimated from the votes alone by
expectation-maximisation (Dawid and Skene, 1979). A text's score is the posterior probability that it is good given its
votes, so a rule that often flags otherwise good texts loses weight, and rules that flag the same texts gain weight.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    exp,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zip_with,
)

from cardlens.llm.arrays import let
from cardlens.llm.tables import repartition_small_input, whole_text
from cardlens.llm.text_measures import text_metrics
from cardlens.storage.scratch import discard, materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard limits: a text with fewer words, or a higher percentage of words in repeated n-grams, fails regardless of votes.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

# Priors, also used to initialize EM: most texts are good, good texts pass nearly every rule, and bad texts fail only
# some. PRIOR_WEIGHT is the strength of the priors, as a pseudo-count of texts.
START_SHARE_GOOD = 0.8
START_ON_GOOD = 0.98
START_ON_BAD = 0.4
PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class QualityRule:
    """A labeling function that votes on the ratio of two `text_metrics` fields.

    Votes good at or beyond the `good` threshold and bad at or beyond the `bad` threshold. Abstains between them or
    if the divisor is 0. `on_good` and `on_bad` are the accuracies of its votes on good and bad texts respectively.
    """

    dividend: str
    divisor: str
    good: float
    bad: float
    on_good: float = START_ON_GOOD
    on_bad: float = START_ON_BAD

    def vote(self, metrics: Column) -> Column:
        sign = 1 if self.good > self.bad else -1
        ratio = try_divide(metrics[self.dividend], metrics[self.divisor]) * sign
        return (
            when(ratio >= self.good * sign, GOOD)
            .when(ratio <= self.bad * sign, BAD)
            .otherwise(ABSTAIN)
        )

    def evidence(self) -> list[float]:
        """Return the log-likelihood ratios (good vs. bad text) of a bad vote, an abstention and a good vote."""
        return [
            math.log((1 - self.on_good) / self.on_bad),
            0.0,
            math.log(self.on_good / (1 - self.on_bad)),
        ]


RULES = {
    "few_symbols": QualityRule("n_symbols", "n_words", good=0.02, bad=0.1),
    "mostly_letters": QualityRule("n_letters", "word_chars", good=0.9, bad=0.7),
    "real_words": QualityRule("n_letterless_words", "n_words", good=0.05, bad=0.2),
    "few_capitals": QualityRule("n_capitals", "n_letters", good=0.1, bad=0.5),
    "few_digits": QualityRule("n_digits", "word_chars", good=0.05, bad=0.25),
    "no_run_on_words": QualityRule("word_chars", "n_words", good=7, bad=10),
    "distinct_lines": QualityRule("n_dup_lines", "n_lines", good=0.1, bad=0.3),
    "distinct_phrases": QualityRule("n_repeat_words", "n_words", good=0.2, bad=0.4),
    "whole_sentences": QualityRule("n_ended_lines", "n_lines", good=0.8, bad=0.2),
    "running_text": QualityRule("n_words", "n_lines", good=10, bad=3),
}


@dataclass(frozen=True)
class QualityModel:
    """A label model: the rules with their estimated accuracies, and the prior probability that a text is good."""

    rules: Mapping[str, QualityRule]
    share_good: float = START_SHARE_GOOD

    def votes(self, metrics: Column) -> Column:
        """Return an array of votes, in rule order."""
        return array(*[rule.vote(metrics) for rule in self.rules.values()])

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good given its votes."""
        arrays = [
            f"array({', '.join(f'{value!r}D' for value in rule.evidence())})"
            for rule in self.rules.values()
        ]
        evidence = zip_with(
            votes,
            expr(f"array({', '.join(arrays)})"),
            lambda vote, values: values[vote - BAD],
        )
        log_odds = aggregate(
            evidence,
            lit(math.log(self.share_good / (1 - self.share_good))),
            lambda acc, x: acc + x,
        )
        return 1 / (1 + exp(-log_odds))

    def keeps(self, metrics: Column, min_probability: float) -> Column:
        """Return whether a text passes the base checks and scores at least `min_probability`."""
        return ~fails_base_checks(metrics) & (
            self.probability(self.votes(metrics)) >= min_probability
        )

    def estimates(self) -> list[float]:
        """Return all learned parameters as a flat list."""
        return [
            self.share_good,
            *[
                value
                for rule in self.rules.values()
                for value in (rule.on_good, rule.on_bad)
            ],
        ]


def fails_base_checks(metrics: Column) -> Column:
    """Return whether a text is too short to score or consists mostly of repeated n-grams."""
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `text_metrics` of each row's full `text`. Null text is treated as empty."""
    texts = repartition_small_input(docs.select("doc_id", "text"))
    return texts.select("doc_id", inline(array(text_metrics(whole_text()))))


def train_quality_model(
    metrics_df: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> QualityModel:
    """Fit the rule accuracies by EM on all rows of the `measure_documents` output.

    Stops when every parameter changes by less than `tolerance`, or after `max_steps`. Texts are pre-aggregated by
    vote pattern, so each step is a single aggregation over the distinct patterns.
    """
    model = QualityModel(dict(rules))
    patterns = materialize(
        metrics_df.groupBy(
            model.votes(struct(*metrics_df.columns)).alias("votes")
        ).count()
    )
    for _ in range(max_steps):
        prev_model, model = model, _run_em_step(model, patterns, rules)
        if (
            max(
                abs(new - old)
                for new, old in zip(model.estimates(), prev_model.estimates())
            )
            < tolerance
        ):
            break
    discard(patterns)
    return model


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Train a quality model on all rows and score each row with it.

    Returns `doc_id`, the main metrics, `base_failed` (see `fails_base_checks`), `kept`, `quality` (the probability
    that the text is good) and `objections` (the names of the rules that voted bad).

    Texts are read once and never truncated. A null or empty text has no words and fails, with the model's prior as
    its quality. Each input row yields one output row, including duplicates and rows with a null id, and identical
    texts get identical results. Other columns are ignored, and empty input returns no rows.
    """
    metrics_df = materialize(measure_documents(docs))
    model = train_quality_model(metrics_df, rules)
    metrics = struct(*metrics_df.columns)
    failed_rules = [
        when(rule.vote(metrics) == BAD, name) for name, rule in rules.items()
    ]
    return metrics_df.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        fails_base_checks(metrics).alias("base_failed"),
        model.keeps(metrics, min_probability).alias("kept"),
        model.probability(model.votes(metrics)).alias("quality"),
        concat_ws(",", *failed_rules).alias("objections"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` the model accepts, with all columns. Stateless, so it also works on streams."""
    return docs.filter(
        let(
            text_metrics(whole_text()),
            lambda metrics: model.keeps(metrics, min_probability),
        )
    )


def _run_em_step(
    model: QualityModel, patterns: DataFrame, priors: Mapping[str, QualityRule]
) -> QualityModel:
    """Run one EM step: compute expected good and bad counts per vote pattern, then re-estimate the parameters."""
    expected_good = col("count") * model.probability(col("votes"))
    votes = patterns.select(
        "count", expected_good.alias("good"), posexplode("votes").alias("rule", "vote")
    )
    # Sum as decimals so that the model is deterministic regardless of row order.
    sums = (
        votes.groupBy("rule", "vote")
        .agg(F.sum(col("good").cast("decimal(28,9)")), F.sum("count"))
        .collect()
    )
    n_good = {(rule, vote): float(good) for rule, vote, good, _ in sums}
    n_bad = {(rule, vote): count - float(good) for rule, vote, good, count in sums}

    def smoothed_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + PRIOR_WEIGHT * prior) / (
            successes + failures + PRIOR_WEIGHT
        )

    def update_rule(index: int, rule: QualityRule) -> QualityRule:
        on_good = smoothed_rate(
            n_good.get((index, GOOD), 0), n_good.get((index, BAD), 0), rule.on_good
        )
        on_bad = smoothed_rate(
            n_bad.get((index, BAD), 0), n_bad.get((index, GOOD), 0), rule.on_bad
        )
        # Clamp at chance level: a rule may become uninformative, but its votes are never inverted.
        return replace(rule, on_good=on_good, on_bad=max(on_bad, 1 - on_good))

    totals = [
        sum(count for (rule, _), count in counts.items() if rule == 0)
        for counts in (n_good, n_bad)
    ]
    rules = {
        name: update_rule(index, rule)
        for index, (name, rule) in enumerate(priors.items())
    }
    return QualityModel(rules, smoothed_rate(*totals, START_SHARE_GOOD))
