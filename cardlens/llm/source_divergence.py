"""Divergence between the term distributions of each language's sources, in exact integer arithmetic.

Each source assigns a smoothed probability to every term of its language. The distance between two sources is the sum
over all terms of (p - q)² / (p + q). Since the counts are sparse, the sum is decomposed into three parts: a baseline
in which both sources have zero counts for all terms; a per-source adjustment for its own counts against the other's
zeros, computed from a histogram of its counts; and a correction for each term that occurs in both.

The corrections are computed with a frequent-pattern tree (Han, Pei and Yin, 2000). Each term's row lists its nonzero
counts in source order, and identical rows are inserted once with their multiplicity. Rows with a common prefix share a
path, so a correction is computed once per (node, ancestor) pair and weighted by the number of terms through the node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from cardlens.llm.batching import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    common_prefix_lengths,
)
from cardlens.llm.tables import whole_text
from cardlens.llm.term_counts import term_counts
from cardlens.operators.batches import iter_chunks
from cardlens.operators.ranks import top_k_per_key
from cardlens.operators.skew import look_up, skew_many_to_many_join
from cardlens.storage.scratch import materialize

GROUP_KEYS = ["lang", "source"]

# Fixed-point scale for probabilities (parts per billion), and the pseudo-count for additive smoothing.
SCALE, SMOOTHING = 10**9, 2

# Number of corrections that a task buffers before pre-aggregating them by source pair.
MAX_BUFFERED_CORRECTIONS = 2**20


def source_divergence(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Rank the most divergent other sources and the most distinctive terms for each `lang` and `source`.

    Within each `part`, `item`s are ranked by descending `value`, with ties broken in UTF-8 order. Part `pair` lists
    all other sources of the language with their distances. Part `term` lists the `top_terms` terms of the source that
    are most overrepresented relative to the whole language. Only terms in at least `min_documents` rows of the
    language are used; if there are none, all distances are 0.

    A null `text`, `lang` or `source` is treated as empty, and sources with no terms are still included. Texts are not
    truncated and rows are not deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    counts = materialize(term_counts(docs, min_documents))
    source_stats = materialize(_source_stats(docs, counts))
    probs = look_up(counts, source_stats, GROUP_KEYS, ["term"], "inner").withColumn(
        "p", _smoothed_share(col("count"), "total")
    )

    distinctive = probs.withColumn(
        "q", _smoothed_share(col("lang_count"), "lang_total")
    ).filter(col("p") > col("q"))
    terms = distinctive.select(
        *GROUP_KEYS, lit("term"), "term", _term_distance("p", "q")
    ).toDF(*GROUP_KEYS, "part", "item", "value")
    pairs = _pair_distances(probs, source_stats).withColumn("part", lit("pair"))
    order = [desc("value"), "item"]
    ranked_pairs = pairs.withColumn(
        "rank", row_number().over(Window.partitionBy(*GROUP_KEYS).orderBy(*order))
    )
    return top_k_per_key(terms, GROUP_KEYS, order, top_terms).unionByName(ranked_pairs)


def build_prefix_tree(
    offsets: np.ndarray, multiplicities: np.ndarray, *items: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a prefix tree from rows of items and return each node's item index, depth and weight.

    Sorted rows give the most prefix sharing. A node is identified by the index of the item that created it, so its
    ancestors are the preceding `depth` items. Its weight is the total multiplicity of the rows that pass through it.
    """
    row_ids = offsets_to_segment_ids(offsets)
    depths = np.arange(len(row_ids)) - offsets[row_ids]
    depth_order = np.argsort(depths, kind="stable")
    node_starts = np.flatnonzero(
        (depths >= common_prefix_lengths(offsets, *items)[row_ids])[depth_order]
    )
    nodes = depth_order[node_starts]
    return (
        nodes,
        depths[nodes],
        np.add.reduceat(multiplicities[row_ids[depth_order]], node_starts),
    )


def _smoothed_share(count: Column, total_col: str) -> Column:
    scaled = (count + SMOOTHING).cast("decimal(20)") * SCALE
    return 1 + call_function(
        "div", scaled, greatest(col(total_col) + SMOOTHING * col("n_terms"), lit(1))
    )


def _term_distance(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _source_stats(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each source's token `total`, its unseen-term probability `zero`, and its language's totals."""
    source_totals = counts.groupBy(*GROUP_KEYS).agg(F.sum("count").alias("total"))
    lang_totals = counts.groupBy("lang").agg(
        count_distinct("term").alias("n_terms"), F.sum("count").alias("lang_total")
    )
    sources = docs.select(*map(whole_text, GROUP_KEYS)).distinct()
    stats = (
        sources.join(source_totals, GROUP_KEYS, "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
    )
    return stats.withColumn("zero", _smoothed_share(lit(0), "total"))


def _pair_distances(probs: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Return the distance (`value`) from each source to every other source (`item`) of the same language."""
    histogram = materialize(
        probs.groupBy(*GROUP_KEYS, "zero", "p").agg(F.count("*").alias("n_terms"))
    )
    # A row with a null `p` represents the all-zero baseline, which is counted for only one source of each pair.
    bins = histogram.unionByName(
        source_stats.select(*GROUP_KEYS, "zero", "n_terms"), allowMissingColumns=True
    )
    other_sources = source_stats.select(
        "lang", col("source").alias("item"), col("zero").alias("q")
    )
    baseline = when(col("source") < col("item"), _term_distance("zero", "q"))
    delta = coalesce(_term_distance("p", "q") - _term_distance("zero", "q"), baseline)
    one_sided = (
        skew_many_to_many_join(bins, other_sources, ["lang"], ["source", "p"])
        .filter(col("source") != col("item"))
        .select(*GROUP_KEYS, "item", (delta * col("n_terms")).alias("value"))
    )
    term_rows = probs.groupBy("lang", "term").agg(
        collect_list(struct("source", "p", "zero")).alias("items")
    )
    patterns = term_rows.groupBy("lang", sort_array("items").alias("items")).count()
    corrections = patterns.sortWithinPartitions("lang", "items").mapInArrow(
        _shared_term_corrections, one_sided.schema.toNullable()
    )
    both_directions = array(
        *[struct(col(a).alias("source"), col(b).alias("item")) for a, b in ("ab", "ba")]
    )
    return (
        one_sided.union(corrections)
        .groupBy(
            "lang",
            least("source", "item").alias("a"),
            greatest("source", "item").alias("b"),
        )
        .agg(F.sum("value").alias("value"))
        .select("lang", inline(both_directions), "value")
    )


def _shared_term_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch of sorted term rows, yield each source pair's distance correction for their shared terms."""
    for batch in filter(len, batches):
        offsets, items = (
            lengths_to_offsets(batch["items"].value_lengths().to_numpy()),
            batch["items"].flatten(),
        )
        langs = batch["lang"].dictionary_encode()
        sources = items.field("source").dictionary_encode()
        n_sources, source_ids = len(sources.dictionary), sources.indices.to_numpy()
        group_ids = (
            langs.indices.to_numpy().astype(np.int64)[offsets_to_segment_ids(offsets)]
            * n_sources
            + source_ids
        )
        p, p_unseen = (items.field(name).to_numpy() for name in ("p", "zero"))
        tree = build_prefix_tree(offsets, batch["count"].to_numpy(), group_ids, p)
        corrections = (
            pa.record_batch(
                {
                    "pair": group_ids[ancestors] * n_sources + source_ids[nodes],
                    "value": values,
                }
            )
            for ancestors, nodes, values in _ancestor_corrections(*tree, p, p_unseen)
        )
        for chunk in iter_chunks(corrections, MAX_BUFFERED_CORRECTIONS):
            sums = chunk.group_by("pair", use_threads=False).aggregate(
                [("value", "sum")]
            )
            lang_ids, *pair_ids = np.unravel_index(
                sums["pair"].to_numpy(), (len(langs.dictionary), n_sources, n_sources)
            )
            columns = [
                langs.dictionary.take(lang_ids),
                *map(sources.dictionary.take, pair_ids),
                sums["value_sum"].to_numpy(),
            ]
            yield pa.record_batch(columns, [*GROUP_KEYS, "item", "value"])


def _ancestor_corrections(
    nodes: np.ndarray,
    depths: np.ndarray,
    weights: np.ndarray,
    p: np.ndarray,
    p_unseen: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (ancestors, nodes, weighted corrections) for each ancestor level, starting with the parents."""

    def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) ** 2 // (a + b)

    for levels_up in range(1, depths[-1] + 1):
        eligible = slice(np.searchsorted(depths, levels_up), None)
        node = nodes[eligible]
        ancestor = nodes[eligible] - levels_up
        already_counted = (
            distance(p[node], p_unseen[ancestor])
            + distance(p_unseen[node], p[ancestor])
            - distance(p_unseen[node], p_unseen[ancestor])
        )
        yield ancestor, node, (
            distance(p[node], p[ancestor]) - already_counted
        ) * weights[eligible]
