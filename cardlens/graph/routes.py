"""Weighted shortest paths from each seed vertex, using delta-stepping (Meyer and Sanders, 2003).

Every reached vertex has one label per seed: its tentative cost, hop count and predecessor. Labels are settled in cost
buckets. Within a bucket, the light edges of updated labels are relaxed until no label improves; the heavy edges,
which all lead out of the bucket, are then relaxed once. This avoids relaxing a hub's many high-cost edges again
every time its label improves.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from cardlens.graph.model import EDGE_KEY, PaymentGraph
from cardlens.graph.neighbors import build_adjacency, select_seed_vertices
from cardlens.operators.skew import SpreadRows, look_up
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics

LABEL_KEY = ["seed", "vid"]


def find_shortest_paths(
    edges: DataFrame,
    seeds: DataFrame,
    direction: str = "both",
    delta: int | None = None,
) -> DataFrame:
    """Return the minimum `cost`, the fewest `hops` at that cost, and `previous` for each `seed` and reachable `vid`.

    `edges` must have `src`, `dst` and a non-negative integer `cost`, and `seeds.vid` must be unique. `previous` is the
    predecessor, with ties broken by smallest id, and is null for the seed. `delta` is the bucket width and defaults
    to the mean edge cost. It trades iteration count against redundant work and does not affect the result.
    """
    if delta is not None and delta < 1:
        raise ValueError("A bucket must have a width of at least 1.")
    weighted_edges, cost_stats = materialize_with_metrics(
        edges.select(*EDGE_KEY, col("cost").cast("bigint").alias("step")).dropna(
            subset=EDGE_KEY
        ),
        mean=avg("step"),
        invalid=count_if(col("step").isNull() | (col("step") < 0)),
    )
    if cost_stats["invalid"]:
        raise ValueError(f"{cost_stats['invalid']} edges have a null or negative cost.")
    delta = delta or max(1, math.ceil(cost_stats["mean"] or 0))
    adjacency = build_adjacency(weighted_edges, direction, ["step"])
    is_light = col("step") < delta
    light, heavy = (
        SpreadRows(adjacency.filter(condition), ["vid"], ["neighbor"])
        for condition in (is_light, ~is_light)
    )
    labels = seeds.selectExpr(
        "vid AS seed", "vid", "0L AS cost", "0 AS hops", "nullif(vid, vid) AS previous"
    )
    labels = materialize(labels.withColumn("is_new", lit(True)))
    min_pending_cost = 0
    with light.kept_in_place() as light_edges, heavy.kept_in_place() as heavy_edges:
        while min_pending_cost is not None:
            bucket_end = min_pending_cost + delta
            in_bucket = col("cost").between(min_pending_cost, bucket_end - 1)
            while min_pending_cost is not None and min_pending_cost < bucket_end:
                labels, min_pending_cost = _relax_edges(
                    labels, in_bucket & col("is_new"), light_edges
                )
            labels, min_pending_cost = _relax_edges(labels, in_bucket, heavy_edges)
    paths = materialize(labels.drop("is_new"))
    discard(weighted_edges, labels)
    return paths


def reconstruct_routes(paths: DataFrame) -> DataFrame:
    """Replace `previous` in the output of `find_shortest_paths` with the full `route` from the seed.

    Uses pointer jumping: each iteration prepends the segment ending at a segment's predecessor, doubling its length.
    """
    max_hops = paths.agg(F.max("hops")).first()[0] or 0
    segments = paths.withColumn("route", array("vid"))
    for _ in range(max_hops.bit_length()):
        prefixes = segments.select(*LABEL_KEY, "previous", "route").toDF(
            "seed", "previous", "further", "start"
        )
        extended = look_up(
            segments, prefixes, ["seed", "previous"], ["vid"]
        ).withColumns(
            {
                "previous": col("further"),
                "route": concat(coalesce("start", array()), "route"),
            }
        )
        prev_segments = segments
        segments = materialize(extended.select(*segments.columns))
        discard(prev_segments)
    return segments.drop("previous")


def run_cheapest_routes(
    spark: SparkSession,
    data: str,
    *,
    seeds: Sequence[str] = (),
    single_use_cost: int = 1000,
    delta: int | None = None,
) -> DataFrame:
    """Find the lowest-cost route from each seed to every reachable vertex, where frequent payments lower edge cost.

    An ownership edge costs 1, and a card-to-category edge costs ceil(`single_use_cost` / transaction count).
    Seeds are vertex ids such as user:12 and default to the three users with the smallest ids.
    """
    graph = PaymentGraph.load(spark, data)
    cost = when(col("etype") == "owns", 1).otherwise(
        expr(f"({single_use_cost:d} + n - 1) div n")
    )
    return reconstruct_routes(
        find_shortest_paths(
            graph.edges().withColumn("cost", cost),
            select_seed_vertices(graph, seeds),
            delta=delta,
        )
    )


def _relax_edges(
    labels: DataFrame, is_active: Column, adjacency: SpreadRows
) -> tuple[DataFrame, int | None]:
    """Relax the edges of the active labels. Return the best labels and the minimum cost among those still pending."""
    candidates = adjacency.join(labels.filter(is_active)).selectExpr(
        "seed",
        "neighbor AS vid",
        "cost + step AS cost",
        "hops + 1 AS hops",
        "vid AS previous",
        "true AS is_new",
    )
    # A candidate that only has a smaller `previous` has no downstream effect, so it is accepted but not marked new.
    label_struct = struct("cost", "hops", "previous")
    processed_distance = when(~col("is_new"), struct("cost", "hops"))
    updated_labels, metrics = materialize_with_metrics(
        labels.withColumn("is_new", col("is_new") & ~is_active)
        .unionByName(candidates)
        .groupBy(*LABEL_KEY)
        .agg(
            F.min(label_struct).alias("best"), F.min(processed_distance).alias("known")
        )
        .select(
            *LABEL_KEY,
            "best.*",
            (~col("known").eqNullSafe(struct("best.cost", "best.hops"))).alias(
                "is_new"
            ),
        ),
        nearest=F.min(when(col("is_new"), col("cost"))),
    )
    discard(labels)
    return updated_labels, metrics["nearest"]
