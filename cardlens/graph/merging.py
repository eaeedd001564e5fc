"""Greedy community merging that runs until modularity stops increasing.

The communities are the vertices of a contracted graph. Each link has endpoints `label` and `other` and a weight
`edges`. Links are stored in both directions, so the weights of a community's links sum to its volume.

In each round, every community proposes a merge with its highest-gain neighbour, and mutual proposals are merged. Other
communities that propose to either member of such a pair are ranked by connection strength. Each is accepted if its
edge count exceeds the count expected from the cumulative volume ranked before it. Every accepted merge therefore
increases modularity regardless of which others are accepted, and a hub can absorb any number of communities.

The graph shrinks with every round. Rounds run as distributed Spark jobs until the links fit in a single task, which
then runs the remaining rounds in pandas. Both use the same rules, so the result does not depend on the switchover.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cardlens.operators.sequences import with_window_measures, running_sum
from cardlens.operators.skew import look_up, task_rows
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics

ENDPOINT_COLUMNS = ["label", "other"]


class MergeResult(NamedTuple):
    """The mapping from each merged `label` to its final community (`host`), and the remaining communities' `links`."""

    hosts: DataFrame
    links: DataFrame


def merge_communities(
    links: DataFrame, n_edges: int, tolerance: float = 0.0
) -> MergeResult | None:
    """Run merge rounds until a round's guaranteed gain is at most `tolerance`. Return None if nothing was merged."""
    links = materialize(links)
    label_mapping = None
    fits_in_task = False
    while not fits_in_task:
        fits_in_task = links.count() <= task_rows(links.sparkSession)
        merges = (_run_local_merge_rounds if fits_in_task else _run_merge_round)(
            links, n_edges, tolerance
        )
        if merges is None:
            break
        contracted = renamed(renamed(links, "label", merges), "other", merges)
        obsolete_dfs = [links]
        links = materialize(
            contracted.groupBy(*ENDPOINT_COLUMNS).agg(F.sum("edges").alias("edges"))
        )
        # Compose the per-round mappings into one table so the query plan does not grow with the number of rounds.
        if label_mapping is not None:
            obsolete_dfs += [label_mapping, merges]
            merges = materialize(
                renamed(label_mapping, "host", merges).unionByName(
                    merges, allowMissingColumns=True
                )
            )
        label_mapping = merges
        discard(*obsolete_dfs)
    if label_mapping is None:
        discard(links)
        return None
    return MergeResult(label_mapping, links)


def renamed(df: DataFrame, column_name: str, label_mapping: DataFrame) -> DataFrame:
    """Replace each label in `column_name` with its `host` from `label_mapping`, leaving unmapped labels unchanged."""
    joined = look_up(
        df,
        label_mapping.select("label", "host").toDF(column_name, "renamed"),
        [column_name],
        df.columns,
    )
    return joined.withColumn(column_name, coalesce("renamed", column_name)).select(
        *df.columns
    )


def _propose_merges(links: DataFrame, n_edges: int) -> DataFrame:
    """Return the best neighbour `other`, shared `edges` and both volumes for each community that gains by merging."""
    volumes = links.groupBy("label").agg(F.sum("edges"))
    candidates = links.where(col("label") != col("other"))
    for endpoint in ENDPOINT_COLUMNS:
        candidates = look_up(
            candidates,
            volumes.toDF(endpoint, f"{endpoint}_volume"),
            [endpoint],
            ENDPOINT_COLUMNS,
            "inner",
        )
    volume_product = col("label_volume").cast("double") * col("other_volume")
    gain = (col("edges") - volume_product / (2 * n_edges)) / sqrt(volume_product)
    # The ranking is symmetric, so the best link is always a mutual proposal. The hash breaks up chains of tied links.
    sort_keys = [gain, xxhash64("label").bitwiseXOR(xxhash64("other")), "other"]
    proposal = F.max(struct(*sort_keys, "edges", "label_volume", "other_volume"))
    best = candidates.where(gain > 0).groupBy("label").agg(proposal.alias("wish"))
    return best.select(
        "label", "wish.other", "wish.edges", "wish.label_volume", "wish.other_volume"
    )


def _run_merge_round(
    links: DataFrame, n_edges: int, tolerance: float
) -> DataFrame | None:
    """Run one distributed round. Return the `label` to `host` mapping, or None if the gain is at most `tolerance`."""
    proposals = materialize(_propose_merges(links, n_edges))
    mutual = proposals.join(
        proposals.select("other", "label").toDF(*ENDPOINT_COLUMNS),
        ENDPOINT_COLUMNS,
        "left_semi",
    )
    host_volume = when(col("label") < col("other"), col("label_volume")).otherwise(
        col("other_volume")
    )
    pairs = mutual.select(
        "label", least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS), host_volume
    )
    candidates = look_up(
        proposals,
        pairs.toDF("other", "host", "mate", "host_volume"),
        ["other"],
        ["label"],
        "inner",
    )
    sort_key = when(col("label") == col("mate"), 0).otherwise(
        col("label_volume") / col("edges")
    )
    candidates = candidates.where(col("label") != col("host")).withColumn(
        "place", sort_key
    )
    ranked = with_window_measures(
        candidates,
        ["host"],
        ["place", "label"],
        queued=running_sum(col("label_volume")),
    )
    preceding_volume = col("host_volume") + col("queued") - col("label_volume")
    gain = (
        col("edges") - col("label_volume") * (preceding_volume / (2 * n_edges))
    ) / n_edges
    accepted = ranked.where(gain > 0).select("label", "host", gain.alias("gain"))
    merges, metrics = materialize_with_metrics(accepted, gain=F.sum("gain"))
    discard(proposals)
    if (metrics["gain"] or 0) <= tolerance:
        discard(merges)
        return None
    return merges


def _run_local_merge_rounds(
    links: DataFrame, n_edges: int, tolerance: float
) -> DataFrame | None:
    """Return each merged `label` with its final `host`, or None if nothing merges. The links must fit in one task."""

    def merge_until_converged(links_pdf: pd.DataFrame) -> pd.DataFrame:
        labels, first_indexes = np.unique(links_pdf["label"], return_index=True)
        label_hashes = links_pdf["lot"].to_numpy()[first_indexes]
        host_indexes = np.arange(len(labels))
        links_pdf = links_pdf.assign(
            **{
                endpoint: np.searchsorted(labels, links_pdf[endpoint])
                for endpoint in ENDPOINT_COLUMNS
            }
        )
        while (accepted := _select_merges(links_pdf, label_hashes, n_edges))[
            "gain"
        ].sum() > tolerance:
            round_mapping = np.arange(len(labels))
            round_mapping[accepted["label"]] = accepted["host"]
            host_indexes, links_pdf = round_mapping[host_indexes], links_pdf.assign(
                **{
                    endpoint: round_mapping[links_pdf[endpoint]]
                    for endpoint in ENDPOINT_COLUMNS
                }
            )
            links_pdf = links_pdf.groupby(ENDPOINT_COLUMNS, as_index=False)[
                "edges"
            ].sum()
        return pd.DataFrame({"label": labels, "host": labels[host_indexes]})[
            labels != labels[host_indexes]
        ]

    schema = links.select("label", col("other").alias("host")).schema
    merges = materialize(
        links.withColumn("lot", xxhash64("label"))
        .groupBy()
        .applyInPandas(merge_until_converged, schema)
    )
    if merges.isEmpty():
        discard(merges)
        return None
    return merges


def _select_merges(
    links: pd.DataFrame, label_hashes: np.ndarray, n_edges: int
) -> pd.DataFrame:
    """Run one round in pandas and return `label`, `host` and `gain`. Labels are indexes into `label_hashes`."""
    volumes = np.bincount(links["label"], links["edges"])
    volume_product = volumes[links["label"]] * volumes[links["other"]]
    gain = (links["edges"] - volume_product / (2 * n_edges)) / np.sqrt(volume_product)
    ranked_links = links.assign(
        gain=gain, lot=label_hashes[links["label"]] ^ label_hashes[links["other"]]
    )
    ranked_links = ranked_links[
        (gain > 0) & (links["label"] != links["other"])
    ].sort_values(["gain", "lot", "other"])
    proposals = ranked_links.drop_duplicates("label", keep="last")
    label = proposals["label"]
    other = proposals["other"]
    best_neighbor = np.full(len(label_hashes), -1)
    best_neighbor[label] = other
    host = np.minimum(other, best_neighbor[other])
    mate = np.maximum(other, best_neighbor[other])
    sort_key = np.where(label == mate, 0, volumes[label] / proposals["edges"])
    candidates = proposals.assign(host=host, place=sort_key, volume=volumes[label])
    ranked = candidates[
        (best_neighbor[best_neighbor[other]] == other) & (label != host)
    ].sort_values(["place", "label"])
    preceding_volume = (
        volumes[ranked["host"]]
        + ranked.groupby("host")["volume"].cumsum()
        - ranked["volume"]
    )
    gain = (
        ranked["edges"] - ranked["volume"] * (preceding_volume / (2 * n_edges))
    ) / n_edges
    return ranked.assign(gain=gain)[gain > 0]
