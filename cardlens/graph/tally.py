"""Incrementally maintained counts (votes) of each vertex's neighbours per community.

Votes are counted once and cached, partitioned by vertex. Later iterations shuffle only deltas along the edges of
vertices whose label has changed since. Once the cumulative cost of the deltas exceeds a full count, votes are recounted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from cardlens.graph.network import OPPOSITE_SIDE, BipartiteNetwork
from cardlens.storage.scratch import discard, materialize

# Column holding each vertex's label as of the last full count.
COUNTED_AS_COLUMN = "counted_as"


class VoteTally:
    """Cached vote counts for both sides of a bipartite network. Call `close` to release them."""

    def __init__(self, network: BipartiteNetwork):
        self._network = network
        self._vertices: dict[str, DataFrame] = {}
        self._votes: dict[str, DataFrame] = {}
        self._corrected_edges = 0

    def needs_count(self, vertices_by_side: dict[str, DataFrame]) -> bool:
        """Record the delta cost of an iteration starting from these vertices, and return whether to recount first."""
        if not self._votes:
            return True
        changed = [
            df.filter(col("label") != col(COUNTED_AS_COLUMN)).select("degree")
            for df in vertices_by_side.values()
        ]
        self._corrected_edges += (
            changed[0].union(changed[1]).agg(F.sum("degree")).first()[0] or 0
        )
        return self._corrected_edges > self._network.n_edges

    def count(self, vertices_by_side: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Recount and cache the votes for each side's vertices, which must have `degree` and `label` columns.

        Returns materialized copies with `COUNTED_AS_COLUMN`. The caller owns them and must use them from then on.
        """
        self.close()
        for side, df in vertices_by_side.items():
            self._vertices[side] = materialize(
                df.select(side, "degree", col("label").alias(COUNTED_AS_COLUMN))
            )
        vertices_by_side = {
            side: df.withColumn("label", col(COUNTED_AS_COLUMN))
            for side, df in self._vertices.items()
        }
        for side, other_side in OPPOSITE_SIDE.items():
            votes = self._network.votes(
                side, vertices_by_side[other_side].select(other_side, "label")
            )
            if self._network.edges[side].has_heavy_keys:
                votes = self._placed(votes, side)
            self._votes[side] = votes.join(
                self._placed(self._vertices[side], side).hint("merge"), side
            ).persist()
            # Populate the cache eagerly: Spark only uses a cache's partitioning once it is materialized.
            self._votes[side].count()
        return {side: materialize(df) for side, df in vertices_by_side.items()}

    def votes(self, side: str, neighbors: DataFrame) -> DataFrame:
        """Return the neighbour count `n` per vertex of `side` and `label`, with `degree` and `COUNTED_AS_COLUMN`."""
        other_side = OPPOSITE_SIDE[side]
        changed = neighbors.filter(col("label") != col(COUNTED_AS_COLUMN)).select(
            other_side, "label", COUNTED_AS_COLUMN
        )
        increment = struct("label", lit(1).alias("n"))
        decrement = struct(col(COUNTED_AS_COLUMN).alias("label"), lit(-1).alias("n"))
        deltas = (
            self._network.edges[other_side]
            .join(changed)
            .select(side, inline(array(increment, decrement)))
        )
        if self._network.edges[side].has_heavy_keys:
            deltas = deltas.groupBy(side, "label").agg(F.sum("n").alias("n"))
        updated_votes = (
            self._votes[side]
            .unionByName(self._placed(deltas, side), allowMissingColumns=True)
            .groupBy(side, "label")
            .agg(
                F.sum("n").alias("n"),
                *[F.max(name).alias(name) for name in ("degree", COUNTED_AS_COLUMN)]
            )
        )
        vertex_attrs = {
            name: F.max(name).over(Window.partitionBy(side))
            for name in ("degree", COUNTED_AS_COLUMN)
        }
        return updated_votes.withColumns(vertex_attrs).filter(col("n") > 0)

    def close(self) -> None:
        for votes in self._votes.values():
            votes.unpersist()
        discard(*self._vertices.values())
        self._vertices, self._votes, self._corrected_edges = {}, {}, 0

    def _placed(self, df: DataFrame, side: str) -> DataFrame:
        return df.repartition(self._network.edges[side].partitions, side)
