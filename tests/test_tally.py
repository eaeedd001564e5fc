"""Incremental vote updates after a few label changes match a full recount at a much lower cost."""

import random
from collections import Counter
from contextlib import closing

from pyspark.sql.functions import col, when

from cardlens.graph.communities import communities
from cardlens.graph.network import CLIENT, MERCHANT, placed_network
from cardlens.graph.tally import VoteTally
from tests.support import create_df, shuffled_rows, tuples

VISIT_SCHEMA = "client_id bigint, merchant_id bigint"


def test_shuffles_only_edges_of_relabeled_vertices(spark):
    visits = [
        (client, (client + offset) % 100)
        for client in range(100)
        for offset in range(10)
    ]
    with placed_network(create_df(spark, VISIT_SCHEMA, visits)) as network, closing(
        VoteTally(network)
    ) as tally:
        labels_by_side = tally.count(
            {
                side: df.withColumn("label", col(side) % 9)
                for side, df in network.degrees.items()
            }
        )
        relabeled_df = labels_by_side[CLIENT].withColumn(
            "label", when(col(CLIENT) == 5, -1).otherwise(col("label"))
        )
        with shuffled_rows(spark) as shuffle_counts:
            votes = tuples(
                tally.votes(MERCHANT, relabeled_df).select(
                    MERCHANT, "label", "n", "degree"
                )
            )
    expected = Counter(
        (merchant, -1 if client == 5 else client % 9) for client, merchant in visits
    )
    assert votes == sorted((*vote, n, 10) for vote, n in expected.items())
    assert sum(shuffle_counts) < 30


def test_communities_are_independent_of_recount_frequency(spark, monkeypatch):
    rng = random.Random(0)
    visits = create_df(
        spark,
        VISIT_SCHEMA,
        sorted(
            {(c, (c + rng.randrange(25)) % 150) for c in range(150) for _ in range(4)}
        ),
    )
    baseline = tuples(communities(visits))
    monkeypatch.setattr(VoteTally, "needs_count", lambda *_: True)
    assert tuples(communities(visits)) == baseline
    monkeypatch.setattr("cardlens.graph.communities.MAX_BROADCAST_VOLUMES", 0)
    assert tuples(communities(visits)) == baseline
