"""PageRank over the whole payment graph, and personalized PageRank seeded from confirmed fraud."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    transform,
)

from cardlens.functions.columns import or_zero
from cardlens.graph.model import PaymentGraph, vertex_id
from cardlens.graph.neighbors import build_adjacency
from cardlens.operators.skew import SpreadRows, look_up
from cardlens.operators.vectors import (
    Moments,
    Vocabulary,
    dot,
    inverse,
    build_sparse_vectors,
)
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics

DAMPING = 0.85
STEPS_PER_CHECKPOINT = 5


def compute_payment_pagerank(
    graph: PaymentGraph, damping: float = DAMPING
) -> DataFrame:
    """Return the exact PageRank `score` of every vertex, using undirected edges weighted by transaction count.

    Power iteration would need over a hundred passes over the edges, because the graph is bipartite (cards versus
    the rest). Removing the categories, however, splits it into one small star per user, whose scores are linear
    in the category scores. Eliminating those variables leaves a linear system with one equation per category.
    One pass aggregates its coefficients, and a second back-substitutes the solution into the stars.

    Internally, scores are scaled so that teleportation contributes 1 to every vertex, and a vertex's `flow` is its
    score per unit of edge weight. Thus score = 1 + damping * sum(edge weight * neighbour's flow).
    """
    mcc_vocab = Vocabulary(graph.categories, "mcc")
    cards = materialize(_build_card_vectors(graph, mcc_vocab))
    owners = materialize(_build_owner_vectors(cards, damping))
    category_weights, category_flows = _solve_category_flows(
        cards, owners, len(mcc_vocab), damping
    )

    inflow = coalesce(dot(category_flows), lit(0.0))
    owner_flow = (col("constant") + damping**2 * inflow) / col("divisor")
    cards_with_flow = look_up(
        cards,
        owners.select("client_id", owner_flow.alias("flow")),
        ["client_id"],
        ["card_id"],
    )
    raw_scores = (
        cards_with_flow.select(
            vertex_id("card", "card_id"),
            1 + damping * (coalesce("flow", lit(0.0)) + inflow),
        )
        .union(
            owners.select(vertex_id("user", "client_id"), owner_flow * col("weight"))
        )
        .union(
            mcc_vocab.encode(
                graph.categories.select(
                    "mcc", vertex_id("category", "mcc").alias("vid")
                )
            ).select("vid", get(lit(category_weights * category_flows), "slot"))
        )
    )
    # Dangling vertices keep their teleport score of 1. Redistributing it uniformly would only change the scale.
    scores = graph.vertices().join(raw_scores.toDF("vid", "score"), "vid", "left")
    scores, totals = materialize_with_metrics(
        scores.select("vid", greatest("score", lit(1.0)).alias("score")),
        score=F.sum("score"),
    )
    return scores.withColumn("score", col("score") / (totals["score"] or 1.0))


def _build_card_vectors(graph: PaymentGraph, mcc_vocab: Vocabulary) -> DataFrame:
    """Return the owner, per-category transaction count vector and total edge `weight` of each card with edges."""
    category_counts = (
        mcc_vocab.encode(graph.transactions).groupBy("card_id", "slot").count()
    )
    vectors = build_sparse_vectors(category_counts, ["card_id"], "count").join(
        graph.cards.select("card_id"), "card_id"
    )
    weight = coalesce(dot(np.ones(len(mcc_vocab))), lit(0.0)) + col(
        "client_id"
    ).isNotNull().cast("int")
    return vectors.join(graph.owned_cards(), "card_id", "full").withColumn(
        "weight", weight
    )


def _build_owner_vectors(cards: DataFrame, damping: float) -> DataFrame:
    """Return each owner's terms in: flow = (constant + damping**2 * dot(vector, category_flows)) / divisor."""
    owned_cards = cards.dropna(subset="client_id")
    shares = (
        owned_cards.select("client_id", "weight", inline(arrays_zip("slots", "values")))
        .groupBy("client_id", col("slots").alias("slot"))
        .agg(F.sum(col("values") / col("weight")).alias("share"))
    )
    inverse_weight_sum = F.sum(1 / col("weight"))
    n_cards = count("*")
    terms = owned_cards.groupBy("client_id").agg(
        n_cards.alias("weight"),
        (1 + damping * inverse_weight_sum).alias("constant"),
        (n_cards - damping**2 * inverse_weight_sum).alias("divisor"),
    )
    return terms.join(
        build_sparse_vectors(shares, ["client_id"], "share"), "client_id", "left"
    )


def _solve_category_flows(
    cards: DataFrame, owners: DataFrame, n_categories: int, damping: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the reduced linear system and return each category's total edge weight and flow."""

    def augment_vectors(
        df: DataFrame, factor: Column, constant: Column, weight: Column
    ) -> DataFrame:
        return df.dropna(subset="slots").select(
            concat("slots", lit([n_categories, n_categories + 1])).alias("slots"),
            concat(
                transform("values", lambda value: value * factor),
                array(constant, weight),
            ).alias("values"),
        )

    # With this scaling, the Gram matrix holds the category-to-category transfer coefficients through cards and
    # owners. The two extra slots yield each category's constant inflow and total edge weight.
    sqrt_weight = sqrt("weight")
    sqrt_divisor = sqrt("divisor")
    card_terms = augment_vectors(
        cards, damping / sqrt_weight, 1 / sqrt_weight, sqrt_weight / damping
    )
    owner_terms = augment_vectors(
        owners, damping**2 / sqrt_divisor, col("constant") / sqrt_divisor, lit(0.0)
    )
    gram = Moments(card_terms.union(owner_terms), n_categories + 2).products[
        :n_categories
    ]
    transfer_matrix = gram[:, :n_categories]
    constant_inflow = gram[:, n_categories]
    weights = gram[:, n_categories + 1]
    return weights, inverse(np.diag(np.maximum(weights, 1)) - transfer_matrix) @ (
        1 + constant_inflow
    )


def run_vertex_pagerank(
    spark: SparkSession, data: str, *, damping: float = DAMPING
) -> DataFrame:
    """Rank users, cards and categories by their PageRank in the payment graph."""
    return compute_payment_pagerank(PaymentGraph.load(spark, data), damping)


def compute_personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, num_iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Return `vid`, `is_seed` and `score` from an undirected random walk that restarts at the seeds."""
    edges = materialize(edges)
    seed_flags = seeds.select("vid", lit(True).alias("is_seed")).distinct()
    degrees = build_adjacency(edges).groupBy("vid").agg(count("*").alias("degree"))
    # Iterate on numeric surrogate keys instead of string ids. They are nondeterministic until materialized.
    vertices, metrics = materialize_with_metrics(
        degrees.join(seed_flags, "vid", "left")
        .fillna(False)
        .withColumn("number", monotonically_increasing_id()),
        seeds=count_if("is_seed"),
    )
    for join_key, other_key in (("src", "dst"), ("dst", "src")):
        endpoints = vertices.select(
            col("vid").alias(join_key),
            struct("number", "degree").alias(f"at_{join_key}"),
        )
        edges = look_up(edges, endpoints, [join_key], [other_key], "inner")
    adjacency = build_adjacency(
        edges.select(col("at_src").alias("src"), col("at_dst").alias("dst"))
    )
    adjacency = adjacency.select(
        "vid.number", "vid.degree", col("neighbor.number").alias("neighbor")
    )

    scores = vertices.filter("is_seed").select(
        "number", lit(1 / max(metrics["seeds"], 1)).alias("score")
    )
    checkpoint = scores
    restart_scores = scores.withColumn("score", (1 - damping) * col("score"))
    with SpreadRows(
        materialize(adjacency), ["number"], ["neighbor"]
    ).kept_in_place() as cached_adjacency:
        for remaining in reversed(range(num_iterations)):
            contributions = cached_adjacency.join(scores).select(
                "neighbor", damping * col("score") / col("degree")
            )
            scores = (
                restart_scores.union(contributions)
                .groupBy("number")
                .agg(F.sum("score").alias("score"))
            )
            if remaining % STEPS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
                discard(checkpoint)
                checkpoint = scores
    return vertices.join(scores, "number", "left").select(
        "vid", "is_seed", or_zero("score")
    )


def compute_fraud_proximity_rank(
    transactions: DataFrame, reviews: DataFrame, num_iterations: int
) -> DataFrame:
    """Compute personalized PageRank on the card-merchant graph, seeded from cards with confirmed fraud."""
    pairs = transactions.select("card_id", "merchant_id").dropna().distinct()
    edges = pairs.select(
        vertex_id("card", "card_id").alias("src"),
        vertex_id("merchant", "merchant_id").alias("dst"),
    )
    fraud_transactions = transactions.join(
        reviews.filter("is_fraud"), "transaction_id", "left_semi"
    )
    return compute_personalized_pagerank(
        edges,
        fraud_transactions.select(vertex_id("card", "card_id").alias("vid")),
        num_iterations,
    )


def run_fraud_proximity_rank(
    spark: SparkSession, data: str, *, steps: int = 10
) -> DataFrame:
    """Score merchants and cards by their graph proximity to cards with confirmed fraud."""
    datasets = Datasets(spark, data)
    return compute_fraud_proximity_rank(
        datasets.raw("transactions_data"), datasets.raw("fraud_reviews"), steps
    )
