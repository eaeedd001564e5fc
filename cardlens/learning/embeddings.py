"""Vertex embeddings that combine graph structure with text, location, numeric and time attributes.

Each vertex is initialized from its own attributes. Categories also get preference coordinates from the leading
singular vectors of the card-to-category edges, which place categories used by the same cards close together. The
vectors are then smoothed along the edges, so that a card picks up the preferences of its categories and the location
and income of its owner, and a user picks up the features of their cards. The embedding is the PCA projection of the
result. All vertex types share one space, in which the inner product equals the cosine similarity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    bit_get,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    log,
    sequence,
    size,
    sqrt,
    stddev,
    substring_index,
    transform,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zip_with,
)

from cardlens.functions.dates import to_day
from cardlens.functions.geo import AXES, has_valid_coordinates, position
from cardlens.functions.people import valid_credit_score
from cardlens.graph.model import PaymentGraph
from cardlens.graph.neighbors import build_adjacency
from cardlens.learning.features import magnitude, words
from cardlens.operators.batches import matrix_to_list_array
from cardlens.operators.similarity import find_similar_vectors
from cardlens.operators.skew import SpreadRows
from cardlens.operators.vectors import (
    Moments,
    Vocabulary,
    principal_axes,
    project,
    build_sparse_vectors,
    normalize_rows,
)
from cardlens.storage.scratch import discard, materialize

PREFERENCE_DIM = 8
TEXT_DIM = 16

# The L2 norm of a category's preference coordinates. Every other modality has a norm of about 1.
PREFERENCE_WEIGHT = 3.0


def vertex_embeddings(
    features: DataFrame, edges: DataFrame, dimensions: int = 24, steps: int = 2
) -> DataFrame:
    """Return `vid`, `vtype` and a unit-norm `embedding`, given the `PaymentGraph.features` and `edges` tables."""
    edges = materialize(_normalize_edge_weights(edges))
    vectors, input_dim = _build_initial_vectors(features, edges)
    if not 1 <= dimensions <= input_dim:
        raise ValueError(f"An embedding has 1 to {input_dim} dimensions.")
    adjacency = build_adjacency(edges, carry=["weight"])
    non_category_edges = SpreadRows(
        adjacency.filter(~_is_category()), ["vid"], ["neighbor"]
    )
    for _ in range(steps):
        previous = vectors
        vectors = materialize(
            _smooth_vectors(
                vectors, adjacency.filter(_is_category()), non_category_edges, input_dim
            )
        )
        discard(previous)
    moments = Moments(vectors, input_dim)
    _, axes = principal_axes(moments.covariance, dimensions)
    embedded = project(vectors, axes, -moments.mean @ axes, unit=True)
    return embedded.select(
        "vid", "vtype", col("values").cast("array<float>").alias("embedding")
    )


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Normalize `weight` so that each card's category edges sum to 1, the same weight as its owner edge."""
    raw_weight = sqrt("n")
    is_spending = col("etype") == "spent_in"
    normalized_weight = raw_weight / F.sum(raw_weight).over(Window.partitionBy("src"))
    spending_edges = edges.filter(is_spending).select(
        "src", "dst", normalized_weight.alias("weight")
    )
    return spending_edges.union(
        edges.filter(~is_spending).select("src", "dst", lit(1.0))
    )


def _compute_category_embeddings(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each category's `vid` and preference vector (`taste`), by correspondence analysis of its incoming edges."""
    categories = Vocabulary(
        vertices.filter(col("vtype") == "category").select(col("vid").alias("dst")),
        "dst",
    )
    card_vectors = build_sparse_vectors(
        categories.encode(edges), ["src"], sqrt("weight")
    )
    cooccurrence = Moments(card_vectors, len(categories)).products
    np.fill_diagonal(cooccurrence, 0)
    degrees = cooccurrence.sum(axis=0) + 1
    expected = np.outer(degrees, degrees)
    eigenvalues, axes = principal_axes(
        (cooccurrence - expected / max(degrees.sum(), 1)) / np.sqrt(expected),
        PREFERENCE_DIM,
    )
    coordinates = np.pad(
        normalize_rows(axes * eigenvalues),
        [(0, 0), (0, PREFERENCE_DIM - len(eigenvalues))],
    )
    table = pa.table(
        {
            "vid": pa.array(categories.values, pa.string()),
            "taste": matrix_to_list_array(PREFERENCE_WEIGHT * coordinates),
        }
    )
    return broadcast(vertices.sparkSession.createDataFrame(table))


def _build_initial_vectors(
    features: DataFrame, edges: DataFrame
) -> tuple[DataFrame, int]:
    """Return the initial vertex vectors and their dimension.

    Attributes are standardized per vertex type, so a missing value is imputed with that type's mean.
    """
    point = when(has_valid_coordinates(), position())
    modalities = [
        {axis: point[axis] for axis in AXES},
        {
            "score": valid_credit_score(),
            "income": log("yearly_income"),
            "count": magnitude("n_tx"),
            "amount": magnitude("net_amount"),
        },
        {name: unix_date(to_day(name)) for name in ("first_ts", "last_ts")},
    ]
    attributes = {
        name: value.cast("double")
        for modality in modalities
        for name, value in modality.items()
    }
    vertices = features.withColumns(
        {**attributes, "text": when(col("text").isNotNull(), _hashed_text_vector())}
    )
    vertices = materialize(vertices.select("vid", "vtype", "text", *attributes))
    type_stats = vertices.groupBy("vtype").agg(
        *[avg(name).alias(f"{name}_mean") for name in attributes],
        *[stddev(name).alias(f"{name}_spread") for name in attributes],
    )

    def standardize(name: str, variance_share: float) -> Column:
        z_score = try_divide(col(name) - col(f"{name}_mean"), col(f"{name}_spread"))
        return coalesce(z_score, lit(0.0)) * math.sqrt(variance_share)

    values = concat(
        coalesce("taste", array_repeat(lit(0.0), PREFERENCE_DIM)),
        coalesce("text", array_repeat(lit(0.0), TEXT_DIM)),
        array(
            *[
                standardize(name, 1 / len(modality))
                for modality in modalities
                for name in modality
            ]
        ),
    )
    # `type_stats` is safe to broadcast: it has one row for each of the three vertex types.
    vectors = vertices.join(broadcast(type_stats), "vtype").join(
        _compute_category_embeddings(vertices, edges), "vid", "left"
    )
    vectors = materialize(
        vectors.select("vid", "vtype", values.cast("array<float>").alias("values"))
    )
    return vectors, PREFERENCE_DIM + TEXT_DIM + len(attributes)


def _hashed_text_vector() -> Column:
    """Sum one pseudo-random sign vector per word, taken from the bits of its hash, and scale to roughly unit norm."""
    bit_positions = sequence(lit(0), lit(TEXT_DIM - 1))
    tokens = words("text")
    sign_sums = aggregate(
        transform(tokens, lambda token: xxhash64(token)),
        array_repeat(lit(0), TEXT_DIM),
        lambda sums, token_hash: zip_with(
            sums, bit_positions, lambda acc, bit: acc + 2 * bit_get(token_hash, bit) - 1
        ),
    )
    expected_norm = sqrt(greatest(size(tokens), lit(1)) * TEXT_DIM)
    return zip_with(
        sign_sums,
        array_repeat(expected_norm, TEXT_DIM),
        lambda value, scale: value / scale,
    )


def _is_category() -> Column:
    return col("vid").startswith("category:")


def _smooth_vectors(
    vectors: DataFrame,
    category_edges: DataFrame,
    non_category_edges: SpreadRows,
    dim: int,
) -> DataFrame:
    """Average each vector with the weighted mean of its neighbours' vectors.

    There are few categories, but they appear on most edges. Their vectors are broadcast, and are joined to the edges
    only after the edges have been shuffled.
    """

    def aggregate_messages(messages: DataFrame, output_col: str) -> DataFrame:
        sums = ", ".join(f"sum(weight * values[{i}])" for i in range(dim))
        totals = expr(f"named_struct('weight', sum(weight), 'sums', array({sums}))")
        return messages.groupBy(col("neighbor").alias("vid")).agg(
            totals.alias(output_col)
        )

    def null_safe_add(a: Column, b: Column) -> Column:
        return coalesce(a + b, a, b)

    src_vectors = vectors.select("vid", "values")
    category_sums = aggregate_messages(
        category_edges.repartition("neighbor").join(
            broadcast(src_vectors.filter(_is_category())), "vid"
        ),
        "a",
    )
    joined = vectors.join(category_sums, "vid", "left").join(
        aggregate_messages(non_category_edges.join(src_vectors), "b"), "vid", "left"
    )
    sums = coalesce(zip_with("a.sums", "b.sums", null_safe_add), "a.sums", "b.sums")
    neighbor_mean = transform(
        sums,
        lambda total: (total / null_safe_add(col("a.weight"), col("b.weight"))).cast(
            "float"
        ),
    )
    smoothed = zip_with(
        "values", neighbor_mean, lambda value, mean: ((value + mean) / 2).cast("float")
    )
    return joined.select("vid", "vtype", coalesce(smoothed, "values").alias("values"))


def run_vertex_embeddings(
    spark: SparkSession, data: str, *, dimensions: int = 24, steps: int = 2
) -> DataFrame:
    """Embed every user, card and category using the graph and its text, location, numeric and time attributes."""
    graph = PaymentGraph.load(spark, data, attributes=True).read_once()
    return vertex_embeddings(graph.features(), graph.edges(), dimensions, steps)


def run_similar_users(
    spark: SparkSession, data: str, *, k: int = 5, dimensions: int = 24
) -> DataFrame:
    """Find each user's nearest neighbours by multimodal embedding, including for users with no transactions."""
    users = run_vertex_embeddings(spark, data, dimensions=dimensions).filter(
        col("vtype") == "user"
    )
    user_id = substring_index("vid", ":", -1).cast("bigint")
    vectors = users.select(user_id.alias("id"), col("embedding").alias("values"))
    return find_similar_vectors(vectors, dimensions, k)
