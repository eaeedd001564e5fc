import numpy as np
import pytest

from cardlens.llm.definitions import NEAREST_VECTORS_SQL
from cardlens.llm.jobs import run_nearest_vectors
from cardlens.llm.search import quantize, top_k_search, write_shards
from cardlens.llm.vector_shards import DOCS_PER_BLOCK, BlockIndex, Shard, ShardSearch
from tests.llm.support import with_conflicting_columns
from tests.support import connect_duckdb, create_df, sort_rows, tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: dict, docs: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, doc)), doc_id)
            for doc_id, doc in docs.items()
            if doc_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(hits)


def test_job_matches_reference_sql(spark, medium_data):
    expected = connect_duckdb(medium_data).sql(NEAREST_VECTORS_SQL).fetchall()
    assert tuples(run_nearest_vectors(spark, medium_data)) == sort_rows(expected)


@pytest.mark.parametrize("scale", [1, 10_001, 2**29 + 1])
def test_handles_ties_and_negative_and_large_values_across_shards(spark, scale):
    rng = np.random.default_rng(0)
    docs = {
        i - 20: (rng.integers(-1, 2, rng.integers(0, 6)) * scale).tolist()
        for i in range(150)
    }
    queries = dict(list(docs.items())[::3])
    query_rows = [(None, [1]), (900, None), (901, [1, None]), *queries.items()]
    docs_df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, [*docs.items(), *query_rows]),
        "shard",
        "group",
        "score",
    )
    hits = top_k_search(
        create_df(spark, VECTOR_SCHEMA, query_rows), docs_df, 4, task_components=200
    )
    assert tuples(hits) == brute_force_top_k(queries, docs, 4)


def test_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, None),
        (3, [None, 1.0]),
        (4, [np.nan, 1.0]),
        (5, [-np.inf, 0.0]),
    ]
    vectors = quantize(create_df(spark, "vec_id bigint, embedding array<float>", rows))
    assert tuples(top_k_search(vectors, vectors, 5)) == [
        (0, 1, 1, 127 * 256),
        (1, 1, 0, 127 * 256),
    ]
    assert (
        top_k_search(vectors, vectors.limit(0), 5).isEmpty()
        and top_k_search(vectors.limit(0), vectors, 5).isEmpty()
    )


def test_prunes_blocks_of_unrelated_topics():
    rng = np.random.default_rng(1)
    vectors = (
        np.repeat(np.eye(32), 64, axis=0) * 100 + rng.integers(-3, 4, (2048, 32))
    ).astype(float)
    index = BlockIndex(vectors)
    queries = vectors[::256]
    rows, _ = index.search(queries, 5, np.full(len(queries), -1))
    assert (
        rows == np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert index.blocks_scored * DOCS_PER_BLOCK < 0.1 * len(vectors) * len(queries)


def test_prunes_shards_of_unrelated_topics_regardless_of_id_order(spark, tmp_path):
    rng = np.random.default_rng(2)
    shard_dir = f"file:{tmp_path}"
    topics = rng.integers(0, 16, 1024)
    vectors = np.eye(16, dtype=np.int64)[topics] * 100 + rng.integers(-3, 4, (1024, 16))
    docs = dict(enumerate(vectors.tolist()))
    query_ids = np.flatnonzero(topics == 5)
    shards_read = []
    shards = write_shards(
        create_df(spark, VECTOR_SCHEMA, list(docs.items())), shard_dir, 2, 32, 16
    ).collect()

    def read_shard(shard_index: int) -> Shard:
        shards_read.append(shard_index)
        return Shard.read(shard_dir, shards[shard_index].shard)

    shard_bounds = np.array([shard.extremes for shard in shards])
    hits = ShardSearch(
        Shard(query_ids, vectors[query_ids]), shard_bounds, 5, True, None
    ).hits(read_shard)
    expected = brute_force_top_k(
        {query_id: docs[query_id] for query_id in query_ids.tolist()}, docs, 5
    )
    assert [tuple(hit.values()) for hit in hits.to_pylist()] == [
        (query_id, *hit) for query_id, _, *hit in expected
    ]
    assert len(shards) >= 32 and len(shards_read) <= 4


def test_ties_between_duplicate_vectors_across_shards_break_by_smallest_id(spark):
    docs = {
        vec_id: [128, -129] if vec_id % 3 else [vec_id % 7, -vec_id]
        for vec_id in range(300)
    }
    queries = dict(list(docs.items())[::10])
    queries_df, docs_df = (
        create_df(spark, VECTOR_SCHEMA, list(rows.items())) for rows in (queries, docs)
    )
    assert tuples(
        top_k_search(queries_df, docs_df, 3, task_components=50)
    ) == brute_force_top_k(queries, docs, 3)
