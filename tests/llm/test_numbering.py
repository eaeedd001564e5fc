import pyarrow.parquet as pq
from pyspark.sql.functions import col

from cardlens.llm.numbering import numbered
from cardlens.session import preferring
from tests.support import create_df, tuples


def test_numbering_splits_skewed_sort_key_across_tasks(spark):
    rows = [(1 if i % 10 else i, f"word{i}") for i in range(900)]
    words = create_df(spark, "count bigint, word string", rows)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with preferring(spark, no_coalesce_conf), numbered(
        words, [-col("count"), "word"], "id"
    ) as result:
        expected = sorted(rows, key=lambda row: (-row[0], row[1]))
        assert tuples(result.select("id", "count", "word")) == [
            (i, *row) for i, row in enumerate(expected)
        ]
        rows_per_file = [
            pq.read_metadata(file).num_rows for file in result.inputFiles()
        ]
    assert max(rows_per_file) < len(rows) / 2
