"""Pipeline that turns a raw corpus into packed training sequences.

The stages filter out documents in unknown languages, remove near duplicates, drop documents that contain a benchmark
item, redact PII, and tokenize and pack the result. Each stage takes the session, the previous stage's output, and
the corpus directory. All stages except the last preserve the input columns, regardless of their names. Every stage
processes texts of any length without truncation and returns no rows for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from cardlens.llm.batching import SMALL_BATCH_CONF
from cardlens.llm.decontamination import drop_contaminated
from cardlens.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER, add_checksum
from cardlens.llm.language import filter_by_language, train_language_identifier
from cardlens.llm.packing import pack_documents
from cardlens.llm.personal_data import redact_personal_data
from cardlens.llm.simhash import drop_near_duplicates
from cardlens.llm.tables import read_table
from cardlens.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from cardlens.session import preferring
from cardlens.storage.scratch import discard, materialize_step


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on `lang`. Drop texts that are null, have no letters, or match no single language."""
    with preferring(spark, SMALL_BATCH_CONF):
        model = train_language_identifier(docs)
    return filter_by_language(docs, model, min_fit=0)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest `doc_id`. Drop rows with a null ID."""
    with preferring(spark, SMALL_BATCH_CONF):
        return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`, and rows with a null ID."""
    with preferring(spark, SMALL_BATCH_CONF):
        return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with tags, and update `n_chars` for non-null texts. No rows are dropped."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and return its chunks, each with its token IDs and position in a packed sequence."""
    return add_checksum(
        pack_documents(
            docs,
            DocumentEncoder(resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID),
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet for the next stage.

    A stage's input and intermediate tables are released when it finishes, so only the final output remains in the
    shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        discard(docs)
        docs = stage_output
    return docs
