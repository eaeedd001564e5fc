"""Jobs that run each operator on the tables in a corpus folder and return a result small enough to inspect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cardlens.functions.columns import evaluate_once
from cardlens.llm.chat import format_conversations
from cardlens.llm.decontamination import find_contamination
from cardlens.llm.language import identify_languages, train_language_identifier
from cardlens.llm.language_model import train_and_score
from cardlens.llm.packing import WINDOW_SIZE, pack_documents
from cardlens.llm.personal_data import RULES, find_personal_data
from cardlens.llm.prefix_trie import build_prefix_trie
from cardlens.llm.quality import assess_quality
from cardlens.llm.search import quantize, top_k_search
from cardlens.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicate_groups
from cardlens.llm.source_divergence import source_divergence
from cardlens.llm.tables import in_fold, repartition_small_input, read_table
from cardlens.llm.token_files import write_token_files
from cardlens.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from cardlens.llm.toxicity import train_toxicity_model, score_toxicity
from cardlens.storage.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
STORAGE_TOKENIZER = "word_bpe_49k.json"
STORAGE_END_ID = 2


def run_toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every document for toxicity. One fifth of the labels are `held_out` for model evaluation."""
    docs_df = _read_document_texts(spark, data)
    is_held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs_df, read_table(spark, data, "labels").filter(~is_held_out)
    )
    return score_toxicity(repartition_small_input(docs_df), model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def run_nearest_vectors(
    spark: SparkSession, data: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` neighbors by inner product for each vector whose id is a multiple of `query_every`."""
    vectors_df = quantize(read_table(spark, data, "embeddings"))
    return top_k_search(
        vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k
    )


def run_benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """List the benchmark items that each document contains."""
    return find_contamination(
        _read_document_texts(spark, data), read_table(spark, data, "benchmark")
    )


def run_formatted_conversations(
    spark: SparkSession, data: str, *, trained_role: str = "assistant"
) -> DataFrame:
    """Format each conversation as a single training text, with the spans that the loss is computed on."""
    return format_conversations(
        read_table(spark, data, "conversations"), trained_role=trained_role
    )


def run_near_duplicates(
    spark: SparkSession,
    data: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        _read_document_texts(spark, data), shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def run_text_likelihoods(
    spark: SparkSession, data: str, *, model_folder: str | None = None
) -> DataFrame:
    """Score every document with a trigram model of the corpus. One seventh are `held_out` from training."""
    is_held_out = in_fold(2, 7)
    scores_df = train_and_score(
        _read_document_texts(spark, data),
        ~is_held_out,
        model_folder or new_scratch_path(spark, "trigrams"),
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def run_packed_pieces(
    spark: SparkSession,
    data: str,
    *,
    window: int = WINDOW_SIZE,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences, and list each piece with its position and a checksum of its token ids."""
    encoder = DocumentEncoder(
        tokenizer or resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return add_checksum(
        pack_documents(_read_document_texts(spark, data), encoder, window)
    ).drop("ids")


def run_stored_tokens(
    spark: SparkSession,
    data: str,
    *,
    token_folder: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to compressed files, then read them back and checksum each document."""
    encoder = DocumentEncoder(
        tokenizer or resolve_tokenizer_path(STORAGE_TOKENIZER), STORAGE_END_ID
    )
    token_files = write_token_files(
        _read_document_texts(spark, data),
        token_folder or new_scratch_path(spark, "tokens"),
        encoder,
    )
    return add_checksum(token_files.read()).drop("ids")


def run_document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict the language of every document. One quarter are `held_out` from training."""
    docs_df = read_table(spark, data, "documents").select("doc_id", "text", "lang")
    is_held_out = in_fold(2, 4)
    predictions_df = identify_languages(
        repartition_small_input(docs_df.drop("lang")),
        train_language_identifier(docs_df.filter(~is_held_out)),
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def run_personal_data_spans(spark: SparkSession, data: str) -> DataFrame:
    """Return per-document counts and a digest of the rule-based PII matches, plus all detected spans."""
    spans_df = find_personal_data(_read_document_texts(spark, data)).select(
        "doc_id", evaluate_once(col("spans")).alias("spans")
    )
    rule_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(serialize_spans(rule_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, RULES),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def run_conversation_prefixes(spark: SparkSession, data: str) -> DataFrame:
    """List each distinct conversation prefix, how many conversations share it and how much text sharing saves."""
    return build_prefix_trie(read_table(spark, data, "conversations"))


def run_source_divergence(
    spark: SparkSession, data: str, *, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Measure word distribution divergence between each language's sources, and list their most distinctive terms."""
    return source_divergence(
        read_table(spark, data, "documents"), min_documents, top_terms
    )


def run_document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Compute document quality metrics and apply rules whose accuracies are estimated from the unlabelled corpus."""
    return assess_quality(_read_document_texts(spark, data))


def add_checksum(rows: DataFrame) -> DataFrame:
    """Insert `ids_crc32`, the CRC-32 of the bytes of `ids`, immediately before the `ids` column."""
    ids_index = rows.columns.index("ids")
    return rows.select(
        *rows.columns[:ids_index],
        crc32("ids").alias("ids_crc32"),
        *rows.columns[ids_index:],
    )


def _read_document_texts(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "documents").select("doc_id", "text")
