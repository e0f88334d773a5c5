"""Queries that run each operator over a full stored corpus with production parameters.

A corpus is a directory with ``documents.parquet`` (``doc_id, text, lang, source, n_chars``) and
``labels.parquet`` (``doc_id, quality``). Where an operator's output is large, such as token ids,
these queries return digests of it instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import bpe
from tablesync.llm.exact import find_exact_duplicates
from tablesync.llm.language import UNDETERMINED, fit_dictionaries, identify_languages
from tablesync.llm.lines import dedup_lines
from tablesync.llm.packing import pack_documents
from tablesync.llm.pii import SpanModel, find_pii, made_up_examples
from tablesync.llm.pii.candidates import PII_TYPES
from tablesync.llm.quality import classify_quality
from tablesync.llm.rules import REPETITIVE, TOO_SHORT, plan_cascade
from tablesync.llm.sharding import assign_shards
from tablesync.llm.simhash import find_near_duplicates
from tablesync.sources.sizes import repartition_if_small

ENCODING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Spark creates at most one scan task per this many bytes, so smaller inputs leave cores idle.
_TASK_BYTES = 4 << 20


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a corpus whose files are too few and too small for the scan to use every core."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_if_small(docs, _TASK_BYTES)
        if len(docs.inputFiles()) < cores
        else docs
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents of a corpus."""
    return repartition_small_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of a corpus, excluding the holdout set."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which no model is trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def source_and_section() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as the host and path for documents without a URL."""
    return F.col("source"), F.col("lang")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether the margin is too low to accept it."""
    docs = read_documents(spark, data_dir)
    return identify_languages(docs, fit_dictionaries(docs.where(~held_out()))).select(
        "doc_id",
        held_out(),
        F.col("best_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "margin",
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule, and the cascade result."""
    docs = read_documents(spark, data_dir)
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = (TOO_SHORT.rejects(F.col) | REPETITIVE.rejects(F.col)).alias(
        "base_failed"
    )
    evaluated_df = plan_cascade(docs, reported=metrics).apply(docs)
    return evaluated_df.select("doc_id", *metrics, base_failed, "kept")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters_df.select("doc_id", fingerprint, "component_id", "kept")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(ENCODING_VOCABULARY)
    return bpe.encode_and_decode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without lines that duplicate an earlier one, and the number removed."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences; return each piece with its token ids and checksum."""
    vocabulary = bpe.load_vocabulary(PACKING_VOCABULARY)
    pieces_df = pack_documents(docs, vocabulary, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    position_cols = ["doc_tokens", "sequence_id", "offset"]
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, *position_cols, "ids"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_packed_pieces(read_documents(spark, data_dir)).drop("ids")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    ``law`` names the balancing strategy: equal bytes per shard. Shard boundaries are recomputed
    when the shard count grows, so ``grown_shard`` cannot be known in advance and is null.
    """
    return assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text score, site priors and combined score, and whether it is kept."""
    docs = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    score_cols = ["text_score", "host_prior", "path_prior", "score"]
    classified_df = classify_quality(docs, labels, *source_and_section())
    return classified_df.select("doc_id", held_out(), *score_cols, "kept")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("doc_key")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's certain spans, and a list of all its spans."""
    spans_df = find_pii(
        read_documents(spark, data_dir), SpanModel.fit(made_up_examples(spark))
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        ordered_spans = F.concat(*[filter_by_kind(spans, kind) for kind in PII_TYPES])
        span_strings = F.transform(
            ordered_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(certain_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
