"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages but the last preserve their input columns, including extra ones. Empty input produces
empty output. See the operators in ``tablesync.llm`` for how null IDs and ties are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import queries
from tablesync.llm.exact import drop_exact_duplicates
from tablesync.llm.pii import SpanModel, made_up_examples, redact_pii
from tablesync.llm.quality import drop_low_quality
from tablesync.llm.queries import repartition_small_corpus
from tablesync.llm.simhash import drop_near_duplicates
from tablesync.sources.workspace import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and wordless texts.

    Duplicates are not removed.
    """
    labels = queries.read_training_labels(spark, sf_dir)
    return drop_low_quality(
        repartition_small_corpus(docs), labels, *queries.source_and_section()
    )


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest ID. Null and empty texts compare equal."""
    return drop_exact_duplicates(repartition_small_corpus(docs))


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(
        repartition_small_corpus(docs),
        queries.SHINGLE_WORDS,
        queries.MAX_HAMMING_DISTANCE,
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows without PII are unchanged."""
    nested_df = repartition_small_corpus(docs).select(
        F.struct("*").alias("doc"), "text"
    )
    redacted_df = redact_pii(nested_df, SpanModel.fit(made_up_examples(spark)))
    doc = F.col("doc")
    redacted_text = F.col("redacted")
    redacted_doc = doc.withField("text", redacted_text).withField(
        "n_chars", F.length(redacted_text).cast("long")
    )
    return redacted_df.select(
        F.inline(F.array(F.when(F.size("spans") > 0, redacted_doc).otherwise(doc)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents. Return the packed segments with their IDs and positions."""
    return queries.build_packed_pieces(repartition_small_corpus(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_similar_texts),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared staging directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
