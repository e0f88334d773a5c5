"""Shared operator helpers for document keys, sampling and adding result columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.skew import find_hot_keys
from tablesync.sources.workspace import staged

_SAMPLING_RESOLUTION = 1 << 40


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return ``doc_key``, a struct of id and text hash that distinguishes documents sharing an id.

    The key is never null and sorts by id, with null ids first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    fields = F.inline(F.array(struct_col))
    expanded_df = df.select("*", fields)
    base_df = df.drop(*expanded_df.columns[len(df.columns) :])
    return expanded_df if base_df.columns == df.columns else base_df.select("*", fields)


def last_document_by_key() -> Column:
    """Return a group's last ``doc`` struct, ordered by ``doc_key``, then its other fields as JSON.

    The tie breaker makes the result independent of row order and deterministic across task retries.
    """
    doc = F.col("doc")
    sort_key = F.struct(
        doc["doc_id"], F.xxhash64(doc["text"]), F.to_json(doc.dropFields("text"))
    )
    return F.max_by(doc, sort_key).alias("doc")


def select_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``doc_key`` in ``keys_df``, using ``last_document_by_key``."""
    # Cast to the other side's exact key type so that deduplication and the join share one shuffle.
    key = document_key().cast(keys_df.schema["doc_key"].dataType).alias("doc_key")
    deduplicated_df = (
        docs.select(key, F.struct("*").alias("doc"))
        .groupBy("doc_key")
        .agg(last_document_by_key())
    )
    return deduplicated_df.join(
        keys_df.select("doc_key"), "doc_key", "left_semi"
    ).select("doc.*")


def salt_hot_ids(df: DataFrame) -> DataFrame:
    """Add the salt column ``copy``, which is unique per row for hot ids and 0 otherwise.

    Hashing id, text and ``copy`` then distributes even large numbers of identical rows evenly.
    """
    return find_hot_keys(df, ["doc_id"]).route(
        df,
        ordinary=lambda cold_df: cold_df.withColumn("copy", F.lit(0).cast("long")),
        crowded=lambda hot_df: staged(
            hot_df.withColumn("copy", F.monotonically_increasing_id())
        ),
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing their values, independently of partitioning."""
    rank = F.pmod(F.xxhash64("*"), F.lit(_SAMPLING_RESOLUTION))
    # Pre-filter so that the final top-k stays small regardless of the number of input tasks.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    candidates = df.select(rank.alias("rank"), F.struct("*").alias("row"))
    candidates = candidates.where(F.col("rank") < fraction * _SAMPLING_RESOLUTION)
    return staged(candidates.orderBy("rank").limit(max_rows).select("row.*"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Repartitioning with an explicit count stops AQE from coalescing small but expensive partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
