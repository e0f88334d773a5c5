import zlib
from collections import Counter

import pytest

from tablesync.llm import queries
from tablesync.llm.sharding import assign_shards, write_shards
from tablesync.operators.skew import HOT_KEY_THRESHOLD_CONF
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, create_docs_df
from tests.support import to_multiset, get_executed_plan


def validate_shard_sizes(rows, num_shards):
    """Assert that each shard's slots are contiguous, and return the shard sizes in bytes."""
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]


def test_sample_corpus_shards_are_balanced_within_document_size(
    spark, corpus_dir, corpus
):
    rows = queries.byte_balanced_shards(spark, corpus_dir).collect()
    encoded_texts = {doc_id: row.text.encode() for doc_id, row in corpus.items()}
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "bytes")
        for n, text in encoded_texts.items()
    ]
    assert to_multiset([row[:4] for row in rows]) == to_multiset(expected)
    sizes = validate_shard_sizes(rows, 24)
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(sum(sizes[:n]) - n * sum(sizes) / 24) <= max_doc_size / 2 for n in range(24)
    )


def test_skewed_text_is_split_across_shards_within_tolerance(spark):
    docs_df = documents(
        spark, ["a copy" if n % 3 == 0 else str(n // 3) for n in range(30_000)]
    )
    sharded_df = assign_shards(docs_df, 7, tolerance=0.002)
    assert get_executed_plan(sharded_df).count("Exchange hashpartitioning") == 1
    rows = sharded_df.collect()
    sizes = validate_shard_sizes(rows, 7)
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.004)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        "a copy"
    ]
    assert to_multiset(
        assign_shards(docs_df.repartition(11), 7, tolerance=0.002)
    ) == to_multiset(rows)


def test_identical_rows_are_assigned_to_same_shard(spark):
    rows = assign_shards(create_docs_df(spark, [(None, None)] * 50), 4).collect()
    assert sorted(validate_shard_sizes(rows, 4)) == [0, 0, 0, 400]


def test_hot_key_duplicates_are_split_across_shards(spark, configure):
    configure(HOT_KEY_THRESHOLD_CONF, 6)
    rows = assign_shards(create_docs_df(spark, [(None, None)] * 400), 4).collect()
    assert validate_shard_sizes(rows, 4) == [800] * 4


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(30))])
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
    ) == to_multiset(docs_df)
