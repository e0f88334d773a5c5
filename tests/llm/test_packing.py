import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablesync.llm import queries
from tablesync.llm.differencing import balance_windows, fit
from tablesync.llm.packing import assemble_sequences, pack_documents
from tablesync.operators.skew import HOT_KEY_THRESHOLD_CONF
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    prose,
    create_docs_df,
)
from tests.support import to_multiset, get_executed_plan


def validate_sequence_lengths(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the lengths."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *expected_offsets, total = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == expected_offsets and total <= capacity
    return [
        sum(chunk.length for chunk in sequence_chunks)
        for sequence_chunks in sequences.values()
    ]


def test_differencing_matches_textbook_partitions():
    assert sorted(total for total, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(total for total, _ in balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]
    assert sorted(
        total for total, _ in balance_windows([5, 5, 5, 4, 4, 3, 3, 1], 3)
    ) == [9, 10, 11]


def test_window_count_increases_until_all_items_fit():
    assert len(fit([6] * 1000, 10)) == 1000
    assert len(fit([5] * 1000, 10)) == 500


@given(st.lists(st.integers(1, 30), max_size=80))
def test_each_item_is_assigned_to_one_window_within_capacity(lengths):
    windows = fit(lengths, 30)
    assert sorted(i for window in windows for i in window) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in window) <= 30 for window in windows)


def test_sample_corpus_is_fully_packed_with_high_utilization(spark, corpus_dir, corpus):
    chunks = queries.sequence_packing(spark, corpus_dir).collect()
    tokenizer = load_reference_tokenizer(queries.PACKING_VOCABULARY)
    expected = []
    for doc_id, row in corpus.items():
        token_ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), 2048):
            chunk_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk_tokens),
                    zlib.crc32(chunk_tokens),
                    len(token_ids),
                )
            )
    assert to_multiset([chunk[:5] for chunk in chunks]) == to_multiset(expected)
    assert np.mean(validate_sequence_lengths(chunks, 2048)) > 0.97 * 2048


def test_assembled_sequences_contain_chunks_and_padding(spark, word_vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, prose(1)), (3, "one"), (40, "a " * 15)]
    chunks = pack_documents(
        create_docs_df(spark, rows), word_vocabulary, 1, capacity=16, group_pieces=8
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks, 7, 16).collect()
    }
    chunks = chunks.collect()
    validate_sequence_lengths(chunks, 16)
    assert sum(chunk.start == 0 for chunk in chunks) == len(rows)
    assert {chunk.ids for chunk in chunks if chunk.doc_id in (0, 1, 2)} == {b"\1\0\0\0"}
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.ids[4 * sequence.length :] == b"\7\0\0\0" * (
            16 - sequence.length
        )


def test_hot_key_duplicates_are_split_across_packing_groups(
    spark, word_vocabulary, configure
):
    configure(HOT_KEY_THRESHOLD_CONF, 6)
    docs_df = create_docs_df(spark, [(None, "the same")] * 400)
    chunks = pack_documents(docs_df, word_vocabulary, 1, group_pieces=50).collect()
    lengths = validate_sequence_lengths(chunks, 2048)
    assert sum(lengths) == 3 * 400 and max(lengths) < 3 * 100


def test_packing_uses_one_shuffle_and_is_independent_of_partitioning(
    spark, word_vocabulary
):
    docs_df = documents(spark, [prose(n % 7, n % 7) for n in range(100)])
    first_df, second_df = (
        pack_documents(
            docs_df.repartition(num_partitions), word_vocabulary, 1, 32, group_pieces=40
        )
        for num_partitions in (2, 5)
    )
    assert get_executed_plan(first_df).count("Exchange hashpartitioning") == 1
    assert to_multiset(first_df) == to_multiset(second_df)


@pytest.mark.parametrize("end_id", [65_535, 65_536, (1 << 32) - 1])
def test_out_of_vocabulary_end_id_is_preserved(spark, byte_vocabulary, end_id):
    text = f"{prose(1)}<|endoftext|>"
    (chunk,) = pack_documents(
        documents(spark, [text]), byte_vocabulary, end_id
    ).collect()
    token_ids = load_reference_tokenizer(queries.ENCODING_VOCABULARY).encode(text).ids
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [*token_ids, end_id]
