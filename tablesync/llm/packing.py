"""Pack tokenised documents into fixed-length training sequences.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into
groups of a few thousand, which is the only shuffle, and each group is packed by multiway
differencing. During the shuffle, token ids use the narrowest integer type that fits the vocabulary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    slice_batches,
    lengths_to_offsets,
    row_offsets,
)
from tablesync.llm.bpe import ENCODE_BATCH_BYTES
from tablesync.llm.differencing import fit
from tablesync.llm.documents import text_or_empty, salt_hot_ids
from tablesync.llm.vocabulary import Vocabulary

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = 2048,
    group_pieces: int = 8192,
) -> DataFrame:
    """Encode each document, append ``eos_id`` and pack its pieces into sequences.

    Returns, for each piece: ``doc_id``, ``start`` and ``length`` (within the document),
    ``doc_tokens``, ``ids`` (binary, little-endian unsigned 32-bit), ``sequence_id`` (unique but not
    consecutive) and ``offset`` (contiguous from 0 within the sequence). A task packs up to roughly
    ``group_pieces`` pieces at a time. The result does not depend on the input partitioning.

    Null or empty text encodes to just ``eos_id``. Every row is packed, even if its id is null or
    duplicated; pieces of equal length are processed in id order. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    if not 0 <= eos_id < 1 << 32:
        raise ValueError("the end id must be an unsigned 32-bit number")
    id_dtype = np.min_scalar_type(max(vocabulary.largest_id, eos_id)).newbyteorder("<")

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_metadata = batch.drop_columns("text")
            for texts in slice_batches([batch["text"]], ENCODE_BATCH_BYTES):
                yield _split_into_pieces(
                    doc_metadata, vocabulary.encode(texts), eos_id, capacity, id_dtype
                )
                doc_metadata = doc_metadata[len(texts) :]

    def pack(group: pa.Table) -> pa.Table:
        return _widen_token_ids(_pack_group(group, capacity), id_dtype)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Each token covers at least one byte, so this bounds the piece count without encoding.
    max_pieces = (
        texts.agg(F.sum(F.floor(F.octet_length("text") / capacity) + 1)).first()[0] or 0
    )
    num_groups = max_pieces // group_pieces + 1
    return (
        salt_hot_ids(texts)
        .mapInArrow(encode_and_split, f"{_PIECE_SCHEMA}, copy long")
        .withColumn(
            "group",
            F.pmod(F.xxhash64("doc_id", "copy", "start", "ids"), F.lit(num_groups)),
        )
        .drop("copy")
        .groupBy("group")
        .applyInArrow(pack, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with its padded ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.sum("length").alias("length"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _split_into_pieces(
    doc_metadata: pa.RecordBatch,
    id_lists: pa.Array,
    eos_id: int,
    capacity: int,
    id_dtype: np.dtype,
) -> pa.RecordBatch:
    offsets = row_offsets(id_lists)
    ids = np.insert(id_lists.flatten().to_numpy().astype(id_dtype), offsets[1:], eos_id)
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_idx = np.arange(len(piece_counts)).repeat(piece_counts)
    start = (
        np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    ) * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_metadata["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(ids, lengths_to_offsets(length)).cast(pa.binary()),
            "copy": doc_metadata["copy"].take(doc_idx),
        }
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([(name, "ascending") for name in group.column_names])
    lengths = group["length"].to_numpy()
    partial_idx = np.flatnonzero(lengths < capacity)
    sequences = [
        partial_idx[items] for items in fit(lengths[partial_idx].tolist(), capacity)
    ]
    sequences += list(np.flatnonzero(lengths == capacity)[:, None])

    sequence_ids, offsets = np.zeros((2, len(group)), np.int64)
    for sequence_id, piece_idx in enumerate(sequences, group["group"][0].as_py() << 32):
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            lengths_to_offsets(lengths[piece_idx])[:-1],
        )
    packed = group.drop_columns("group").append_column("sequence_id", [sequence_ids])
    return packed.append_column("offset", [offsets])


def _widen_token_ids(pieces: pa.Table, id_dtype: np.dtype) -> pa.Table:
    ids = flatten_to_bytes(pieces["ids"].combine_chunks()).view(id_dtype).astype("<u4")
    widened_ids = to_binary_array(
        ids, lengths_to_offsets(pieces["length"].to_numpy())
    ).cast(pa.binary())
    return pieces.set_column(pieces.column_names.index("ids"), "ids", widened_ids)
