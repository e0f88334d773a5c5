"""Batched byte-pair encoding and decoding of columns, without a shuffle."""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import to_binary_array, slice_batches, row_offsets
from tablesync.llm.documents import text_or_empty, with_struct_fields
from tablesync.llm.vocabulary import Vocabulary

# Larger batches have a higher proportion of repeated words. A task needs about ten times this
# much memory.
ENCODE_BATCH_BYTES = 16 << 20


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(os.path.join(directory or os.environ["TOKENIZER_DIR"], filename))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``ids``, the token ids of each full text, matching the tokenizers library.

    No special tokens are added, but those that appear literally in the text get their ids. Null
    text is treated as empty. Rows are encoded independently, so duplicate rows are preserved.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.encode, slice_batches(batches, ENCODE_BATCH_BYTES))

    return docs.withColumn("ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``.

    Special tokens are kept and end-of-word markers become spaces. A null list decodes to an empty
    string, null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, slice_batches(batches))

    return df.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``packed_ids`` (binary, little-endian unsigned 32-bit) and ``decoded``.

    Use this to check how a corpus round-trips through a vocabulary. It combines ``encode`` and
    ``decode`` so that each task needs one Python worker instead of two.
    """

    @F.arrow_udf("packed_ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, ENCODE_BATCH_BYTES):
            for ids in slice_batches([vocabulary.encode(texts)]):
                packed = to_binary_array(
                    ids.flatten().to_numpy().astype("<u4"), row_offsets(ids)
                )
                results = [packed.cast(pa.binary()), vocabulary.decode(ids)]
                yield pa.StructArray.from_arrays(results, ["packed_ids", "decoded"])

    return with_struct_fields(docs, round_trip_udf(text_or_empty()))
