"""Compression-based language identification.

A text compresses best with a dictionary built from its own language. Each language has a
raw-content zstandard dictionary made by concatenating its most frequent words.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import slice_batches
from tablesync.llm.documents import text_or_empty, with_struct_fields
from tablesync.llm.expressions import make_struct

UNDETERMINED = "und"

_PASSAGE_CHARS = 1024

# Compress in blocks; otherwise a long text would match against itself instead of the dictionary.
_BLOCK_BYTES = 4096

_PREDICTION_SCHEMA = (
    "best_language string, confidence double, margin double, language string"
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    passages: int = 512,
    dictionary_bytes: int = 32 << 10,
    sample_size: int = 50_000,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` value from at most ``passages`` of its documents.

    Texts are hashed into ``passages`` slots, and the text with the lowest hash in each slot
    contributes a 1,024-character passage. Duplicates therefore count once, and a dominant language
    is spread over many keys. At most ``sample_size`` passages are sampled in total, using the same
    slots for every language. Rows with no language and passages with no letters are ignored.
    """
    text_hash = F.xxhash64("text")
    start = F.pmod(
        F.xxhash64(text_hash), F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1))
    )
    passage = F.substring("text", start.cast("int") + 1, _PASSAGE_CHARS)
    sample = (
        with_struct_fields(
            labelled_docs.select("lang", "text").dropna(),
            make_struct(rank=text_hash, passage=passage),
        )
        .where(F.col("passage").rlike(r"\p{L}"))
        .groupBy("lang", F.pmod("rank", F.lit(passages)).alias("slot"))
        .agg(F.min_by("passage", "rank").alias("passage"))
        .orderBy("slot", "lang")
        .limit(sample_size)
        .toArrow()
    )
    counts_by_language = defaultdict(Counter)
    for language, words in zip(sample["lang"].to_pylist(), _words(sample["passage"])):
        counts_by_language[language].update(set(words))
    # Put the most frequent words last, where back-references are cheapest.
    return {
        language: _pad_words(sorted(sorted(counts), key=counts.get))[-dictionary_bytes:]
        for language, counts in counts_by_language.items()
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 6,
) -> DataFrame:
    """Compress all words of each text, including repeats, with every dictionary and add:

    - ``best_language``: the language with the smallest compressed size; ties are broken by name.
    - ``confidence``: its normalized likelihood (0 to 1); each byte saved doubles the likelihood.
    - ``margin``: its size reduction relative to the second-best language, as a fraction.
    - ``language``: ``best_language``, or ``und`` if the margin is below ``min_margin``.

    Texts that are null or have no letters get ``und`` for both languages and zero for both scores,
    as do all texts if there are no dictionaries. With a single dictionary the margin is 1. Rows are
    classified independently without a shuffle, so duplicate rows are preserved. Existing columns
    with these four names are replaced.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(content, level)
            for content in dictionaries_bc.value.values()
        ]
        for texts in slice_batches(batches):
            normalized = list(map(_pad_words, _words(texts)))
            sizes = [
                [_compressed_size(text, compressor) for text in normalized]
                for compressor in compressors
            ]
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            yield _predict_languages(
                list(dictionaries_bc.value),
                np.array(sizes, float),
                has_letters,
                min_margin,
            )

    return with_struct_fields(docs, predict(text_or_empty()))


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split each text into lowercase words, dropping digits and symbols as uninformative."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    return (text.split() for text in letters.cast(pa.binary()).to_pylist())


def _pad_words(words: Iterable[bytes]) -> bytes:
    """Pad each word with a space on both sides so short words reach the minimum match length."""
    return b" %b " % b"  ".join(words)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    starts = range(0, len(text), _BLOCK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _BLOCK_BYTES])) for start in starts
    )


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level, dictionary, write_content_size=False)


def _predict_languages(
    languages: list[str], sizes: np.ndarray, has_letters: np.ndarray, min_margin: float
) -> pa.Array:
    """Compute predictions from a matrix of compressed sizes with one row per language."""
    labels = np.array([*languages, UNDETERMINED])
    best_idx = np.full(len(has_letters), len(languages))
    confidence, margin = np.zeros((2, len(has_letters)))
    if languages:
        sizes = sizes[:, has_letters]
        sorted_sizes = np.sort(sizes, axis=0)
        best_idx[has_letters] = sizes.argmin(axis=0)
        confidence[has_letters] = 1 / np.exp2(sorted_sizes[0] - sorted_sizes).sum(
            axis=0
        )
        margin[has_letters] = (
            1 - sorted_sizes[0] / sorted_sizes[1] if len(languages) > 1 else 1
        )
    predicted = np.where(margin >= min_margin, labels[best_idx], UNDETERMINED)
    return pa.StructArray.from_arrays(
        [labels[best_idx], confidence, margin, predicted],
        ["best_language", "confidence", "margin", "language"],
    )
