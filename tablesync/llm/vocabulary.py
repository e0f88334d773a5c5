"""A byte-level BPE vocabulary that encodes and decodes a whole Arrow batch at a time.

Texts are split into chunks at guaranteed word boundaries. Only the batch's distinct chunks are
normalised and split into words, and only the distinct words go through the merge rounds.
"""

import json
import re
import string
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablesync.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    row_offsets,
)
from tablesync.llm.merge_rounds import MergeTable

# Pre-tokenizer regex of vocabularies that drop whitespace and use an end-of-word suffix instead.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LOWERCASE = {"type": "Lowercase"}
_SUPPORTED_NORMALIZERS = [
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Vocabularies map each byte to a printable character: itself if printable, else one from U+0100 up.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    zip(count(0x100), sorted({*range(0x100)} - _PRINTABLE_BYTES))
)

# The last UTF-8 byte of each whitespace character.
_WHITESPACE_FINAL_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]

# Fast path: most chunks are a single word of letters that all Unicode versions treat alike. Others
# fall back to the tokenizers library's normalizer and pre-tokenizer, with its own character tables.
_PLAIN_CHUNK_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+$"

# This byte never occurs in UTF-8, so it can safely mark a word as a special token.
_SPECIAL_TOKEN_MARKER = b"\xff"


class Vocabulary:
    """A vocabulary loaded from a ``tokenizers`` JSON file and serialized to executors with tasks.

    The file's truncation, padding and post-processing are not applied. Options that would produce
    different ids from plain byte-level BPE, with or without an end-of-word suffix, raise
    ``ValueError``.
    """

    def __init__(self, path: str):
        text = Path(path).read_text(encoding="utf-8")
        spec = json.loads(text)
        tokenizer = Tokenizer.from_str(text)
        _validate_bpe_model(spec)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._lowers_case = _lowers_case(spec["normalizer"])
        self._drops_spaces = _drops_spaces(spec["pre_tokenizer"])

        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        ]
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        alphabet = [chr(code) for code in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)]
        self._inner_ids = np.array(
            [vocab[character] for character in alphabet], np.int32
        )
        self._final_ids = np.array(
            [vocab[character + suffix] for character in alphabet], np.int32
        )

        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._any_special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._word_ends = _WordBoundaries([token.encode() for token in self._specials])

        id_to_bytes = {
            token_id: _token_to_bytes(token.replace(suffix or " ", " "))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self.largest_id = max(id_to_bytes)
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.largest_id + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        data = flatten_to_bytes(texts)
        text_offsets = row_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._word_ends.between(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._encode_chunks(chunks.dictionary.cast(pa.large_string()))
        return _joined(
            ids.take(chunks.indices), np.searchsorted(chunk_offsets, text_offsets)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list to text, skipping unknown and null ids and replacing invalid UTF-8."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = to_binary_array(
            flatten_to_bytes(tokens), row_offsets(tokens)[row_offsets(id_lists)]
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain = chunks.filter(is_plain)
        plain = pc.utf8_lower(plain) if self._lowers_case else plain
        plain = pc.ascii_ltrim(plain, " ") if self._drops_spaces else plain
        fallback_chunks = [
            self._words_of(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]

        fallback_words = pa.array(
            chain.from_iterable(fallback_chunks), pa.large_binary()
        )
        words = pa.concat_arrays(
            [plain.cast(fallback_words.type), fallback_words]
        ).dictionary_encode()
        word_counts = np.ones(len(chunks), np.int64)
        word_counts[len(plain) :] = list(map(len, fallback_chunks))
        ids = self._encode_words(words.dictionary).take(words.indices)
        original_order = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        return _joined(ids, lengths_to_offsets(word_counts)).take(original_order)

    def _words_of(self, chunk: str) -> list[bytes]:
        words = []
        for part in self._any_special.split(chunk):
            if part in self._specials:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            words += [
                _token_to_bytes(word)
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data = flatten_to_bytes(words)
        offsets = row_offsets(words)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        ids, offsets = self._merges.apply(symbols, offsets)
        merged = pa.ListArray.from_arrays(offsets, ids)

        special_words = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in self._specials],
            words.type,
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], merged.type
        )
        indices = pc.add(pc.index_in(words, special_words), len(words))
        indices = pc.coalesce(indices, pa.array(np.arange(len(words))))
        return pa.concat_arrays([merged, special_ids]).take(indices)


def _joined(lists: pa.ListArray, boundaries: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive boundaries."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


class _WordBoundaries:
    """Detect, from a few neighbouring bytes, where a text can be split without changing its words.

    Boundaries fall at the start of a whitespace run, between a letter and a punctuation mark, and
    between a single line feed and a letter, but never inside a special token.
    """

    def __init__(self, special_tokens: list[bytes]):
        letters = list(string.ascii_letters.encode())
        punctuation = list(string.punctuation.encode())
        self._pairs = np.zeros((256, 256), bool)
        self._pairs[:, list(b" \n")] = ~np.isin(
            np.arange(256), _WHITESPACE_FINAL_BYTES
        )[:, None]
        self._pairs[np.ix_(letters, punctuation)] = self._pairs[ord("\n"), letters] = (
            True
        )
        for token in special_tokens:
            token_bytes = self._unaccented(np.frombuffer(token, np.uint8))
            self._pairs[token_bytes[:-1], token_bytes[1:]] = False

    def between(self, data: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent bytes has a guaranteed word boundary between them."""
        data = self._unaccented(data)
        is_boundary = self._pairs.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        line_feeds = np.flatnonzero(data[1:-1] == ord("\n")) + 1
        is_boundary[line_feeds] &= is_boundary[line_feeds - 1]
        return is_boundary

    @staticmethod
    def _unaccented(data: np.ndarray) -> np.ndarray:
        """Return a copy with both bytes of each letter from À to ÿ replaced by ASCII letters."""
        lead_indices = np.flatnonzero(data[:-1] == 0xC3)
        lead_indices = lead_indices[
            ~np.isin(data[lead_indices + 1], ["×".encode()[1], "÷".encode()[1]])
        ]
        result = data.copy()
        result[lead_indices] = result[lead_indices + 1] = ord("a")
        return result


def _validate_bpe_model(spec: dict) -> None:
    model = spec["model"]
    options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in spec["added_tokens"]:
        options += [token[name] for name in ("single_word", "lstrip", "rstrip")]
        options.append(token["normalized"] and spec["normalizer"])
    if model["type"] != "BPE" or any(options):
        raise ValueError("only plain BPE with plain special tokens is supported")


def _lowers_case(normalizer: dict | None) -> bool:
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    if any(step not in _SUPPORTED_NORMALIZERS for step in steps):
        raise ValueError(f"unsupported normalizer: {normalizer}")
    return _LOWERCASE in steps


def _drops_spaces(pre_tokenizer: dict | None) -> bool:
    match pre_tokenizer and pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return False
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _WORD_SPLIT_PATTERN
        ):
            return True
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")
