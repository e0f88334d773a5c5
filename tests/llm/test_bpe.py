import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest

from tablesync.llm import bpe, queries
from tablesync.llm.batches import slice_batches
from tablesync.llm.merge_rounds import MergeTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_reference_tokenizer,
    prose,
)
from tests.support import to_multiset, create_df

FRAGMENTS = [*"  \n\n\t\rast'.<|>=1éÉà×İΣßſЖ中２😀\x00\x1c\x85\xa0 ̸́", "re", "aaaa"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


def test_merges_apply_by_rank_left_to_right_within_word_boundaries():
    table = MergeTable([(0, 1, 2), (0, 0, 3), (3, 3, 4)])
    ids, offsets = table.apply(
        np.array([0, 0, 1, 0, 0, 0, 0, 0, 1]), np.array([0, 3, 8, 9])
    )
    assert (ids.tolist(), offsets.tolist()) == ([0, 2, 4, 0, 1], [0, 2, 4, 5])


@pytest.mark.parametrize(
    "name", [queries.ENCODING_VOCABULARY, queries.PACKING_VOCABULARY]
)
def test_encode_matches_reference_tokenizer_on_edge_cases(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    texts += [f" {chr(code)}a {chr(code)}." for code in range(0x3100)]
    texts += ["a" * 100_001, " " * 50_000, prose(1, 2000).replace(" ", "")]
    expected = load_reference_tokenizer(name).encode_batch(
        texts, add_special_tokens=False
    )
    encode = bpe.load_vocabulary(name).encode
    actual = [
        ids
        for batch in slice_batches([pa.array(texts)], 1 << 17)
        for ids in encode(batch).tolist()
    ]
    assert actual == [encoding.ids for encoding in expected]


def test_decode_matches_reference_tokenizer_on_random_ids(byte_vocabulary):
    rng = random.Random(0)
    candidate_ids = [*range(94, 256), 50256, 60_000, 262]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 8)) for _ in range(5000)]
    expected = load_reference_tokenizer(queries.ENCODING_VOCABULARY).decode_batch(
        id_lists, False
    )
    assert (
        byte_vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32()))).tolist()
        == expected
    )


def test_encode_decode_round_trip_preserves_text(spark, byte_vocabulary):
    texts = [*EDGE_CASE_TEXTS, "a  <|endoftext|>b", prose(1, 500_000)]
    encoded_df = bpe.encode(documents(spark, texts), byte_vocabulary)
    rows = collect_by_doc_id(
        bpe.decode(encoded_df, byte_vocabulary).select("doc_id", "decoded")
    )
    assert [rows[n].decoded for n in range(len(texts))] == [
        text or "" for text in texts
    ]


def test_decode_skips_null_and_unknown_ids(spark, byte_vocabulary):
    ids_df = create_df(
        spark, [(None,), ([],), ([None, 64, -1, 10**6],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(ids_df, byte_vocabulary).collect()] == [
        "",
        "",
        "a",
    ]


def test_round_trip_report_hashes_match_reference_tokenizer(spark, corpus_dir, corpus):
    tokenizer = load_reference_tokenizer(queries.ENCODING_VOCABULARY)
    expected = []
    for doc_id, row in corpus.items():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        contents = (np.array(ids, "<u4").tobytes(), row.text.encode())
        expected.append(
            (doc_id, len(ids), *[hashlib.sha256(c).hexdigest() for c in contents])
        )
    assert to_multiset(queries.bpe_round_trip(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "section, change",
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"add_prefix_space": True})],
)
def test_rejects_tokenizer_options_that_change_token_ids(tmp_path, section, change):
    spec = json.loads(load_reference_tokenizer(queries.ENCODING_VOCABULARY).to_str())
    spec[section] |= change
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        bpe.load_vocabulary("other.json", str(tmp_path))
