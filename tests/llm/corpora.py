"""Small test corpora. All texts, addresses and numbers are synthetic."""

import os
import random
import re
import string

from tokenizers import Tokenizer

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "TWO WORDS",
    "École ÉCOLE école İstanbul ΟΔΟΣ",
    "no break em\x85next\x1csep \x00 nul",
    "﻿😀 smile 😀 smile 😀 smile 😀",
    "12345 678 !!!",
    "a a a a a a",
    "line\n\nline\nline \n \n \nline",
]


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark, rows):
    return create_df(spark, list(rows), "doc_id long, text string").repartition(3)


def prose(seed, words=80, letters=string.ascii_lowercase):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
