import pytest

from tablesync.llm import queries
from tablesync.llm.bpe import load_vocabulary
from tablesync.llm.pii import SpanModel, made_up_examples


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir) -> dict:
    """Return the sample corpus rows keyed by ``doc_id``."""
    return {
        row.doc_id: row for row in queries.read_documents(spark, corpus_dir).collect()
    }


@pytest.fixture(scope="session")
def byte_vocabulary():
    return load_vocabulary(queries.ENCODING_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary():
    return load_vocabulary(queries.PACKING_VOCABULARY)


@pytest.fixture(scope="session")
def span_model(spark):
    return SpanModel.fit(made_up_examples(spark))
