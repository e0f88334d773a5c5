import numpy as np

import corpus_pipeline
from tablesync.llm import queries
from tests.llm.corpora import load_reference_tokenizer, prose
from tests.support import create_df


def test_packed_output_reflects_all_pipeline_stages(spark, tmp_path):
    long_text = prose("long", 5000)
    # The email address and password are synthetic test data.
    pii_text = f"{prose('private')} ann@post.example password=0a1b2c3d4e5f6a7b8c"
    texts = {n: prose(n) if n % 2 else prose(n).replace(" ", "$$$ ") for n in range(40)}
    texts |= {
        50: prose("copy"),
        51: prose("copy").capitalize(),
        52: long_text,
        53: f"{long_text} more",
    }
    texts |= {54: pii_text, 55: None, 56: prose(56).replace(" ", "### ")}
    rows = [(n, text, "en", "site", len(text or "")) for n, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    create_df(spark, rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = create_df(
        spark, [(n, n % 2) for n in range(40)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    tokens_by_doc_id = {}
    for chunk in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc_id.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )

    texts[54] = f"{prose('private')} [EMAIL] password=[SECRET]"
    tokenizer = load_reference_tokenizer(queries.PACKING_VOCABULARY)
    expected_doc_ids = [*range(1, 40, 2), 51, 52, 54]
    assert tokens_by_doc_id == {
        n: [*tokenizer.encode(texts[n]).ids, 1] for n in expected_doc_ids
    }
