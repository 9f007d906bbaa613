import os

import pytest
from llm.llm_rows import prose


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def docs(spark):
    """Small documents with nulls, empty and long texts, repeated rows and columns named like results."""
    base = prose(1, 300)
    texts = [
        base, base, base.replace("alpha", "ALPHA", 2), base + " and one more word", prose(2, 40), prose(3, 4), prose(3, 4),
        "", " \n\t ", None, "Ünïcödé  wörds\n\n and\ttabs \x1c odd\u2028lines 'tis we'll 12²½ 東京 😀 <|endoftext|>end ",
        "x" * 5000, "a b\n" * 3000, prose(4, 6000), "one\ntwo\none\n\n \none",
    ]
    rows = [(i, t, "en", "host", 0, 7.5) for i, t in enumerate(texts)]
    rows += [rows[4], (None, base, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_tokens INT, row DOUBLE").repartition(3)


@pytest.fixture()
def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]
