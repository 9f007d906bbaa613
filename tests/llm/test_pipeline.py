import hashlib

import corpus_pipeline
import pytest
from llm.llm_rows import prose
from tokenizers import Tokenizer

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in rows], DOCS)


def kept(stage, spark, rows, folder):
    out = stage(spark, documents(spark, rows).repartition(2), folder)
    assert out.columns == [c.split()[0] for c in DOCS.split(", ")]
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=repr)


@pytest.fixture()
def folder(spark, tmp_folder):
    spark.createDataFrame([(1, prose(50, 30)), (2, None)], "item_id LONG, text STRING").write.parquet(f"{tmp_folder}/benchmark.parquet")
    return tmp_folder


def test_only_texts_with_letters_have_a_language(spark, folder):
    rows = [(1, prose(1, 20)), (None, prose(2, 20)), (3, "12 ½"), (3, "a word"), (4, None), (5, "")]
    want = sorted([rows[0], rows[1], rows[3]], key=repr)
    assert kept(corpus_pipeline.keep_known_languages, spark, rows, folder) == want
    unlabelled = documents(spark, rows).selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang", "source", "n_chars")
    found = corpus_pipeline.keep_known_languages(spark, unlabelled, folder).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in found), key=repr) == want


def test_different_texts_stay_whatever_their_ids(spark, folder):
    texts = [prose(i, 60) for i in range(5)]
    rows = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (9, texts[0]), (None, texts[0]), (8, texts[4] + " more"),
            (2, texts[4]), (5, None), (6, ""), (6, "")]
    want = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[4]), (5, None), (6, ""), (6, "")]
    assert kept(corpus_pipeline.keep_one_of_similar, spark, rows, folder) == sorted(want, key=repr)


def test_benchmark_passages_go_and_their_namesakes_stay(spark, folder):
    leak = prose(9, 40) + " " + prose(50, 30)
    rows = [(1, leak), (1, prose(10, 40)), (None, leak), (None, prose(11, 40)), (4, None)]
    assert kept(corpus_pipeline.drop_benchmark, spark, rows, folder) == sorted([rows[1], rows[3], rows[4]], key=repr)


def test_personal_data_is_replaced_in_every_row(spark, folder):
    rows = [(1, "write to ann@mail.test"), (1, "nothing"), (None, "write to ann@mail.test"), (2, None)]  # a made-up address
    found = kept(corpus_pipeline.replace_personal_data, spark, rows, folder)
    assert len(found) == 4 and not any("ann@mail.test" in (t or "") for _, t in found) and (1, "nothing") in found


def test_the_encoded_corpus_holds_every_token(spark, docs, rows, tokenizer, tmp_folder):
    library = Tokenizer.from_file(tokenizer)
    corpus_pipeline.encode(spark, docs, tmp_folder).write.parquet(f"{tmp_folder}/encoded")
    found = [(r["doc_id"], list(r["ids"]), r["n_tokens"], r["decoded_sha256"])
             for r in spark.read.parquet(f"{tmp_folder}/encoded").collect()]
    wanted = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted.append((i, ids, len(ids), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_all_stages(spark, folder, tokenizer):
    texts = [prose(i, 60) for i in range(4)]
    rows = [(1, texts[0]), (2, texts[0]), (None, texts[1]), (3, texts[2] + " " + prose(50, 30)), (4, "123"), (4, texts[3])]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.run(spark, folder).collect()
    library = Tokenizer.from_file(tokenizer)
    assert sorted((library.decode(r["ids"]) for r in done)) == sorted([texts[0], texts[1], texts[3]])


def test_no_documents(spark, folder, tokenizer):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
