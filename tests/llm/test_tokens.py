import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from llm.llm_rows import as_rows
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadframe.llm import bpe, token_counts, token_files


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'.!sdlre\x1c\x85  aA1²éßΩ東😀"), st.characters(codec="utf-8"))))
def test_ids_equal_the_librarys(tokenizer, library, text):
    coder = bpe.load(tokenizer)
    ids = coder.ids(text)
    assert ids.tolist() == _ids(library, text)
    assert coder.text(ids) == text


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.none() | st.text(st.one_of(
    st.sampled_from(" \n\t\r'.!sdlre\x0b\x1c\x7f\x85\xa0 　’×÷  aA1²éßɏΩж東😀"), st.characters(codec="utf-8"))), max_size=8),
    special=st.sampled_from(["", "<|endoftext|>"]), skip=st.integers(0, 2))
def test_ids_of_columns_equal_the_librarys(tokenizer, library, texts, special, skip):
    texts = [t and t + special * (i % 3 == 1) for i, t in enumerate(texts)]
    found = bpe.load(tokenizer).id_lists(pa.array(texts, pa.string())[skip:])
    assert found.to_pylist() == [_ids(library, t) for t in texts[skip:]]


def test_a_word_is_encoded_once_whatever_follows_it(tokenizer):
    coder = bpe.ByteBpe(tokenizer)
    coder.id_lists(pa.array(["épa word, word. word!\nword word", None, "word word,"]))
    assert {p.decode() for p in coder.pieces} == {"épa", " word", "word", ",", ".", "!", "\n"}


@pytest.mark.parametrize("letters", ["ab", "the", "a", "01", "=-", "éa", "etaoinshrdlu"])
def test_long_unsplit_text_is_joined_from_parts(tokenizer, library, letters):
    coder = bpe.ByteBpe(tokenizer, leaf_chars=16)
    for seed in range(20):
        draw = random.Random(seed)
        text = "start " + "".join(draw.choice(letters) for _ in range(draw.randint(17, 700)))
        assert coder.ids(text).tolist() == _ids(library, text)


def test_encode_and_decode_every_row(docs, rows, tokenizer, library):
    coded = bpe.encode(docs, tokenizer)
    assert set(docs.columns) < set(coded.columns)
    found = [(r["doc_id"], r["text"], list(r["ids"])) for r in coded.collect()]
    assert sorted(found, key=repr) == sorted(((i, t, _ids(library, t)) for i, t in rows), key=repr)
    back = bpe.decode(coded, tokenizer, into="back")
    assert as_rows(back, "doc_id", "back") == sorted(((i, t or "") for i, t in rows), key=repr)
    both = [(r["doc_id"], list(r["ids"]), r["decoded"]) for r in bpe.round_trip(docs, tokenizer).collect()]
    assert sorted(both, key=repr) == sorted(((i, _ids(library, t), t or "") for i, t in rows), key=repr)


@pytest.mark.parametrize("chunk, overlap", [(65_536, 1_024), (500, 20), (100, 1)])
def test_counts_do_not_depend_on_chunks(docs, rows, tokenizer, library, chunk, overlap):
    found = token_counts.count_tokens(docs, tokenizer, 300, chunk, overlap)
    wanted = [(i, len((t or "").encode()), n := len(_ids(library, t)), n > 300) for i, t in rows]
    assert as_rows(found, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(wanted, key=repr)


@pytest.mark.parametrize("chunk, overlap", [(40, 12), (90, 60)])
def test_splices_of_tricky_texts(spark, tokenizer, library, chunk, overlap):
    draw, texts = random.Random(chunk), []
    for letters in (" \n\t'.!sdlre", "a", "ab", "'s ", "'re!", "東京の 　", "é\x85 \x1cx", "01 ", "  x", "etaoinshrdlu", "=-'s"):
        texts += ["".join(draw.choice(letters) for _ in range(draw.randint(1, 900))) for _ in range(25)]
    texts += ["we'rebel" * 60, "x" * 999 + " " * 300, " " * 700, "<|endoftext|>" * 40, "don't!'s" * 70]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, tokenizer, 300, chunk, overlap).collect()}
    assert [t for i, t in enumerate(texts) if found[i] != len(_ids(library, t))] == []


def test_token_files_hold_all_ids_in_order(spark, docs, rows, tokenizer, library, tmp_folder):
    path = f"{tmp_folder}/tokens"
    docs = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_files.write_tokens(docs, tokenizer, path)
    wanted, start = [], 0
    for i, text in sorted({r for r in rows if r[0] is not None}):
        ids = _ids(library, text) + [0]
        wanted.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    index = token_files.token_index(spark, path)
    assert sorted(tuple(r) for r in index.collect()) == wanted
    some = token_files.read_tokens(spark, path, [3, 9, 77])
    assert {r["doc_id"]: len(r["ids"]) for r in some.collect()} == {i: n for i, _, n, _ in wanted if i in (3, 9)}


def test_empty_tables(spark, docs, tokenizer, tmp_folder):
    none = docs.limit(0)
    assert bpe.decode(bpe.encode(none, tokenizer), tokenizer).count() == 0
    assert bpe.round_trip(none, tokenizer).count() == 0
    assert token_counts.count_tokens(none, tokenizer).count() == 0
    token_files.write_tokens(none, tokenizer, f"{tmp_folder}/none")
    assert token_files.token_index(spark, f"{tmp_folder}/none").count() == 0
