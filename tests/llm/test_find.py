import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm.llm_rows import as_rows, prose

from quadframe.llm import decontaminate, jaccard_join, language_id, licenses, line_frequency, warc
from quadframe.llm.license_rules import signatures


def _words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _components(rows):
    sets = [(i, _shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and label[i] != label[j] and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((i, len(s), label[i]) for i, s in sets)


def _edited(seed, base, edits):
    words, draw = base.split(), np.random.default_rng(seed)
    for at in draw.integers(len(words), size=edits):
        words[at] = f"new{draw.integers(1000)}"
    return " ".join(words)


@pytest.mark.parametrize("group_shingles, exact", [(2_000_000, False), (3_000, False), (3_000, True)])
def test_similar_documents_equal_all_pairs(spark, docs, rows, group_shingles, exact):
    base, other = prose(50, 200), prose(51, 120)
    more = [(100 + i, _edited(i, base, i % 9)) for i in range(60)] + [(200 + i, _edited(i, other, i % 5)) for i in range(30)]
    known = [r for r in {*rows} if r[0] is not None] + more
    found = jaccard_join.similar_documents(
        spark.createDataFrame(known, "doc_id LONG, text STRING").repartition(4), group_shingles, exact)
    assert as_rows(found, "doc_id", "n_shingles", "component_id") == sorted(_components(known), key=repr)


def test_similar_documents_with_odd_rows(docs, rows):
    found = jaccard_join.similar_documents(docs)
    assert found.count() == len(rows)
    assert found.filter("doc_id IS NULL").first()["component_id"] == 0
    for exact in (False, True):
        assert jaccard_join.similar_documents(docs.limit(0), exact=exact).count() == 0


def test_linked_sets_share_one_of_their_rarest_shingles():
    draw = np.random.default_rng(5)
    for _ in range(2000):
        used = draw.integers(4, size=jaccard_join.BUCKETS)
        both = draw.integers(1 << 60, size=draw.integers(1, 60), dtype=np.uint64)
        a, b = (np.unique(np.concatenate([both, draw.integers(1 << 60, size=draw.integers(0, 9), dtype=np.uint64)])) for _ in "ab")
        common = len(np.intersect1d(a, b))
        if 100 * common >= 80 * (len(a) + len(b) - common):
            assert len(np.intersect1d(jaccard_join.rarest(a, used), jaccard_join.rarest(b, used)))
    assert len(jaccard_join.rarest(a[:0], used)) == 0
    assert [len(jaccard_join.rarest(np.arange(n, dtype=np.uint64), used)) for n in (1, 4, 5, 10, 11)] == [1, 1, 2, 3, 3]


def test_tree_join_equals_all_pairs():
    draw = np.random.default_rng(3)
    for n in (1, 2, 9, 150):
        core = draw.integers(1 << 60, size=80, dtype=np.uint64)
        sets = [np.unique(np.concatenate([draw.choice(core, draw.integers(50, 80), replace=False),
                                          draw.integers(1 << 60, size=draw.integers(0, 12), dtype=np.uint64)]))
                for _ in range(n)]
        found = jaccard_join.tree_join(sets)
        label = list(range(n))
        for i in range(n):
            for j in range(i):
                common = len(np.intersect1d(sets[i], sets[j]))
                if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                    a, b = label[i], label[j]
                    label = [min(a, b) if x in (a, b) else x for x in label]
        assert found.tolist() == label


def test_benchmark_passages_equal_a_plain_search(spark, docs, rows):
    long, short = prose(4, 6000).split(), prose(3, 4)
    items = [("7", " ".join(long[100:130])), ("10", " ".join(long[120:131]) + " and more words after the passage"),
             ("3", short), ("4", "ODD, lines!"), ("5", None), ("6", "..."), ("7", prose(9, 30)), ("8", "word " * 15)]
    found = decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id STRING, text STRING"), 64)
    wanted = []
    for i, text in rows:
        words, hit, names = _words(text), set(), set()
        for name, item in items:
            item = _words(item)
            size = min(10, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else set()
            at = [k for k in range(len(words) - size + 1) if tuple(words[k:k + size]) in windows]
            hit.update(x for k in at for x in range(k, k + size))
            names |= {name} if at else set()
        wanted.append((i, len(words), len(hit), sorted(names)))
    assert as_rows(found, "doc_id", "n_words", "n_hit", "item_ids") == sorted(wanted, key=repr)
    assert {w[0] for w in wanted if w[2]} == {5, 6, 13}


def test_line_rules_equal_a_plain_count(spark, docs, rows):
    # Made-up pages of one host that share a footer.
    pages = [(1000 + i, f"{prose(i, 30)}\nAll Rights reserved, {i}!", "footer") for i in range(8)]
    pages.append((2000, "all rights reserved\nshort text", "footer"))
    given = docs.select("doc_id", "text", "source").unionByName(
        spark.createDataFrame(pages, "doc_id LONG, text STRING, source STRING"))
    found = line_frequency.rate_documents(given, max_documents=5, min_words=3)
    wanted = []
    for i, text in [*rows, *[(p[0], p[1]) for p in pages]]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = {r for r, n in Counter(runs).items() if n > 1}
        repeated = {x for k, r in enumerate(runs) if r in often for x in range(k, k + 5)}
        wanted.append((i, len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text or "")),
                       len(lines) - len(set(lines)), len(repeated)))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert as_rows(found, *names) == sorted(wanted, key=repr)
    hosts = {r["doc_id"]: r for r in found.collect()}
    assert [hosts[1000 + i]["n_removed_words"] for i in range(8)] == [4] * 8 and hosts[1003]["kept"]
    assert hosts[2000]["n_removed_words"] == 3 and not hosts[2000]["kept"] and not hosts[2000]["base_failed"]
    assert line_frequency.rate_documents(given.limit(0)).count() == 0


def test_boilerplate_depends_on_the_size_of_the_host(spark):
    # Made-up pages: a footer on every page of a small host, on a tenth and on a hundredth of a large one's.
    def page(i, host, footer):
        return i, f"{prose(i, 12)}\n{footer}", host

    pages = [page(i, "small", "all rights reserved") for i in range(8)] + [page(i, "tiny", "see you soon") for i in range(10, 13)]
    pages += [page(1000 + i, "large", "read more here" if i % 10 == 0 else "ask us" if i % 100 == 1 else f"end {prose(i, 3)}")
              for i in range(12_000)]
    found = line_frequency.rate_documents(spark.createDataFrame(pages, "doc_id LONG, text STRING, source STRING"))
    removed = {r["doc_id"]: r["n_removed_words"] for r in found.collect()}
    wanted = {i: 3 * (host == "small" or text.endswith("read more here")) for i, text, host in pages}
    assert removed == wanted


def test_rows_of_figures_are_no_boilerplate(spark):
    # Made-up tables of figures that share one ruler.
    pages = [(i, "\n".join(f"{i}{k} | {k * i + 7}" for k in range(9)) + "\n-- \t --", "host") for i in range(100, 120)]
    found = line_frequency.rate_documents(spark.createDataFrame(pages, "doc_id LONG, text STRING, source STRING"))
    assert {(r["n_removed_words"], r["kept"]) for r in found.collect()} == {(2, True)}


def test_licenses(spark, docs, rows):
    # Made-up licence lines.
    texts = {
        1: "Released under the MIT License.\nSee The  MIT-License, or the mit license",
        2: "Licensed under the Apache License, Version 2.0", 3: "Licensed under CC BY-NC 4.0",
        4: "// SPDX-License-Identifier: GPL-3.0-or-later", 5: "the mitt license", 6: "GNU Affero General Public License v3",
        7: "This work is licensed under the GNU General Public License, version 3.", 8: "nothing", 9: None,
    }
    found = {r["doc_id"]: r for r in licenses.scan_licenses(
        spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")).collect()}
    places = {i: [tuple(p) for p in r["places"]] for i, r in found.items()}
    assert places == {**{i: [] for i in texts}, 1: [(1, "mit")], 2: [(3, "apache-2")], 3: [(2, "cc-by-nc")]}
    labels = {i: {d["label"] for d in r["detections"]} for i, r in found.items()}
    assert labels == {1: {"mit"}, 2: {"apache-2"}, 3: {"cc-by-nc"}, 4: {"gpl-3"}, 5: set(), 6: {"agpl-3"}, 7: {"gpl-3"},
                      8: set(), 9: set()}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    counted = licenses.scan_licenses(docs)
    assert as_rows(counted, "doc_id", "n_words") == sorted(((i, len(_words(t))) for i, t in rows), key=repr)


def test_licence_phrases_equal_a_plain_count(spark):
    # Made-up rows of the phrases' words, whole phrases and parts of them among others.
    draw = np.random.default_rng(8)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    parts = [*phrases, "the MIT license", "Apache License", "CC BY", "under", "cc"]
    texts = ["".join(w + draw.choice([" ", " ", " ", "-", ",\n", "_"]) for w in " ".join(draw.choice(parts, 5)).split())
             for _ in range(200)]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"))

    def places(words):
        return sorted((k, label) for phrase, label in phrases.items() for k in range(len(words))
                      if words[k:k + len(phrase.split())] == phrase.split())

    wanted = {i: places(_words(text)) for i, text in enumerate(texts)}
    assert {r["doc_id"]: [tuple(p) for p in r["places"]] for r in found.collect()} == wanted


def test_every_signature_holds_its_keyword_and_a_hint():
    rules = signatures()
    assert len(rules) > 200
    for label, sure, keyword, expression in rules:
        re.compile(expression)
        assert 0 < sure <= 100 and any(h in expression or h in keyword for h in [*licenses._HINTS, "cc by"]), label


def test_languages_of_texts_not_learned_from(spark):
    # Made-up words with the endings of two close pairs of languages.
    parts = {"en": "the th er ing ed sh ly", "de": "der sch ein ung keit ich lich", "fr": "le eau ment oi que eux",
             "es": "el os ción ado ie ll"}

    def text(lang, seed):
        draw = np.random.default_rng(seed)
        return " ".join("".join(draw.choice(parts[lang].split(), draw.integers(1, 4))) for _ in range(40))

    rows = [(k * 100 + i, text(lang, k * 100 + i), lang) for k, lang in enumerate(parts) for i in range(60)]
    odd = [(900, None, "en"), (901, "", None), (902, "12 ... 34", "fr"), (None, "der Schein", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id LONG, text STRING, lang STRING")
    model = language_id.train(docs.filter("doc_id % 2 = 0"))
    found = docs.withColumn("found", language_id.language(docs["text"], model)).select("doc_id", "lang", "found.*").toPandas()
    tested = found.iloc[:240][found.iloc[:240, 0] % 2 == 1]
    assert (tested.iloc[:, 1] == tested.iloc[:, 2]).mean() > 0.97
    assert found[found["doc_id"].isin([900, 901, 902])].iloc[:, 2].tolist() == ["und"] * 3
    assert found["score"].between(0, 1).all()


def test_languages_without_anything_to_learn_from(spark):
    for rows in ([], [(1, "a text", None)], [(1, None, "en"), (2, "12 ²½Ⅷ", "en")]):
        docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
        found = docs.select(language_id.language(docs["text"], language_id.train(docs)).alias("found")).select("found.*")
        assert [tuple(r) for r in found.collect()] == [("und", 0.0)] * len(rows)


def test_only_letters_make_a_language(spark):
    rows = [(1, "plain words", "en"), (2, "²½Ⅷ 12", None), (3, "字", None), (4, "½ a", None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    found = docs.select(language_id.language(docs["text"], language_id.train(docs))["lang"]).collect()
    assert [r[0] for r in found] == ["en", "und", "en", "en"]


def test_archives_give_back_every_page(spark, tmp_folder):
    html = "<p>" + prose(1, 80) + "</p>"
    rows = [(i, f"http://a.example/{i}\r\nX: y", html + str(i % 40)) for i in range(400)]
    rows += [(500, None, None), (501, "", ""), (502, "u", "short"), (503, "u", "short"), (None, "u", html + "1"), (7, "u", html + "7")]
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING").repartition(3)
    warc.write_pages(pages, tmp_folder)
    first = defaultdict(list)
    for i, _, h in rows:
        if i is not None and len((h or "").encode()) >= 100:
            first[h].append(i)
    wanted = []
    for i, _, h in rows:
        refers = min(first[h]) if h in first and min(first[h]) != i else None
        body = (h or "").encode()
        wanted.append((i, "response" if refers is None else "revisit", refers, len(body), hashlib.sha256(body).hexdigest(),
                       (h or "") if refers is None else None))
    found = warc.read_pages(spark, tmp_folder)
    assert as_rows(found, "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "html") == sorted(wanted, key=repr)
