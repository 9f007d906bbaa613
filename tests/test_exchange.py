"""Literals taken apart, N-Quads lines, merged names, replaced graphs and compared copies on hand-written rows."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import as_set, quads
from quadframe import DEFAULT_CONTEXT
from quadframe.functions import literals as lit
from quadframe.operators import ingest, resources, setops

D = "ex:dt/"


def test_literal_parts(spark):
    cases = {
        "12.50^^ex:dt/decimal": ("12.50", "ex:dt/decimal", None, 12.5, None),
        "-7^^ex:dt/integer": ("-7", "ex:dt/integer", None, -7.0, None),
        "7.5^^ex:dt/integer": ("7.5", "ex:dt/integer", None, None, None),
        " 7^^ex:dt/integer": (" 7", "ex:dt/integer", None, None, None),
        "7\n^^ex:dt/integer": ("7\n", "ex:dt/integer", None, None, None),
        "2024-02-29^^ex:dt/date": ("2024-02-29", "ex:dt/date", None, None, dt.date(2024, 2, 29)),
        "2023-02-29^^ex:dt/date": ("2023-02-29", "ex:dt/date", None, None, None),
        "a^^ex:x^^ex:y": ("a^^ex:x", "ex:y", None, None, None),
        "a^^ex:x^^no iri": ("a^^ex:x^^no iri", None, None, None, None),
        "a@b^^nothing": ("a@b^^nothing", None, None, None, None),
        "chat@fr": ("chat", None, "fr", None, None),
        "two\nlines@zh-Hant-TW": ("two\nlines", None, "zh-Hant-TW", None, None),
        "chat@fr ": ("chat@fr ", None, None, None, None),
        "chat@fr\n": ("chat@fr\n", None, None, None, None),
        "@en": ("", None, "en", None, None),
        "chat@en-": ("chat@en-", None, None, None, None),
        "chat@en--GB": ("chat@en--GB", None, None, None, None),
        "chat@e1": ("chat@e1", None, None, None, None),
        "chat@a" + "-b" * 50_000: ("chat", None, "a" + "-b" * 50_000, None, None),
        "": ("", None, None, None, None),
    }
    value, datatype, language = lit.literal_parts(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in cases], "text STRING").select(
        "text", value.alias("v"), datatype.alias("d"), language.alias("l")) \
        .select("*", lit.number_of(F.col("v"), F.col("d"), D + "integer", D + "decimal"), lit.date_of(F.col("v"), F.col("d"), D + "date"))
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == cases


def test_nquads_lines(spark):
    cases = {
        (1, DEFAULT_CONTEXT, "ex:s", "ex:p", "_:b1"): "<ex:s> <ex:p> _:b1 .",
        (1, "ex:g", "_:b1", "ex:p", "ex:a<b>|é\x01"): "_:b1 <ex:p> <ex:a\\u003Cb\\u003E\\u007Cé\\u0001> <ex:g> .",
        (2, "_:g", "ex:s", "ex:p", 'say "hi"\\\r\n\tthere@en-GB'): '<ex:s> <ex:p> "say \\"hi\\"\\\\\\r\\n\tthere"@en-GB _:g .',
        (2, "ex:g", "ex:s", "ex:p", "5^^ex:d{1}"): '<ex:s> <ex:p> "5"^^<ex:d\\u007B1\\u007D> <ex:g> .',
        (2, "ex:g", "ex:s", "ex:p", ""): '<ex:s> <ex:p> "" <ex:g> .',
    }
    rows = quads(spark, list(cases)).select("*", lit.nquads_line().alias("line")).collect()
    assert {tuple(r[:5]): r[5] for r in rows} == cases


def test_same_resources_get_one_name(spark):
    same = [("ex:b", "ex:c"), ("ex:d", "ex:c"), ("ex:a", "ex:d"), ("ex:y", "ex:x"), ("ex:x", "ex:y"), ("ex:z", "ex:z")]
    facts = [(1, "ex:g", "ex:d", "ex:p", "ex:y"), (1, "ex:g", "ex:b", "ex:p", "ex:x"), (2, "ex:g", "ex:b", "ex:p", "ex:x"),
             (1, "ex:b", "ex:z", "ex:b", "ex:q")]
    store = quads(spark, facts + [(1, f"ex:g{i}", a, "ex:same", b) for i, (a, b) in enumerate(same)])
    names = resources.names_of_same(store, "ex:same")
    assert as_set(names) == {("ex:b", "ex:a"), ("ex:c", "ex:a"), ("ex:d", "ex:a"), ("ex:y", "ex:x")}
    merged = resources.merge_same(store, names, "ex:same")
    want = {(1, "ex:g", "ex:a", "ex:p", "ex:x"), (2, "ex:g", "ex:a", "ex:p", "ex:x"), facts[3]}
    assert as_set(merged) == want and merged.count() == len(want)
    again = resources.merge_same(merged, resources.names_of_same(merged, "ex:same"), "ex:same")
    assert as_set(again) == want


def test_only_the_latest_submission_of_a_graph_counts(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    sent = spark.createDataFrame([
        (1, 10, "ex:a", 1, "ex:old", "ex:p", "ex:o", t1), (2, 11, "ex:a", 1, "ex:new", "ex:p", "ex:o", t2),
        (3, 12, "ex:a", 1, "ex:newer", "ex:p", "ex:o", t2), (4, 9, None, 2, "ex:s", "ex:p", "x", t1),
        (5, 9, "ex:b", 1, "ex:s", "ex:p", "not a resource", t1), (6, 9, DEFAULT_CONTEXT, 2, "ex:s", "ex:p", "y", t1)],
        "triple_id LONG, batch_id LONG, graph STRING, flavor INT, subject STRING, predicate STRING, object STRING, submitted_at TIMESTAMP_NTZ")
    good, skipped = ingest.split_triples(ingest.latest_submissions(sent))
    assert [r["triple_id"] for r in skipped.collect()] == [5]
    store = quads(spark, [(1, c, "ex:s", "ex:p", "ex:o") for c in ("ex:a", "ex:b", "ex:c", DEFAULT_CONTEXT)])
    contexts = setops.triples_to_quads(sent).select("context")
    once = setops.replace_contexts(store, good, contexts)
    want = {(1, "ex:a", "ex:newer", "ex:p", "ex:o"), (1, "ex:c", "ex:s", "ex:p", "ex:o"),
            (2, DEFAULT_CONTEXT, "ex:s", "ex:p", "x"), (2, DEFAULT_CONTEXT, "ex:s", "ex:p", "y")}
    assert as_set(once) == want and as_set(setops.replace_contexts(once, good, contexts)) == want


def test_copies_that_agree_give_no_rows(spark):
    a, b = (1, "ex:g", "ex:s", "ex:p", "x"), (2, "ex:g", "ex:s", "ex:p", "x")
    found = setops.compare_copies({"one": quads(spark, [a, a, b]), "two": quads(spark, [a]), "three": quads(spark, [a, a])})
    assert as_set(found) == {(*b, True, False, False)}


def test_a_resource_table_keeps_each_list_apart(spark):
    rows = [(1, "g1", "s", "type", "B"), (1, "g2", "s", "type", "B"), (1, "g1", "s", "type", "a"), (2, "g1", "s", "type", "C"),
            (2, "g1", "s", "name", "é"), (2, "g1", "s", "name", "z"), (2, "g1", "t", "other", "x")]
    table = resources.resource_table(quads(spark, rows), {"types": (1, "type"), "names": (2, "name")})
    assert {r["subject"]: (r["types"], r["names"], r["n_quads"]) for r in table.collect()} == {
        "s": (["B", "a"], ["z", "é"], 6), "t": ([], [], 1)}
