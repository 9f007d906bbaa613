"""A store through its working life, on irregular rows: patterns of every shape, unnamed graphs,
rejected patterns, and a folder that takes adds, removals and a rewrite."""

import itertools

import pytest

from conftest import as_set, quads
from quadframe import DEFAULT_CONTEXT, QuadStore, QuadStoreError
from quadframe.sources.folder import StoreFolder

# Made-up facts of two museums. Terms recur in different places: "loan" is a text and a
# resource, m:rome a context, a subject and an object.
FACTS = [
    (1, "m:rome", "m:vase", "m:kind", "m:pottery"), (1, "m:rome", "m:vase", "m:seen", "m:oslo"),
    (1, "m:oslo", "m:vase", "m:kind", "m:pottery"), (2, "m:oslo", "m:vase", "m:note", "loan"),
    (1, "m:oslo", "m:vase", "m:note", "loan"), (2, "m:oslo", "m:mask", "m:note", "loan"),
    (1, "m:oslo", "m:mask", "m:seen", "m:rome"), (1, DEFAULT_CONTEXT, "m:rome", "m:near", "m:oslo"),
    (2, DEFAULT_CONTEXT, "m:rome", "m:note", ""), (2, "m:rome", "m:vase", "m:note", "loan"),
]
PLACES = {"c": 1, "s": 2, "p": 3}


@pytest.fixture(scope="module")
def store(spark):
    return QuadStore.empty(spark).add(quads(spark, FACTS[:6])).add(quads(spark, FACTS[4:]))


def holds(fact, pattern):
    kind = {"o": 1, "l": 2}
    return all(fact[PLACES[k]] == v if k in PLACES else (fact[0], fact[4]) == (kind[k], v) for k, v in pattern.items())


def shapes():
    """Every set of bound places, bound to the terms of a fact that fits."""
    for n in range(1, 5):
        for bound in itertools.combinations("cspol", n):
            if not {"o", "l"} <= set(bound):
                fact = next(f for f in FACTS[3:] if f[0] == (1 if "o" in bound else 2 if "l" in bound else f[0]))
                yield {k: fact[PLACES[k]] if k in PLACES else fact[4] for k in bound}


def test_every_shape_selects_and_removes_what_fits(spark, store):
    patterns = list(shapes())
    assert len(patterns) == 23
    for pattern in patterns:
        fits = {f for f in FACTS if holds(f, pattern)}
        assert fits and as_set(store.select(**pattern)) == fits
        assert as_set(store.remove_matching(**pattern).df) == set(FACTS) - fits
    assert store.match().count() == len(FACTS) and store.remove_matching().count() == 0


def test_a_pattern_has_a_resource_or_a_literal(store):
    for call in (store.select, store.match, store.remove_matching):
        with pytest.raises(QuadStoreError):
            call(s="m:vase", o="loan", l="loan")


def test_exact_membership(store):
    assert all(store.contains(*fact) for fact in FACTS)
    near = [(2, *FACTS[0][1:]), (1, "m:Rome", *FACTS[0][2:]), (1, "m:rome", "m:vase ", *FACTS[0][3:]), (1, None, *FACTS[0][2:])]
    assert not any(store.contains(*quad) for quad in near)


def test_a_graph_joins_under_its_own_or_the_default_name(spark, store):
    graph = spark.createDataFrame([(1, "m:rome", "m:near", "m:oslo"), (2, "m:cup", "m:note", "new")],
                                  "flavor INT, subject STRING, predicate STRING, object STRING")
    merged = store.merge_graph(graph).merge_graph(graph, context="m:bergen").merge_graph(graph)
    assert as_set(merged.df) == set(FACTS) | {(2, DEFAULT_CONTEXT, "m:cup", "m:note", "new")} | {
        (1, "m:bergen", "m:rome", "m:near", "m:oslo"), (2, "m:bergen", "m:cup", "m:note", "new")}


def test_a_saved_store_takes_changes_and_a_rewrite(spark, store, tmp_folder):
    folder = StoreFolder(spark, f"{tmp_folder}/museums")
    folder.save(store.df, files=3)
    kept = folder.version_files()
    folder.remove(quads(spark, [FACTS[3], FACTS[8], (2, *FACTS[0][1:])]))  # the last has the wrong flavor
    folder.append(quads(spark, [FACTS[8], FACTS[9]]))
    folder.add_delta(quads(spark, [FACTS[0], (1, "m:oslo", "m:cup", "m:kind", "m:glass")]))
    want = set(FACTS) - {FACTS[3]} | {(1, "m:oslo", "m:cup", "m:kind", "m:glass")}
    assert folder.version_files() == kept and as_set(folder.scan()) == want and folder.scan().count() == len(want)
    folder.compact(files=1)
    assert len(folder.version_files()) == 1 and as_set(folder.scan()) == want
    assert as_set(folder.open().select(p="m:kind")) == {f for f in want if f[3] == "m:kind"}
