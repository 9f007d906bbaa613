"""Random sequences of store operations compared with a Python set of quads:
select and remove split the store exactly, add is idempotent, and the
property-graph and key-value layouts give back the same quads."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import as_set, quads
from quadframe import QuadStore
from quadframe.operators import entities as ent
from quadframe.operators.graph import GraphLayout

# Small vocabularies so that operations often hit the same quads; the empty
# string, a trailing space and a non-ASCII literal are terms like any other.
CTX = ["ex:g1", "ex:g2", ""]
SUBJ = ["ex:a", "ex:b", "ex:a "]
PRED = ["ex:p", "ex:q"]
OBJ = ["ex:a", "ex:o", "café", ""]

quad = st.tuples(st.sampled_from([1, 2]), st.sampled_from(CTX), st.sampled_from(SUBJ),
                 st.sampled_from(PRED), st.sampled_from(OBJ))


def maybe(xs):
    return st.one_of(st.none(), st.sampled_from(xs))


@st.composite
def pattern(draw):
    obj = draw(st.sampled_from(["none", "o", "l"]))
    pat = dict(c=draw(maybe(CTX)), s=draw(maybe(SUBJ)), p=draw(maybe(PRED)))
    if obj != "none":
        pat[obj] = draw(st.sampled_from(OBJ))
    return pat


def py_match(q, c=None, s=None, p=None, o=None, l=None):
    f, qc, qs, qp, qo = q
    return ((c is None or qc == c) and (s is None or qs == s) and (p is None or qp == p)
            and (o is None or (f == 1 and qo == o)) and (l is None or (f == 2 and qo == l)))


op = st.one_of(
    st.tuples(st.just("add"), st.lists(quad, max_size=6)),
    st.tuples(st.just("remove"), st.lists(quad, max_size=4)),
    st.tuples(st.just("remove_matching"), pattern()),
)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(start=st.lists(quad, max_size=12), ops=st.lists(op, max_size=4), probe=pattern())
def test_operations_match_a_python_set(spark, start, ops, probe):
    store = QuadStore.empty(spark).add(quads(spark, start))
    model = set(start)
    for name, arg in ops:
        if name == "add":
            store, model = store.add(quads(spark, arg)), model | set(arg)
        elif name == "remove":
            store, model = store.remove(quads(spark, arg)), model - set(arg)
        else:
            store = store.remove_matching(**arg)
            model = {q for q in model if not py_match(q, **arg)}
    assert as_set(store.df) == model
    assert store.df.count() == len(model)
    hit = as_set(store.select(**probe))
    miss = as_set(store.remove_matching(**probe).df)
    assert hit == {q for q in model if py_match(q, **probe)}
    assert hit | miss == model and not (hit & miss)


@SETTINGS
@given(rows=st.lists(quad, max_size=12))
def test_add_is_idempotent_and_layouts_round_trip(spark, rows):
    df = quads(spark, rows)
    once = QuadStore.empty(spark).add(df)
    twice = once.add(df)
    assert as_set(twice.df) == set(rows) and twice.count() == len(set(rows))
    assert as_set(GraphLayout.of(df).to_quads()) == set(rows)
    assert as_set(ent.from_entities(ent.to_entities(df))) == set(rows)


change = st.tuples(st.integers(min_value=1, max_value=6), st.sampled_from(["add", "remove", "touch"]),
                   quad)


@SETTINGS
@given(start=st.lists(quad, max_size=10), log=st.lists(change, max_size=12))
def test_change_actions_turn_the_entities_into_the_applied_store(spark, start, log):
    from quadframe.operators import changes as ch

    rows = [(seq, op_, *q) for seq, op_, q in log]
    changes = spark.createDataFrame(
        rows, "seq BIGINT, op STRING, flavor INT, context STRING, subject STRING, "
              "predicate STRING, object STRING")
    # The Python model: per quad the highest seq decides, a remove winning a tie.
    decided = {}
    for seq, op_, q in log:
        if op_ in ("add", "remove"):
            decided[q] = max(decided.get(q, (0, False)), (seq, op_ == "remove"))
    after = {q for q in set(start) if q not in decided} | {
        q for q, (_, is_remove) in decided.items() if not is_remove}
    store = quads(spark, start)
    acts = ent.change_actions(store, ch.decide(changes)).collect()
    upserts = {(r["f"], r["c"], r["s"], r["p"], r["o"]) for r in acts if r["action"] == "upsert"}
    deletes = {(r["f"], r["c"], r["s"], r["p"], r["o"]) for r in acts if r["action"] == "delete"}
    assert upserts.isdisjoint(set(start)) and deletes <= set(start)
    assert (set(start) - deletes) | upserts == after
