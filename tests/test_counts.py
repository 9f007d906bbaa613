"""Counting many patterns in one pass: the broadcast and the shuffle plan both
give the brute-force count of every pattern, odd patterns included."""

from conftest import quads
from quadframe.operators import counts as cnt

STORE = [(1, "ex:g", "ex:a", "ex:p", "ex:b"), (2, "ex:g", "ex:a", "ex:p", "ex:b"),
         (2, "ex:g", "ex:a", "ex:name", ""), (1, "ex:h", "ex:b", "ex:p", "ex:a"),
         (2, "ex:h", "ex:b", "ex:name", "B " * 600), (1, "ex:h", "ex:a", "ex:q", "ex:b")]

# (pattern_id, c, s, p, o, l)
PATTERNS = [
    (1, None, None, None, None, None),          # empty: every quad
    (2, "ex:g", None, None, None, None),
    (3, None, None, "ex:p", "ex:b", None),      # resource object only
    (4, None, None, "ex:p", None, "ex:b"),      # literal with the same text
    (5, None, "ex:a", "ex:name", None, ""),     # an empty string is bound
    (6, None, None, None, "ex:b", "ex:b"),      # o and l together: no count
    (7, "ex:nowhere", None, None, None, None),  # no match: zero
    (8, None, "ex:b", None, None, "B " * 600),  # a long literal
    (9, "ex:h", "ex:a", "ex:q", "ex:b", None),
]


def _brute(pid, c, s, p, o, l):
    if o is not None and l is not None:
        return None
    return sum(1 for q in STORE
               if (c is None or q[1] == c) and (s is None or q[2] == s)
               and (p is None or q[3] == p)
               and (o is None or (q[0] == 1 and q[4] == o))
               and (l is None or (q[0] == 2 and q[4] == l)))


def test_pattern_counts_equal_a_plain_count(spark):
    store = quads(spark, STORE)
    kind = "pattern_id BIGINT, c STRING, s STRING, p STRING, o STRING, l STRING"
    found = cnt.count_patterns(store, spark.createDataFrame(PATTERNS, kind))
    assert {r["pattern_id"]: r["n"] for r in found.collect()} == {row[0]: _brute(*row) for row in PATTERNS}
    # a table without a valid pattern, and one without any
    invalid = spark.createDataFrame([(1, None, None, None, "a", "b")], kind)
    assert [tuple(r) for r in cnt.count_patterns(store, invalid).collect()] == [(1, None)]
    assert cnt.count_patterns(store, invalid.limit(0)).count() == 0


def test_an_empty_store_has_statistics_for_each_term(spark):
    rows = {r["column"]: tuple(r)[1:] for r in cnt.analyze(quads(spark, [])).collect()}
    assert rows == {c: (0, 0, None) for c in ("context", "subject", "predicate", "object")}
