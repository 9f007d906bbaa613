"""Checks on terms and the first rule a raw quad record breaks.

A record is valid when its flavor is 1 or 2, subject, predicate and object are
not null, and subject, predicate, a non-null context and a resource object
are non-empty and hold no ASCII white space. Literal objects may be anything.
Terms are compared exactly and never trimmed or normalised.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space that a resource may not hold: tab, line feed, vertical
# tab, form feed, carriage return and space (Java regular expression class).
ASCII_SPACE_CLASS = r"[\t\n\x0B\f\r ]"

NULL_TERM = "null_term"
BAD_FLAVOR = "bad_flavor"
BAD_RESOURCE = "bad_resource"
TOO_LONG = "too_long"
REASONS = [NULL_TERM, BAD_FLAVOR, BAD_RESOURCE, TOO_LONG]


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def has_ascii_space(col) -> Column:
    return _c(col).rlike(ASCII_SPACE_CLASS)


def is_bad_resource(col) -> Column:
    """True when a non-null resource term is empty or holds ASCII white space."""
    c = _c(col)
    return (c == "") | has_ascii_space(c)


def longest_term(cols=("context", "subject", "predicate", "object")) -> Column:
    """Length in Unicode code points of the longest non-null term."""
    return F.greatest(*[F.coalesce(F.length(_c(x)), F.lit(0)) for x in cols])


def reject_reason(max_len: int | None = None, flavor="flavor", context="context",
                  subject="subject", predicate="predicate", obj="object") -> Column:
    """The first rule a quad record breaks, or null when it is valid.

    Order: ``null_term`` (flavor, subject, predicate or object null),
    ``bad_flavor`` (not 1 or 2), ``bad_resource`` (subject, predicate, a
    non-null context or a flavor-1 object empty or holding ASCII white space),
    then ``too_long`` (a term over ``max_len`` code points) when a cap is given.
    A null context is no fault: it takes the default context later.
    """
    fl, ctx, s, p, o = map(_c, (flavor, context, subject, predicate, obj))
    null_term = reduce(or_, [x.isNull() for x in (fl, s, p, o)])
    bad_flavor = ~fl.isin(1, 2)
    bad_resource = (is_bad_resource(s) | is_bad_resource(p)
                    | (ctx.isNotNull() & is_bad_resource(ctx))
                    | ((fl == 1) & is_bad_resource(o)))
    reason = (F.when(null_term, F.lit(NULL_TERM))
              .when(bad_flavor, F.lit(BAD_FLAVOR))
              .when(bad_resource, F.lit(BAD_RESOURCE)))
    if max_len is not None:
        reason = reason.when(longest_term((ctx, s, p, o)) > F.lit(int(max_len)), F.lit(TOO_LONG))
    return reason
