"""Quad patterns: five optional terms that select quads.

``c``, ``s`` and ``p`` bind the context, subject and predicate; ``o`` binds a
resource object (flavor 1) and ``l`` a literal object (flavor 2). ``None`` is
unbound and an empty string is a bound value. All bound terms must hold, so
the empty pattern matches every quad. Binding ``o`` and ``l`` together is
rejected when the pattern is built, before any data is read.

There are 2 x 2 x 2 x 3 = 24 shapes. Terms only ever enter a plan as
literal values (``F.lit``), never as filter text, so quotes or operators in
them have no effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframe.errors import QuadStoreError
from quadframe.functions.ids import id64_py
from quadframe.schema import LITERAL, RESOURCE


@dataclass(frozen=True)
class Pattern:
    c: str | None = None
    s: str | None = None
    p: str | None = None
    o: str | None = None
    l: str | None = None

    def __post_init__(self):
        if self.o is not None and self.l is not None:
            raise QuadStoreError("a pattern cannot bind both a resource object (o) "
                                 "and a literal object (l)")
        for name in "cspol":
            v = getattr(self, name)
            if v is not None and not isinstance(v, str):
                raise QuadStoreError(f"pattern term {name} must be a string or None")

    @property
    def shape(self) -> str:
        """Bound positions, e.g. ``"cpl"``; the empty string for the empty pattern."""
        return "".join(n for n in "cspol" if getattr(self, n) is not None)

    @property
    def is_empty(self) -> bool:
        return self.shape == ""

    def condition(self, flavor="flavor", context="context", subject="subject",
                  predicate="predicate", obj="object", with_ids: bool = False) -> Column:
        """Boolean column that is true for matching quads.

        With ``with_ids`` the bound terms are also compared on their stored
        64-bit ids (``<column>_id``); the id is folded to a constant, so
        Parquet statistics and Bloom filters can skip data, while the
        string comparison still decides the match.
        """
        terms = []

        def eq(colname, value):
            terms.append(F.col(colname) == F.lit(value))
            if with_ids:
                terms.append(F.col(f"{colname}_id") == F.lit(id64_py(value)))

        if self.c is not None:
            eq(context, self.c)
        if self.s is not None:
            eq(subject, self.s)
        if self.p is not None:
            eq(predicate, self.p)
        if self.o is not None:
            terms.append(F.col(flavor) == F.lit(RESOURCE))
            eq(obj, self.o)
        if self.l is not None:
            terms.append(F.col(flavor) == F.lit(LITERAL))
            eq(obj, self.l)
        return reduce(and_, terms, F.lit(True))


def pattern(c=None, s=None, p=None, o=None, l=None) -> Pattern:
    return Pattern(c, s, p, o, l)


ALL_SHAPES = [c + s + p + obj for c in ("", "c") for s in ("", "s") for p in ("", "p")
              for obj in ("", "o", "l")]
