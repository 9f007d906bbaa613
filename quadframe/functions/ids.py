"""Stable 64-bit ids for terms and quads.

``id64(x)`` is the first eight bytes of the MD5 digest of ``x``, read as a
big-endian signed integer. It needs no dictionary, so any task can compute the
id of any term and equal text always gets the same id, in every column and
every run. MD5 is chosen over ``xxhash64`` because other engines (DuckDB,
Python's ``hashlib``) can reproduce it, which keeps exported ids checkable.

Known values: ``id64('') = -3162216497309240828`` and
``id64('ex:subj200') = 7807522055979887644``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframe.schema import TERMS


def id64(col: Column | str) -> Column:
    """64-bit id of a string column (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    # conv with a negative target base yields the signed value, so ids of
    # 2^63 and above wrap to negative numbers instead of failing the cast.
    return F.conv(F.substring(F.md5(c), 1, 16), 16, -10).cast("bigint")


def quad_id(flavor="flavor", context="context", subject="subject",
            predicate="predicate", obj="object") -> Column:
    """Id of a quad: ``id64`` of context, subject, predicate, flavor and object
    joined by single spaces. The flavor is part of it, so a resource and a
    literal with the same text get different ids."""
    cols = [F.col(x) if isinstance(x, str) else x for x in (context, subject, predicate)]
    fl = F.col(flavor) if isinstance(flavor, str) else flavor
    ob = F.col(obj) if isinstance(obj, str) else obj
    return id64(F.concat_ws(" ", *cols, fl.cast("string"), ob))


def term_id_columns() -> list[Column]:
    """``<term>_id`` for each of the four term columns."""
    return [id64(t).alias(f"{t}_id") for t in TERMS]


def id64_py(text: str) -> int:
    """Python twin of :func:`id64`, for values computed on the driver."""
    v = int.from_bytes(hashlib.md5(text.encode("utf-8")).digest()[:8], "big")
    return v - (1 << 64) if v >= (1 << 63) else v


def quad_id_py(flavor: int, context: str, subject: str, predicate: str, obj: str) -> int:
    return id64_py(" ".join([context, subject, predicate, str(flavor), obj]))
