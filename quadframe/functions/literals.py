"""Literal texts taken apart, and terms written as N-Quads.

A literal may end in ``^^`` and an absolute IRI, its datatype, or else in ``@`` and a language tag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframe.schema import DEFAULT_CONTEXT, RESOURCE

TYPED = r"(?s)\A(.*)\^\^([A-Za-z][A-Za-z0-9+.-]*:[^\t\n\x0B\f\r ]*)\z"
# Repeated groups would overflow the stack on very long endings, so hyphens are checked apart.
TAGGED = r"(?s)\A(.*)@([A-Za-z]+(?:-[A-Za-z0-9-]*)?)\z"
INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# What N-Quads forbids inside angle brackets.
_FORBIDDEN = r"[\x00-\x20<>\"{}|^`\\]"


def literal_parts(text: Column) -> tuple[Column, Column, Column]:
    """value, datatype and language of a literal; parts that don't apply are null."""
    iri = F.regexp_extract(text, TYPED, 2)
    typed = (iri != "") & ~iri.contains("^^")  # the last ^^ counts
    tag = F.regexp_extract(text, TAGGED, 2)
    tagged = ~typed & (tag != "") & ~tag.contains("--") & ~tag.endswith("-")
    value = F.when(typed, F.regexp_extract(text, TYPED, 1)).when(tagged, F.regexp_extract(text, TAGGED, 1)).otherwise(text)
    return value, F.when(typed, iri), F.when(tagged, tag)


def number_of(value: Column, datatype: Column, integer: str, decimal: str) -> Column:
    """``value`` as a number where its datatype says that it is one and it is written so."""
    written = (datatype == integer) & value.rlike(INTEGER) | (datatype == decimal) & value.rlike(DECIMAL)
    return F.when(written, value.try_cast("double"))


def date_of(value: Column, datatype: Column, date: str) -> Column:
    """``value`` as a date where its datatype says so and it is a day of the calendar."""
    return F.when((datatype == date) & value.rlike(DAY) & ~value.startswith("0000"), value.try_cast("date"))


def _resource(term: Column) -> Column:
    code = lambda c: F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(c)), 4, "0"))
    escaped = F.array_join(F.transform(F.split(term, ""), lambda c: F.when(c.rlike(_FORBIDDEN), code(c)).otherwise(c)), "")
    inside = F.when(term.rlike(_FORBIDDEN), escaped).otherwise(term)
    return F.when(term.startswith("_:"), term).otherwise(F.concat(F.lit("<"), inside, F.lit(">")))


def _literal(text: Column) -> Column:
    value, datatype, language = literal_parts(text)
    for plain, written in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        value = F.replace(value, F.lit(plain), F.lit(written))
    ending = F.when(datatype.isNotNull(), F.concat(F.lit("^^"), _resource(datatype))) \
        .when(language.isNotNull(), F.concat(F.lit("@"), language)).otherwise("")
    return F.concat(F.lit('"'), value, F.lit('"'), ending)


def nquads_line() -> Column:
    """A quad as a line of N-Quads; the default context is left out."""
    obj = F.when(F.col("flavor") == RESOURCE, _resource(F.col("object"))).otherwise(_literal(F.col("object")))
    context = F.when(F.col("context") != DEFAULT_CONTEXT, _resource(F.col("context")))
    return F.concat_ws(" ", _resource(F.col("subject")), _resource(F.col("predicate")), obj, context, F.lit("."))
