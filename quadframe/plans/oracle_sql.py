"""SQL building blocks for reference queries over the raw tables.

Each job module states, next to a job, the SQL that computes the same result
on a SQL engine with the input tables registered as views under their own
names (``quad_rows``, ``quad_changes``, ...). The tests run that SQL in
DuckDB and compare its rows with the job's. These fragments keep the rules
written once: the ASCII white-space class and the record checks.
"""

# ASCII white space a resource may not hold, as an RE2 character class:
# tab, line feed, vertical tab, form feed, carriage return, space.
SPACE_CLASS = r"'[\t\n\v\f\r ]'"


def bad_resource(x: str) -> str:
    return f"({x} = '' OR regexp_matches({x}, {SPACE_CLASS}))"


def reason(max_len: int | None = None, flavor="flavor", context="context", subject="subject",
           predicate="predicate", obj="object") -> str:
    """CASE expression giving the first rule a record breaks, or NULL."""
    too_long = ""
    if max_len is not None:
        longest = ", ".join(f"length(coalesce({x}, ''))" for x in (context, subject, predicate, obj))
        too_long = f" WHEN greatest({longest}) > {int(max_len)} THEN 'too_long'"
    ctx_check = "FALSE" if context is None else f"({context} IS NOT NULL AND {bad_resource(context)})"
    return (
        f"CASE WHEN {flavor} IS NULL OR {subject} IS NULL OR {predicate} IS NULL OR {obj} IS NULL "
        f"THEN 'null_term' "
        f"WHEN {flavor} NOT IN (1, 2) THEN 'bad_flavor' "
        f"WHEN {bad_resource(subject)} OR {bad_resource(predicate)} OR {ctx_check} "
        f"OR ({flavor} = 1 AND {bad_resource(obj)}) THEN 'bad_resource'"
        f"{too_long} END"
    )


# The store loaded from the raw dump: distinct valid quads, context defaulted.
STORE_FROM_DUMP = f"""
SELECT DISTINCT flavor, coalesce(context, 'urn:graph:default') AS context,
       subject, predicate, object
FROM quad_rows
WHERE ({reason()}) IS NULL
"""


def with_store(body: str) -> str:
    """``body`` with the loaded store available as the CTE ``s``."""
    return f"WITH s AS ({STORE_FROM_DUMP})\n{body}"


def match(c=None, s=None, p=None, o=None, l=None, alias="s") -> str:
    """WHERE clause text for a pattern (test constants only, quoted)."""
    def q(v):
        return "'" + v.replace("'", "''") + "'"
    conds = []
    if c is not None:
        conds.append(f"{alias}.context = {q(c)}")
    if s is not None:
        conds.append(f"{alias}.subject = {q(s)}")
    if p is not None:
        conds.append(f"{alias}.predicate = {q(p)}")
    if o is not None:
        conds.append(f"{alias}.flavor = 1 AND {alias}.object = {q(o)}")
    if l is not None:
        conds.append(f"{alias}.flavor = 2 AND {alias}.object = {q(l)}")
    return " AND ".join(conds) or "TRUE"


# id64 in DuckDB: the first 16 hex digits of md5, as a signed 64-bit integer.
def id64(x: str) -> str:
    return (f"(((('0x' || substr(md5({x}), 1, 16))::UBIGINT::HUGEINT + 9223372036854775808) "
            f"% 18446744073709551616) - 9223372036854775808)::BIGINT")


def quad_id(flavor="flavor", context="context", subject="subject", predicate="predicate",
            obj="object") -> str:
    return id64(f"concat_ws(' ', {context}, {subject}, {predicate}, CAST({flavor} AS VARCHAR), {obj})")


def same_quad(a: str, b: str) -> str:
    """Equality of two aliased rows in all five quad columns."""
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in
                        ("flavor", "context", "subject", "predicate", "object"))
