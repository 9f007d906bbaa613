"""Relational quad tables on a database server, through Spark's JDBC source.

* :meth:`JdbcQuadTable.select` reads the table in parallel splits of the
  signed 64-bit quad-id range and filters by pattern. The pattern's equality
  tests on the term columns reach the database as ``PushedFilters``, so only
  matching rows travel; terms are compared as strings, never as foreign ids.
* :meth:`JdbcQuadTable.merge` creates the table and its seven access-path
  indexes when missing, refuses a table whose stored ids were not made by
  this engine, writes the encoded quads in parallel to a staging table, and
  inserts only the absent ones with a single ``INSERT ... SELECT ... WHERE
  NOT EXISTS``. A second merge of the same quads inserts nothing.
* :meth:`JdbcQuadTable.remove_matching` deletes a pattern's matches with one
  parameterised ``DELETE``; :meth:`JdbcQuadTable.remove` stages the quad ids
  to delete and removes them with one ``DELETE ... WHERE ... IN``.

Statements other than Spark's own reads and writes run on one connection
from the driver (``java.sql.DriverManager`` through the session's JVM), each
with the query timeout. Identifiers are quoted by Spark's dialect for the
URL. The JDBC driver for the database must be on Spark's class path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.errors import QuadStoreError
from quadframe.functions.ids import id64, id64_py, quad_id, quad_id_py
from quadframe.operators import encode as enc
from quadframe.operators.pattern import Pattern
from quadframe.schema import KEY, LITERAL, RESOURCE, STORED_COLUMNS, TERMS
from quadframe.sources import raw as rd

MIN_ID, MAX_ID = -(1 << 63), (1 << 63) - 1
ID_TYPE = "BIGINT"
DEFAULT_TEXT_TYPE = "VARCHAR(1000)"
DEFAULT_TIMEOUT = 120

# The seven access paths the table is indexed for.
INDEXES = {
    "c": ["context_id"], "s": ["subject_id"], "p": ["predicate_id"],
    "o": ["object_id", "flavor"], "sp": ["subject_id", "predicate_id"],
    "so": ["subject_id", "object_id", "flavor"], "po": ["predicate_id", "object_id", "flavor"],
}


def _ansi_quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


# -- statements (plain text, so they can be checked without a server) ---------

def create_table_sql(table: str, quote=_ansi_quote, text_type: str = DEFAULT_TEXT_TYPE) -> list[str]:
    cols = []
    for c in STORED_COLUMNS:
        t = "INTEGER" if c == "flavor" else (ID_TYPE if c.endswith("_id") else text_type)
        cols.append(f"{quote(c)} {t} NOT NULL")
    out = [f"CREATE TABLE {quote(table)} ({', '.join(cols)}, PRIMARY KEY ({quote('quad_id')}))"]
    for name, cs in INDEXES.items():
        out.append(f"CREATE INDEX {quote(f'{table}_{name}')} ON {quote(table)} "
                   f"({', '.join(quote(c) for c in cs)})")
    return out


def insert_absent_sql(table: str, stage: str, quote=_ansi_quote) -> str:
    cols = ", ".join(quote(c) for c in STORED_COLUMNS)
    sel = ", ".join(f"s.{quote(c)}" for c in STORED_COLUMNS)
    return (f"INSERT INTO {quote(table)} ({cols}) SELECT {sel} FROM {quote(stage)} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {quote(table)} t "
            f"WHERE t.{quote('quad_id')} = s.{quote('quad_id')})")


def collision_count_sql(table: str, stage: str, quote=_ansi_quote) -> str:
    """Rows of the stage whose quad id is stored for a different quad."""
    differ = " OR ".join(f"t.{quote(c)} <> s.{quote(c)}" for c in KEY)
    return (f"SELECT COUNT(*) FROM {quote(stage)} s JOIN {quote(table)} t "
            f"ON t.{quote('quad_id')} = s.{quote('quad_id')} WHERE {differ}")


def delete_matching_sql(table: str, pat: Pattern, quote=_ansi_quote) -> tuple[str, list]:
    """One ``DELETE`` for a pattern, with its parameters; the empty pattern
    deletes every row. Terms are parameters, never part of the text."""
    where, params = [], []
    for col, value in (("context", pat.c), ("subject", pat.s), ("predicate", pat.p)):
        if value is not None:
            where.append(f"{quote(col)} = ?")
            params.append(value)
    for flavor, value in ((RESOURCE, pat.o), (LITERAL, pat.l)):
        if value is not None:
            where += [f"{quote('flavor')} = ?", f"{quote('object')} = ?"]
            params += [flavor, value]
    sql = f"DELETE FROM {quote(table)}"
    return (sql + (" WHERE " + " AND ".join(where) if where else "")), params


def delete_ids_sql(table: str, stage: str, quote=_ansi_quote) -> str:
    return (f"DELETE FROM {quote(table)} WHERE {quote('quad_id')} IN "
            f"(SELECT {quote('quad_id')} FROM {quote(stage)})")


def ids_are_ours(rows) -> bool:
    """Whether stored rows (as Python rows) carry the ids this engine computes."""
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        if d["quad_id"] != quad_id_py(d["flavor"], d["context"], d["subject"], d["predicate"], d["object"]):
            return False
        if any(d.get(f"{t}_id") is not None and d[f"{t}_id"] != id64_py(d[t])
               for t in ("context", "subject", "predicate", "object")):
            return False
    return True


def ids_match() -> Column:
    """True for a stored-layout row whose quad id, and each term id present,
    is the one this engine computes; the same test as :func:`ids_are_ours`,
    as a built-in column expression."""
    ok = F.col("quad_id").eqNullSafe(quad_id())
    for t in TERMS:
        ok = ok & (F.col(f"{t}_id").isNull() | (F.col(f"{t}_id") == id64(t)))
    return ok


# -- the table -------------------------------------------------------------------

class JdbcQuadTable:
    def __init__(self, spark: SparkSession, url: str, table: str = "quadruples",
                 properties: dict | None = None, query_timeout: int = DEFAULT_TIMEOUT,
                 text_type: str = DEFAULT_TEXT_TYPE, max_len: int | None = 1000,
                 id_column: str = "quad_id"):
        # ``id_column`` names the quad-id column as the database spells it
        # (``QuadrupleID`` in tables made by other stores); it splits reads.
        self.spark, self.url, self.table, self.id_column = spark, url, table, id_column
        self.props = dict(properties or {})
        self.props.setdefault("queryTimeout", str(int(query_timeout)))
        self.timeout, self.text_type, self.max_len = int(query_timeout), text_type, max_len

    # plumbing
    def _quote(self, name: str) -> str:
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier(name)

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.java.util.Properties()
        for k, v in self.props.items():
            p.setProperty(k, str(v))
        return jvm.java.sql.DriverManager.getConnection(self.url, p)

    def _run(self, sql: str, params: list | None = None, query: bool = False):
        con = self._connect()
        try:
            st = con.prepareStatement(sql)
            st.setQueryTimeout(self.timeout)
            for i, v in enumerate(params or [], start=1):
                if isinstance(v, int):
                    st.setLong(i, v)
                else:
                    st.setString(i, v)
            if query:
                rs = st.executeQuery()
                rs.next()
                return rs.getLong(1)
            return st.executeUpdate()
        finally:
            con.close()

    def exists(self) -> bool:
        con = self._connect()
        try:
            meta = con.getMetaData()
            for name in {self.table, self.table.upper(), self.table.lower()}:
                if meta.getTables(None, None, name, None).next():
                    return True
            return False
        finally:
            con.close()

    # reads
    def read_stored(self, partitions: int | None = None) -> DataFrame:
        """All rows in stored layout, read in ``partitions`` parallel splits
        of the quad-id range; columns matched by name ignoring case."""
        n = int(partitions or self.spark.sparkContext.defaultParallelism)
        raw = self.spark.read.jdbc(self.url, self._quote(self.table), column=self.id_column, lowerBound=MIN_ID,
                                   upperBound=MAX_ID, numPartitions=n, properties=self.props)
        return rd.map_stored_columns(raw)

    def select(self, c=None, s=None, p=None, o=None, l=None, partitions: int | None = None) -> DataFrame:
        """Quads matching the pattern. The database filters first; since some
        databases ignore case or trailing spaces, Spark compares the terms again."""
        pat = Pattern(c, s, p, o, l)
        found = self.read_stored(partitions).where(pat.condition())
        exact = {f"_{t}": F.concat(t, F.lit("")) for t in TERMS}  # computed, so not left to the database
        return (found.withColumns(exact)
                .where(pat.condition(context="_context", subject="_subject", predicate="_predicate", obj="_object"))
                .select(*KEY).distinct())

    # writes
    def create_if_missing(self) -> None:
        if not self.exists():
            for sql in create_table_sql(self.table, self._quote, self.text_type):
                self._run(sql)

    def check_ids(self) -> None:
        """Refuse a table in which any row's ids were made by another store. The
        test runs in Spark on the mapped columns, in parallel over the ids; only
        its yes or no reaches the driver."""
        if not self.read_stored().where(~ids_match()).isEmpty():
            raise QuadStoreError(f"table {self.table!r} holds ids made by another store; "
                                 "merging would duplicate its quads, so it is refused")

    def _stage(self, stored: DataFrame) -> str:
        name = f"{self.table}_stage_{uuid.uuid4().hex[:12]}"
        (stored.select(*STORED_COLUMNS).write
         .option("createTableColumnTypes",
                 ", ".join(f"{c} {self.text_type}" for c in ("context", "subject", "predicate", "object")))
         .jdbc(self.url, self._quote(name), mode="errorifexists", properties=self.props))
        return name

    def merge(self, quads: DataFrame) -> None:
        """Insert the quads the table does not hold yet."""
        if self.max_len is not None and not enc.too_long(quads, self.max_len).isEmpty():
            raise QuadStoreError(f"some terms are longer than {self.max_len} characters; "
                                 "see sink_length_check")
        self.create_if_missing()
        self.check_ids()
        stage = self._stage(enc.encode(quads))
        try:
            if self._run(collision_count_sql(self.table, stage, self._quote), query=True):
                raise QuadStoreError(enc.COLLISION_MESSAGE)
            self._run(insert_absent_sql(self.table, stage, self._quote))
        finally:
            self._run(f"DROP TABLE {self._quote(stage)}")

    def remove_matching(self, c=None, s=None, p=None, o=None, l=None) -> int:
        sql, params = delete_matching_sql(self.table, Pattern(c, s, p, o, l), self._quote)
        return self._run(sql, params)

    def remove(self, quads: DataFrame) -> None:
        """Delete the exact quads given; absent ones are ignored. Rows are
        found by this engine's quad ids, so the table's ids must be ours."""
        self.check_ids()
        stage = self._stage(enc.encode(quads))
        try:
            self._run(delete_ids_sql(self.table, stage, self._quote))
        finally:
            self._run(f"DROP TABLE {self._quote(stage)}")

    def clear(self) -> int:
        return self.remove_matching()
