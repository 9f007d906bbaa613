"""Every ready-made job against its reference SQL, run in DuckDB over the same
tables at scale 0.01 (and the odd-rows copy, which has nulls and repeats)."""

import os

import duckdb
import pytest

from quadframe.plans import change_jobs, exchange_jobs, layout_jobs, maintenance_jobs, sqlite_jobs, store_jobs

MODULES = [store_jobs, layout_jobs, maintenance_jobs, sqlite_jobs, change_jobs, exchange_jobs]


def _jobs():
    out = []
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_SQL") and name.isupper():
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn) and fn.__module__ == m.__name__:
                    out.append((m.__name__.rsplit(".", 1)[-1], name[:-4].lower(), fn,
                                getattr(m, name)))
    return out


JOBS = _jobs()


def _duck(base):
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{base}/{f}'")
    return con


def _norm(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def sf001(data_root):
    base = os.path.join(data_root, "sf0.01")
    return base, _duck(base)


def test_every_job_has_sql():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("module,name,fn,sql", JOBS, ids=[f"{m}.{n}" for m, n, _, _ in JOBS])
def test_job_matches_sql(spark, sf001, module, name, fn, sql):
    base, con = sf001
    got = _norm(fn(spark, base).collect())
    want = _norm(con.execute(sql).fetchall())
    assert len(got) > 0
    assert got == want


ODD = ["ingest_quad_dump", "quarantine_quad_dump", "validate_quads", "distinct_quads",
       "contains_quads", "add_quads", "upsert_quads", "remove_quads", "merge_graph_batches",
       "apply_change_log", "change_log_redeliveries", "import_graph_layout", "import_entities",
       "count_patterns_batch", "encode_quads", "graph_contains_quads", "entity_contains_quads",
       "graph_count_pattern", "entity_count", "graph_merge_batches", "quad_history", "daily_change_feed", "store_diff",
       "saved_store_history", "replace_graphs", "resource_table", "schema_profile", "typed_literals", "nquads_export",
       "merge_same_resources", "reconcile_exports", "graph_repair"]


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    job = {n: (f, s) for _, n, f, s in JOBS}[name]
    got = _norm(job[0](spark, base).collect())
    want = _norm(_duck(base).execute(job[1]).fetchall())
    assert got == want
