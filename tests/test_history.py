"""Change logs over time: periods of presence and daily feeds, against a replay call by call."""

import datetime as dt
import random

import pytest

from conftest import quads
from quadframe.operators import changes as ch
from quadframe.operators import history
from quadframe.schema import CHANGES

T0 = dt.datetime(2026, 1, 1)
QUADS = [(1 + i % 2, "ex:g", f"ex:s{i}", "ex:p", "ex:o") for i in range(5)]


def made_up_log(seed):
    """Calls with shared numbers, redeliveries, late arrivals and other ops; most name one busy quad."""
    draw = random.Random(seed)
    calls = []
    for _ in range(250):
        seq = draw.randrange(200)
        quad = QUADS[0] if draw.random() < 0.6 else draw.choice(QUADS)
        sent = T0 + dt.timedelta(minutes=seq)
        calls.append((seq, draw.choice(["add", "add", "remove", "remove", "touch"]), *quad, sent,
                      sent + dt.timedelta(hours=draw.choice([0, 0, 30, 80]))))
    return calls + calls[:20]


def replayed(calls):
    """Periods by going through the calls in order."""
    periods = set()
    for quad in QUADS:
        since = None
        for seq in sorted({c[0] for c in calls}):
            here = [c for c in calls if c[0] == seq and c[2:7] == quad and c[1] != "touch"]
            if not here:
                continue
            op = max(c[1] for c in here)
            now = (seq, min(c[7] for c in here if c[1] == op))
            if op == "add" and since is None:
                since = now
            elif op == "remove" and since is not None:
                periods.add((*quad, *since, *now))
                since = None
        if since is not None:
            periods.add((*quad, *since, None, None))
    return periods


@pytest.mark.parametrize("block", [1, 7, 40, 1_000_000])
def test_periods_do_not_depend_on_the_blocks(spark, block):
    calls = made_up_log(block)
    log = spark.createDataFrame(calls, CHANGES)
    found = [tuple(r) for r in history.presence(log, block).collect()]
    assert len(found) == len(set(found)) and set(found) == replayed(calls)
    still = {p[:5] for p in found if p[7] is None}
    assert still == {tuple(r) for r in ch.changes_to_quads(log).collect()}


def test_an_empty_log_has_no_periods(spark):
    assert history.presence(spark.createDataFrame([], CHANGES)).collect() == []


def test_a_feed_gives_each_days_store(spark):
    calls, start = made_up_log(3), quads(spark, QUADS[1:3])
    log = spark.createDataFrame(calls, CHANGES).repartition(3)
    feed = [tuple(r) for r in history.daily_feed(start, log).collect()]
    store = set(QUADS[1:3])
    for day in sorted({c[8].date() for c in calls}):
        for _, op, *quad in (r for r in feed if r[0] == day):
            assert (tuple(quad) in store) == (op == "remove")
            (store.add if op == "add" else store.remove)(tuple(quad))
        so_far = spark.createDataFrame([c for c in calls if c[8].date() <= day], CHANGES)
        assert store == {tuple(r) for r in ch.apply_changes(start, so_far).collect()}
