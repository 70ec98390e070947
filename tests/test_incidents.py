"""Load, causes and spread of attacks, against plain versions and written-down answers."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from conntrail.operators import asof, concurrency, reach, scans
from conntrail.plans.cleaning import cleaned_log
from rowcompare import data_root

T0 = dt.datetime(2025, 3, 3, 23, 59, 50)
LOG = "source_ip string, destination_ip string, dt timestamp, uid string, duration double, detailed_label string"


def _at(second):
    return None if second is None else T0 + dt.timedelta(seconds=second)


def test_open_connections_across_midnight(spark):
    rows = [
        ("a", "x", _at(0), "1", 20.0, None), ("a", "x", _at(5), "2", 4.9, None), ("a", "x", _at(10), "3", -999999.0, None),
        ("a", "x", _at(10), None, float("inf"), None), ("a", "x", _at(10), None, 0.5, None),
        ("a", "x", _at(9), "2", 1.0, None), ("a", "x", _at(86_400 * 3), "4", 0.0, None),  # uid 2 stays open until second 10
        ("b", "x", _at(1), "1", 3.0, None), ("b", "x", _at(4), "5", 0.0, None), (None, "x", _at(1), "6", 1.0, None), ("b", "x", None, "7", 1.0, None)]
    found = {r["source_ip"]: tuple(r)[1:] for r in concurrency.peak_concurrency(spark.createDataFrame(rows, LOG)).collect()}
    assert found == {"a": (6, 5, _at(10)), "b": (2, 2, _at(4))}


def test_latest_event_before_each_row(spark):
    draw = random.Random(1)
    events = {(draw.choice("ab"), draw.randrange(0, 40_000)): str(k) for k in range(60)}
    rows = [(draw.choice(["a", "b", "c", None]), draw.choice([None, draw.randrange(0, 40_000)]), k) for k in range(400)]
    rows += [(key, at, 1000) for key, at in events]
    left = spark.createDataFrame(rows, "key string, t long, nr int")
    right = spark.createDataFrame([(k, t, v) for (k, t), v in events.items()], "key string, t long, value string")
    found = asof.add_latest_before(left, right, "key", "t", ["value"]).collect()
    wanted = []
    for key, at, nr in rows:
        before = [t for k, t in events if k == key and at is not None and t < at]
        wanted.append((key, at, nr, events[key, max(before)] if before else None))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


def _reached(rows):
    """Contacts taken in order of time, all of one second at once."""
    times, hops = {}, {}
    for at, contacts in groupby(sorted(rows, key=lambda r: r[2]), key=lambda r: r[2]):
        now = {}
        for source, target, _, seed in contacts:
            if seed and source not in times:
                now[source] = 0
            if source in times and target not in times:
                now[target] = min(now.get(target, 1 << 30), hops[source] + 1)
        times.update(dict.fromkeys(now, at))
        hops.update(now)
    return {(address, at, hops[address]) for address, at in times.items()}


def test_infection_follows_time(spark):
    draw = random.Random(2)
    rows = [(f"h{draw.randrange(30)}", f"h{draw.randrange(30)}", draw.randrange(25), draw.random() < 0.04) for _ in range(150)]
    log = spark.createDataFrame([(s, d, _at(t), None, 0.0, "CommandControl" if c else "Flood") for s, d, t, c in rows] + [(None, "h1", _at(1), None, 0.0, "CommandControl")], LOG)
    found = {(r[0], round((r[1] - T0).total_seconds()), r[2]) for r in reach.infection_reach(log).collect()}
    assert found == _reached(rows) and max(hops for *_, hops in found) > 1
    assert reach.infection_reach(log.where("detailed_label = 'Flood'")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_infection_reach_of_a_capture(spark, folder):
    log = cleaned_log(spark, str(data_root() / folder)).where("dt IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL")
    rows = {(r.source_ip, r.destination_ip, int(r.dt.timestamp()), r.detailed_label == "CommandControl") for r in log.collect()}
    found = {(r[0], int(r[1].timestamp()), r[2]) for r in reach.infection_reach(log).collect()}
    assert found == _reached(rows)


def _scanners(rows):
    """The test taken contact by contact."""
    firsts = {}
    for source, target, at, state in rows:
        failed = state in ("S0", "REJ", "RSTOS0", "SH")
        firsts[source, target] = min(firsts.get((source, target), (at, failed)), (at, failed))
    found = {}
    for source in {s for s, _ in firsts}:
        score = bad = 0
        for n, (_, _, failed, at) in enumerate(sorted((at, target, failed, at) for (s, target), (at, failed) in firsts.items() if s == source), 1):
            score, bad = score + (1 if failed else -1), bad + failed
            score = 0 if score == -4 else score
            if score == 4:
                found[source] = (at, n, bad)
                break
    return found


def test_scanners_match_contact_by_contact(spark):
    draw = random.Random(3)
    rows = [(f"s{k % 40}", f"d{draw.randrange(400)}", draw.randrange(4_000), draw.choice(["S0", "REJ", "SF", "SF", "missing"])) for k in range(3_000)]
    log = spark.createDataFrame([(s, d, _at(t), c) for s, d, t, c in rows] + [(None, "d", _at(1), "S0")], "source_ip string, destination_ip string, dt timestamp, conn_state string")
    found = {r[0]: (round((r[1] - T0).total_seconds()), *r[2:]) for r in scans.detect_scanners(scans.first_contacts(log)).collect()}
    assert found == _scanners(rows) and 5 < len(found) < 40
