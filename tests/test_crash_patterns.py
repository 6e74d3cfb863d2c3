"""Patterns of fatal crashes and changes of rates against trying every possibility."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from crashlens.plans import crash_patterns, rate_changes
from crashlens.sources import tables as TB
from support import data_folder

PLACEHOLDERS = {"NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)"}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_patterns(spark, name):
    folder = data_folder(name)
    crashes = {}
    for r in spark.read.parquet(f"{folder}/crash_records.parquet").collect():
        own = {(c, r[c]) for c in ("LGHT_COND_ID", "WTHR_COND_ID", "SURF_COND_ID")}
        crashes[r.CRASH_ID] = (r.CRASH_SEV_ID == "KILLED", own | {("CRASH_SPEED_LIMIT", str(r.CRASH_SPEED_LIMIT)) for _ in "x" if (r.CRASH_SPEED_LIMIT or 0) >= 1})
    for r in TB.read_table(spark, folder, TB.UNITS).collect():
        if r.CRASH_ID in crashes:
            crashes[r.CRASH_ID][1].update([("VEH_BODY_STYL_ID", r.VEH_BODY_STYL_ID), ("CONTRIB_FACTR", r.CONTRIB_FACTR_1_ID), ("CONTRIB_FACTR", r.CONTRIB_FACTR_2_ID)])
    held = [(fatal, frozenset(f"{c}={v.strip(' ').upper()}" for c, v in items if v and v.strip(" ").upper() not in PLACEHOLDERS)) for fatal, items in crashes.values()]
    fatal = [items for is_fatal, items in held if is_fatal]
    frequent = lambda s: sum(s <= items for items in fatal) >= max(3, len(fatal) / 20)
    level, want = {frozenset([i]) for items in fatal for i in items}, set()
    while level := {s for s in level if frequent(s)}:
        want |= level
        level = {a | b for a, b in combinations(level, 2) if len(a | b) == len(a) + 1}
    got = crash_patterns.fatal_crash_patterns_from_folder(spark, folder).collect()
    assert {r.circumstances for r in got} == {" & ".join(sorted(s)) for s in want} and len(got) == len(want) > 0
    by_name = {" & ".join(sorted(s)): s for s in want}
    for r in got[::9]:
        s = by_name[r.circumstances]
        assert (r.fatal_crashes, r.crashes) == (sum(s <= i for i in fatal), sum(s <= i for _, i in held))
        assert math.isclose(r.lift, r.fatal_crashes / len(fatal) / (r.crashes / len(held)))


def test_no_fatal_crash_has_no_pattern(spark):
    records = spark.read.parquet(f"{data_folder('sf0.001')}/crash_records.parquet")
    units = TB.read_table(spark, data_folder("sf0.001"), TB.UNITS)
    assert crash_patterns.fatal_crash_patterns(records.where("CRASH_SEV_ID <> 'KILLED'"), units).count() == 0


def test_cheapest_division_of_days():
    def cost(counts, starts):
        total = 0.0
        for a, b in zip(starts, [*starts[1:], len(counts)]):
            n = int(counts[a:b].sum())
            total += 2 * math.log(len(counts)) - (2 * n * math.log(n / (b - a)) if n else 0)
        return total

    draw = np.random.default_rng(1)
    for case in range(30):
        counts = draw.poisson(np.repeat(draw.choice([0, 1, 4, 9], 3), 5))
        every = [[0, *c] for k in range(4) for c in combinations(range(1, 15), k)]
        allowed = [s for s in every if all(b - a >= 3 for a, b in zip(s, [*s[1:], 15]))]
        found = rate_changes.divide_days(counts, 3)
        assert found in allowed or len(found) > 4
        assert cost(counts, found) <= min(cost(counts, s) for s in allowed) + 1e-9
    assert rate_changes.divide_days(np.ones(5), 3) == [0]


def test_rates_of_counties(spark):
    # Made-up crashes: two a day in one county until the 40th day, then none; one crash elsewhere on the last day.
    start = dt.datetime(2024, 1, 1, 8)
    rows = [(c, start + dt.timedelta(days=d, hours=h)) for d in range(40) for h, c in ((0, "Oak "), (1, "OAK"))] + [(None, start + dt.timedelta(days=99))]
    got = rate_changes.county_rate_changes(spark.createDataFrame(rows, "CNTY_ID string, CRASH_TS timestamp_ntz"))
    day = lambda n: (start + dt.timedelta(days=n)).date()
    assert {tuple(r) for r in got.collect()} == {("OAK", day(0), day(39), 80, 2.0), ("OAK", day(40), day(99), 0, 0.0), (None, day(0), day(99), 1, 0.01)}
    folder = data_folder("sf0.01")
    records = spark.read.parquet(f"{folder}/crash_records.parquet")
    assert rate_changes.county_rate_changes_from_folder(spark, folder).agg({"crashes": "sum"}).first()[0] == records.count()
    assert rate_changes.county_rate_changes(records.limit(0)).count() == 0
