"""The search for the crash of unlinked unit records."""

from __future__ import annotations

import datetime as dt
import random

from crashlens.plans import unlinked_units as U
from crashlens.sources import tables as TB


def made_up_units(n: int) -> list[dict]:
    draw = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    label = lambda name, k: f"{name} {min(draw.randrange(k), draw.randrange(k))}"
    return [
        {c: label(c, 12) for c in U.LABELS if c not in ("VEH_MOD_YEAR", "TOT_INJRY_CNT", "DEATH_CNT")}
        | {"CRASH_ID": i, "UNIT_NBR": 1, "VIN": None if i % 8 == 0 else f"V{i // 2 if i % 9 == 0 else i}", "VEH_MOD_YEAR": draw.randrange(1990, 2024)}
        | {"TOT_INJRY_CNT": 0, "DEATH_CNT": 0, "RPT_TS": start + dt.timedelta(hours=draw.randrange(8000))}
        for i in range(n)
    ]


def test_corrected_records_find_their_crash(spark):
    linked = made_up_units(3000)
    # Made-up corrections, a month later and with two other labels; and units that were never in a crash.
    again = [r | {"RPT_TS": r["RPT_TS"] + dt.timedelta(days=20), "VEH_MAKE_ID": "other", "TOT_INJRY_CNT": 1} for r in linked[::10]]
    strangers = [r | {"CRASH_ID": -1 - i, "VIN": f"S{i}"} for i, r in enumerate(made_up_units(3300)[3000:3100])]
    schema = TB.schema_of(TB.UNITS)
    table = lambda rows: spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    unlinked = table(again + strangers).withColumnRenamed("CRASH_ID", "unit").drop("UNIT_NBR")
    found = {r.unit: r for r in U.link_units(unlinked, table(linked)).collect()}
    assert len(found) == 400
    own = [found[r["CRASH_ID"]] for r in again]
    assert sum(r.linked_crash_id == r.unit for r in own) >= 0.95 * len(own)
    assert sum(r.linked_crash_id not in (None, r.unit) for r in own) <= 0.02 * len(own)
    assert sum(found[r["CRASH_ID"]].linked_crash_id is not None for r in strangers) <= 2
    assert all((r.link_probability is None) == (r.linked_crash_id is None) for r in found.values())
    assert all(0.5 <= r.link_probability <= 1 for r in found.values() if r.link_probability is not None)


def test_records_are_compared_once_and_without_their_texts(spark):
    schema = TB.schema_of(TB.UNITS)
    rows = made_up_units(400)
    linked = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    unlinked = linked.where("CRASH_ID % 4 = 0").withColumnRenamed("CRASH_ID", "unit").drop("UNIT_NBR")
    assert "string" not in dict(U.search_keys(U.coded(linked, "CRASH_ID"), 60, 0).dtypes).values()
    pairs = [(r.unit, r.CRASH_ID) for r in U.compared_pairs(unlinked, linked, "unit", 1000, 60).collect()]
    near = lambda a, b: abs((a["RPT_TS"].date() - dt.date(2000, 1, 1)).days // 60 - (b["RPT_TS"].date() - dt.date(2000, 1, 1)).days // 60) <= 1
    alike = lambda a, b: a["VIN"] == b["VIN"] is not None or near(a, b) and any(all(a[c] == b[c] for c in columns) for columns in U.COMBINATIONS)
    assert sorted(pairs) == [(a["CRASH_ID"], b["CRASH_ID"]) for a in rows[::4] for b in rows if alike(a, b)]


def test_nothing_to_link(spark):
    empty = spark.createDataFrame([], TB.schema_of(TB.UNITS))
    unlinked = spark.createDataFrame([tuple([1, *[None] * 18])], TB.schema_of(TB.UNITS)).withColumnRenamed("CRASH_ID", "unit")
    assert [tuple(r) for r in U.link_units(unlinked, empty).collect()] == [(1, None, None)]
    assert U.link_units(unlinked.limit(0), empty).count() == 0
