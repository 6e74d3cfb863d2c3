"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from support import data_folder, duck_for
from crashlens.plans import estimates as E


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_crashes_within_five_percent(spark, folder):
    got = {r.DRVR_LIC_STATE_ID: r for r in E.approx_distinct_crashes_by_state_from_folder(spark, data_folder(folder)).collect()}
    exact = duck_for(data_folder(folder)).execute(
        "SELECT DRVR_LIC_STATE_ID, COUNT(*), COUNT(DISTINCT CRASH_ID) FROM crash_persons GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for state, rows, crashes in exact:
        assert got[state].person_rows == rows
        assert abs(got[state].approx_crashes - crashes) <= 0.05 * crashes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_makes_within_bounds(spark, folder):
    counts = duck_for(data_folder(folder)).execute(
        "SELECT VEH_MAKE_ID, COUNT(*) FROM crash_units GROUP BY 1 ORDER BY 2 DESC"
    ).fetchall()
    n = sum(c for _, c in counts)
    c10 = counts[9][1]
    true = dict(counts)
    got = {r.VEH_MAKE_ID: r.approx_unit_rows for r in E.approx_top_makes_from_folder(spark, data_folder(folder)).collect()}
    assert len(got) == 10
    for make, est in got.items():
        assert abs(est - true[make]) <= 0.001 * n
        assert true[make] >= c10 - 0.002 * n
    for make, c in counts:
        if c > c10 + 0.002 * n:
            assert make in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_age_quantiles_within_rank_error(spark, folder):
    con = duck_for(data_folder(folder))
    got = E.approx_age_quantiles_by_severity_from_folder(spark, data_folder(folder)).collect()
    groups = con.execute("SELECT DISTINCT PRSN_INJRY_SEV_ID FROM crash_persons WHERE PRSN_AGE IS NOT NULL").fetchall()
    assert len(got) == len(groups)
    for r in got:
        where = "PRSN_INJRY_SEV_ID IS NULL" if r.PRSN_INJRY_SEV_ID is None else f"PRSN_INJRY_SEV_ID = '{r.PRSN_INJRY_SEV_ID}'"
        ages = [a for (a,) in con.execute(f"SELECT PRSN_AGE FROM crash_persons WHERE {where} AND PRSN_AGE IS NOT NULL ORDER BY 1").fetchall()]
        n = len(ages)
        assert r.person_rows == n
        for value, q in ((r.age_p50, 0.5), (r.age_p90, 0.9)):
            ranks = [i + 1 for i, a in enumerate(ages) if a == value]
            assert ranks, value
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n
