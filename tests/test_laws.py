"""Relations that must hold between queries, checked on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import data_folder, normalise, spark_rows
from crashlens.functions import predicates as P
from crashlens.operators.joins import pair_counts
from crashlens.plans import analyses as A
from crashlens.plans import breakdowns as B
from crashlens.plans import quality as Q
from crashlens.plans import variants as V
from crashlens.sources.tables import CrashTables

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def t(spark, request):
    return CrashTables(spark, data_folder(request.param))


def one(df):
    return df.collect()[0][0]


def test_histogram_above_two_is_the_fatality_count(t):
    hist = B.male_death_histogram(t.persons).where(F.col("male_deaths") > 2)
    assert (one(hist.agg(F.sum("crash_count"))) or 0) == one(A.male_fatality_crashes(t.persons))


def test_two_wheeler_makes_sum_to_the_count(t):
    assert one(B.two_wheeler_casualties_by_make(t.units).agg(F.sum("unit_rows"))) == one(A.two_wheeler_count(t.units))


def test_crash_ids_count_is_the_severe_insured_count(t):
    assert A.severe_insured_no_damage_crash_ids(t.units, t.damages).count() == one(
        A.severe_insured_no_damage(t.units, t.damages)
    )


def test_ethnicity_pairs_sum_to_the_join_size(t):
    styles = t.units.where(P.is_informative_body_style())
    people = t.persons.where(P.is_informative_ethnicity())
    total = one(pair_counts([(styles, ()), (people, ())]))
    assert one(B.ethnicity_counts_by_body_style(t.persons, t.units).agg(F.sum("pair_count"))) == total


def test_ranks_three_to_five_match_the_rank_slice(t):
    ranking = B.make_casualty_ranking(t.units)
    totals = [r.total_casualties for r in ranking.collect()]
    third_to_fifth = {r.VEH_MAKE_ID for r in ranking.where(F.col("casualty_rank").between(3, 5)).collect()}
    sliced = set(r[0] for r in A.casualty_makes_3_to_5(t.units).collect())
    if len(set(totals)) == len(totals):
        assert third_to_fifth == sliced
    else:
        assert len(sliced) == min(3, max(0, len(totals) - 2))


def test_top_no_female_state_has_the_most_crashes(t):
    counts = {r.DRVR_LIC_STATE_ID: r.crash_count for r in V.no_female_crashes_by_state(t.persons).collect()}
    top = one(V.top_state_no_female_crashes(t.persons))
    assert counts[top] == max(counts.values())


def test_zip_classes_cover_every_row(t):
    assert one(Q.zip_code_profile(t.persons).agg(F.sum("person_rows"))) == t.persons.count()


def test_placeholder_and_null_rows_fit_in_the_table(t):
    profile = Q.placeholder_profile(t.persons, t.units)
    assert profile.where(F.col("null_rows") + F.col("placeholder_rows") > F.col("total_rows")).count() == 0


def test_latest_versions_are_unique_idempotent_and_from_the_input(t):
    latest = Q.unit_latest_versions(t.units)
    assert latest.count() == latest.select("CRASH_ID", "UNIT_NBR").distinct().count()
    assert latest.subtract(t.units).count() == 0
    assert normalise(spark_rows(Q.unit_latest_versions(latest))) == normalise(spark_rows(latest))


def test_fanout_rows_are_the_largest_pair_rows(t):
    summary = B.crash_casualty_summary(t.persons, t.units, t.charges, t.damages)
    top20 = sorted((r.pair_rows for r in summary.where(F.col("pair_rows") > 0).collect()), reverse=True)[:20]
    assert sorted((r.pair_rows for r in B.crash_fanout_top(t.persons, t.units).collect()), reverse=True) == top20


def test_reported_lists_are_the_speeding_filter(t):
    lists = B.top_colors_and_states(t.units).collect()
    colors = {r.label for r in lists if r.list_name == "color"}
    states = {r.label for r in lists if r.list_name == "state"}
    kept = A.top_color_units(t.units)
    expected = t.units.where(F.col("VEH_COLOR_ID").isin(*[c for c in colors if c is not None]))
    expected = expected.where(F.col("VEH_LIC_STATE_ID").isin(*[s for s in states if s is not None]))
    assert kept.count() == expected.count()
    assert kept.exceptAll(expected).count() == 0
