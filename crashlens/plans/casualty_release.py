"""Casualty figures fine enough to be useful and coarse enough to publish."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import KEYS, PERSONS, read_table

OLDEST = 120


def _best_cut(values: np.ndarray, persons: np.ndarray, least: int) -> tuple[float, int] | None:
    """The cut that leaves most persons on its smaller side: their share, and the last value below the cut."""
    per_value = np.bincount(values - values.min(), persons)
    below = np.cumsum(per_value)[:-1]
    smaller = np.minimum(below, persons.sum() - below)
    if not len(smaller) or smaller.max() < least:
        return None
    at = int(smaller.argmax())
    return smaller[at] / persons.sum(), at + int(values.min())


def finest_groups(ages: np.ndarray, days: np.ndarray, persons: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Split cells of one age and day into groups of ``least`` persons or more, until no group can be cut again.

    A group is cut between two ages or two days, whichever divides its persons more evenly.
    """
    waiting = [np.arange(len(persons))]
    while waiting:
        own = waiting.pop()
        cuts = [(cut, values) for values in (ages, days) if (cut := _best_cut(values[own], persons[own], least))]
        if not cuts:
            yield own
            continue
        (_, last), values = max(cuts, key=lambda c: c[0][0])
        below = values[own] <= last
        waiting += [own[below], own[~below]]


def anonymous_casualty_release(persons: DataFrame, records: DataFrame, least: int = 10) -> DataFrame:
    """Persons and killed persons by county, gender, range of ages and range of days, ``least`` persons or more in each group.

    Each person counts once, as last reported. Persons without a crash record or a plausible age are left out, and so are
    a county's persons of one gender if they are fewer than ``least``.

    Persons are counted per crash, gender and age before they meet the crash records, so the crash that collects
    unlinked persons brings few rows. A county's gender is split in one task, from one row per age and day: as many rows
    as there are days times ages, however many persons there are.
    """
    shown = ("PRSN_GNDR_ID", "PRSN_AGE", "PRSN_INJRY_SEV_ID")
    latest = persons.groupBy(*KEYS[PERSONS]).agg(F.max(F.struct("RPT_TS", *shown)).alias("_last")).select("CRASH_ID", "_last.*")
    killed = F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed")
    counts = latest.where(F.col("PRSN_AGE").between(0, OLDEST)).groupBy("CRASH_ID", F.upper(F.trim("PRSN_GNDR_ID")).alias("gender"), F.col("PRSN_AGE").alias("age"))
    counts = counts.agg(F.count(F.lit(1)).alias("persons"), killed)
    crashes = records.select("CRASH_ID", F.upper(F.trim("CNTY_ID")).alias("county"), F.unix_date(F.to_date("CRASH_TS")).alias("day")).where("day IS NOT NULL")
    cells = counts.join(crashes, "CRASH_ID").groupBy("county", "gender", "age", "day").agg(F.sum("persons").alias("persons"), F.sum("killed").alias("killed"))

    def split(cells: pd.DataFrame) -> pd.DataFrame:
        ages, days, number, dead = (cells[c].to_numpy() for c in ("age", "day", "persons", "killed"))
        groups = finest_groups(ages, days, number, least) if number.sum() >= least else ()
        rows = [(ages[g].min(), ages[g].max(), days[g].min(), days[g].max(), number[g].sum(), dead[g].sum()) for g in groups]
        found = pd.DataFrame(rows, columns=["age_from", "age_to", "day_from", "day_to", "persons", "killed"])
        found.insert(0, "county", cells["county"].iloc[0])
        found.insert(1, "gender", cells["gender"].iloc[0])
        return found

    groups = cells.groupBy("county", "gender").applyInPandas(split, "county string, gender string, age_from int, age_to int, day_from int, day_to int, persons long, killed long")
    dates = [F.date_from_unix_date(f"day_{end}").alias(f"date_{end}") for end in ("from", "to")]
    return groups.select("county", "gender", "age_from", "age_to", *dates, "persons", "killed")


def anonymous_casualty_release_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return anonymous_casualty_release(read_table(spark, folder, PERSONS), spark.read.parquet(f"{folder}/crash_records.parquet"))
