"""Days on which a county's crash rate changed lastingly."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def divide_days(counts: np.ndarray, least: int) -> list[int]:
    """First days of the periods, each ``least`` days or longer, that describe the daily ``counts`` best.

    Within a period crashes are taken to come at one rate. A period costs minus twice the
    logarithm of its likelihood (but for what all divisions share) plus twice that of the number of
    days. The cheapest division up to a day follows from those up to earlier days.
    """
    days = len(counts)
    if days < 2 * least:
        return [0]
    so_far = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best, start = np.full(days + 1, np.inf), np.zeros(days + 1, int)
    best[0] = 0
    for end in range(least, days + 1):
        first = np.arange(end - least + 1)
        n, length = so_far[end] - so_far[first], end - first
        costs = best[first] + 2 * math.log(days) - 2 * n * np.log(np.maximum(n, 1) / length)
        start[end] = int(np.argmin(costs))
        best[end] = costs[start[end]]
    periods, end = [], days
    while end:
        end = int(start[end])
        periods.append(end)
    return periods[::-1]


def county_rate_changes(records: DataFrame, least: int = 28) -> DataFrame:
    """Periods of even crash rates per county: ``from_date``, ``to_date``, ``crashes`` and ``crashes_per_day``.

    All counties span the same days, from the first crash in the table to the last. A county
    reaches its task as one row per day with a crash, whatever its number of crashes.
    """
    day = F.to_date("CRASH_TS")
    ends = records.agg(F.min(day).alias("low"), F.max(day).alias("high")).first()
    daily = records.groupBy(F.upper(F.trim("CNTY_ID")).alias("county"), day.alias("date")).agg(F.count(F.lit(1)).alias("crashes")).where("date IS NOT NULL")

    def periods(county: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((ends.high - ends.low).days + 1, np.int64)
        counts[[(d - ends.low).days for d in county["date"]]] = county["crashes"]
        starts = divide_days(counts, least)
        rows = []
        for a, b in zip(starts, [*starts[1:], len(counts)]):
            n = int(counts[a:b].sum())
            rows.append((county["county"].iloc[0], ends.low + dt.timedelta(days=a), ends.low + dt.timedelta(days=b - 1), n, n / (b - a)))
        return pd.DataFrame(rows, columns=["county", "from_date", "to_date", "crashes", "crashes_per_day"])

    return daily.groupBy("county").applyInPandas(periods, "county string, from_date date, to_date date, crashes long, crashes_per_day double")


def county_rate_changes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return county_rate_changes(spark.read.parquet(f"{folder}/crash_records.parquet"))
