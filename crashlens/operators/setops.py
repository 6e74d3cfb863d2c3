"""Set operations on whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that ``right`` lacks; NULL equals NULL here.

    This is SQL ``EXCEPT DISTINCT``. Both sides are reduced to distinct rows first, in every
    task before the shuffle, so a row repeated many times reaches the anti-join once.
    """
    return left.distinct().subtract(right.distinct())
