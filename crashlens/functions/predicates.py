"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage codegen and
simple comparisons reach the Parquet scan as pushed filters. Label comparisons are exact:
case and surrounding spaces matter, as they do in the extracts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder labels the extracts use for a missing value; they are ordinary strings,
# never NULL. The last one has two spaces before the parenthesis.
PLACEHOLDER_LABELS: tuple[str, ...] = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")

# Ethnicity labels that carry no information.
UNINFORMATIVE_ETHNICITIES: tuple[str, ...] = ("NA", "UNKNOWN")

# Licence types that count as a valid licence.
VALID_LICENSE_TYPES: tuple[str, ...] = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Substrings of a body style that mark a two-wheeler.
TWO_WHEELER_WORDS: tuple[str, ...] = ("MOTORCYCLE", "SCOOTER", "BIKE")

DRIVER = "DRIVER"
KILLED = "KILLED"
AIRBAG_NOT_DEPLOYED = "NOT DEPLOYED"
MALE = "MALE"
FEMALE = "FEMALE"
HIT_AND_RUN_FLAG = "Y"
CAR_WORD = "CAR"
ALCOHOL_WORD = "ALCOHOL"
SPEEDING_WORD = "speeding"
INSURANCE_WORD = "insurance"
NO_DAMAGE_PHRASE = "no damage"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_of(predicates: Iterable[Column]) -> Column:
    """OR of several predicates, with SQL three-valued logic."""
    preds = list(predicates)
    if not preds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, preds)


def all_of(predicates: Iterable[Column]) -> Column:
    """AND of several predicates, with SQL three-valued logic."""
    preds = list(predicates)
    if not preds:
        return F.lit(True)
    return reduce(lambda a, b: a & b, preds)


def contains_any(c: str | Column, words: Sequence[str]) -> Column:
    """The value contains at least one of the words; case-sensitive, NULL never matches."""
    return any_of(col(c).contains(w) for w in words)


def like_any(c: str | Column, patterns: Sequence[str]) -> Column:
    """The value matches at least one SQL ``LIKE`` pattern such as ``%BIKE%``."""
    return any_of(col(c).like(p) for p in patterns)


def any_column_contains(columns: Sequence[str | Column], text: str) -> Column:
    """At least one of the columns contains ``text``; case-sensitive."""
    return any_of(col(c).contains(text) for c in columns)


def lower_contains(c: str | Column, text: str) -> Column:
    """Case-insensitive substring test: the lower-cased value contains lower-case ``text``."""
    return F.lower(col(c)).contains(text.lower())


def first_number(c: str | Column) -> Column:
    """Integer value of the first run of ASCII digits in a label.

    ``'DAMAGED 2 OF 7'`` gives 2. A NULL label, a label without digits or a run too long
    for an int gives NULL instead of failing the query. A label without digits extracts
    ``''``, which is turned into NULL before the cast: casting NULL is free, while a
    failed cast of ``''`` costs an exception per row.
    """
    return F.nullif(F.regexp_extract(col(c), "([0-9]+)", 1), F.lit("")).try_cast("int")


def is_placeholder(c: str | Column) -> Column:
    return col(c).isin(*PLACEHOLDER_LABELS)


def informative(c: str | Column, excluded: Sequence[str]) -> Column:
    """The value is present and not one of ``excluded``; NULL is dropped."""
    return col(c).isNotNull() & ~col(c).isin(*excluded)


# Shared terms of the analyses -------------------------------------------------------


def is_driver() -> Column:
    return F.col("PRSN_TYPE_ID") == DRIVER


def has_valid_license() -> Column:
    return F.col("DRVR_LIC_TYPE_ID").isin(*VALID_LICENSE_TYPES)


def is_licensed_driver() -> Column:
    return is_driver() & has_valid_license()


def is_killed_driver_without_airbag() -> Column:
    return (
        is_driver()
        & (F.col("PRSN_INJRY_SEV_ID") == KILLED)
        & (F.col("PRSN_AIRBAG_ID") == AIRBAG_NOT_DEPLOYED)
    )


def is_male() -> Column:
    return F.col("PRSN_GNDR_ID") == MALE


def is_female() -> Column:
    return F.col("PRSN_GNDR_ID") == FEMALE


def is_car() -> Column:
    """Body style contains ``CAR``: includes ``POLICE CAR/TRUCK`` and ``CARGO VAN``."""
    return F.col("VEH_BODY_STYL_ID").contains(CAR_WORD)


def is_two_wheeler() -> Column:
    return contains_any("VEH_BODY_STYL_ID", TWO_WHEELER_WORDS)


def is_hit_and_run() -> Column:
    return F.col("VEH_HNR_FL") == HIT_AND_RUN_FLAG


def is_alcohol_related() -> Column:
    return any_column_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], ALCOHOL_WORD)


def is_speeding_charge() -> Column:
    return lower_contains("CHARGE", SPEEDING_WORD)


def damage_level_above(threshold: int = 4) -> Column:
    """Either damage-scale label holds a first number above ``threshold``."""
    return (first_number("VEH_DMAG_SCL_1_ID") > threshold) | (first_number("VEH_DMAG_SCL_2_ID") > threshold)


def is_insured() -> Column:
    return lower_contains("FIN_RESP_TYPE_ID", INSURANCE_WORD)


def is_severe_insured_unit(threshold: int = 4) -> Column:
    """Insured unit damaged above ``threshold``; the cheap substring test runs first, so
    the digit extraction only runs on insured rows."""
    return is_insured() & damage_level_above(threshold)


def says_no_damage() -> Column:
    return lower_contains("DAMAGED_PROPERTY", NO_DAMAGE_PHRASE)


def is_informative_body_style() -> Column:
    return informative("VEH_BODY_STYL_ID", PLACEHOLDER_LABELS)


def is_informative_ethnicity() -> Column:
    return informative("PRSN_ETHNICITY_ID", UNINFORMATIVE_ETHNICITIES)
