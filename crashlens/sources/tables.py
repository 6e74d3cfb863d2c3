"""Declared schemas of the six crash extracts and readers that load them by name.

Types are declared rather than inferred: inference costs an extra pass over the data
and turns ZIP codes such as ``07001`` into numbers. Readers select only the columns a
caller asks for, so Parquet scans read just those columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PERSONS = "crash_persons"
UNITS = "crash_units"
CHARGES = "crash_charges"
DAMAGES = "crash_damages"
ENDORSEMENTS = "crash_endorsements"
RESTRICTIONS = "crash_restrictions"

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    PERSONS: _schema(
        ("CRASH_ID", _L),
        ("UNIT_NBR", _I),
        ("PRSN_NBR", _I),
        ("PRSN_TYPE_ID", _S),
        ("PRSN_INJRY_SEV_ID", _S),
        ("PRSN_AGE", _I),
        ("PRSN_ETHNICITY_ID", _S),
        ("PRSN_GNDR_ID", _S),
        ("PRSN_AIRBAG_ID", _S),
        ("TOT_INJRY_CNT", _I),
        ("DEATH_CNT", _I),
        ("DRVR_LIC_TYPE_ID", _S),
        ("DRVR_LIC_STATE_ID", _S),
        ("DRVR_ZIP", _S),
        ("RPT_TS", _TS),
    ),
    UNITS: _schema(
        ("CRASH_ID", _L),
        ("UNIT_NBR", _I),
        ("UNIT_DESC_ID", _S),
        ("VEH_PARKED_FL", _S),
        ("VEH_HNR_FL", _S),
        ("VEH_LIC_STATE_ID", _S),
        ("VIN", _S),
        ("VEH_MOD_YEAR", _I),
        ("VEH_COLOR_ID", _S),
        ("VEH_MAKE_ID", _S),
        ("VEH_BODY_STYL_ID", _S),
        ("FIN_RESP_TYPE_ID", _S),
        ("VEH_DMAG_SCL_1_ID", _S),
        ("VEH_DMAG_SCL_2_ID", _S),
        ("CONTRIB_FACTR_1_ID", _S),
        ("CONTRIB_FACTR_2_ID", _S),
        ("TOT_INJRY_CNT", _I),
        ("DEATH_CNT", _I),
        ("RPT_TS", _TS),
    ),
    CHARGES: _schema(
        ("CRASH_ID", _L),
        ("UNIT_NBR", _I),
        ("PRSN_NBR", _I),
        ("CHARGE", _S),
        ("CITATION_NBR", _S),
        ("RPT_TS", _TS),
    ),
    DAMAGES: _schema(
        ("CRASH_ID", _L),
        ("DAMAGED_PROPERTY", _S),
        ("RPT_TS", _TS),
    ),
    ENDORSEMENTS: _schema(
        ("CRASH_ID", _L),
        ("UNIT_NBR", _I),
        ("DRVR_LIC_ENDORS_ID", _S),
    ),
    RESTRICTIONS: _schema(
        ("CRASH_ID", _L),
        ("UNIT_NBR", _I),
        ("DRVR_LIC_RESTRIC_ID", _S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Natural keys of the extracts that carry one; each row is a reported version of its key.
KEYS: dict[str, tuple[str, ...]] = {
    PERSONS: ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    UNITS: ("CRASH_ID", "UNIT_NBR"),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a crash extract; an unknown name raises ``ValueError``."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown crash table {name!r}; expected one of {', '.join(TABLE_NAMES)}")
    return SCHEMAS[name]


def string_columns(name: str) -> list[str]:
    """Names of the text columns of a table, in declared order."""
    return [f.name for f in schema_of(name).fields if isinstance(f.dataType, T.StringType)]


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    schema_of(name)
    if not folder:
        raise ValueError("an input folder is required")
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read one crash table from ``<folder>/<name>.parquet``.

    The reader gets the declared schema, so columns bind by name and no job is spent
    inferring a schema from file footers. Passing ``columns`` keeps the scan to those
    columns only (Catalyst prunes unused columns in any case).
    """
    schema = schema_of(name)
    wanted = list(columns) if columns is not None else schema.fieldNames()
    unknown = [c for c in wanted if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"{name} has no column(s) {unknown}")
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*wanted)


class CrashTables:
    """Lazy access to the crash tables of one folder.

    Each attribute returns a fresh, unexecuted DataFrame over the full table; column
    pruning happens when an analysis selects from it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns)

    @property
    def persons(self) -> DataFrame:
        return self.table(PERSONS)

    @property
    def units(self) -> DataFrame:
        return self.table(UNITS)

    @property
    def charges(self) -> DataFrame:
        return self.table(CHARGES)

    @property
    def damages(self) -> DataFrame:
        return self.table(DAMAGES)

    @property
    def endorsements(self) -> DataFrame:
        return self.table(ENDORSEMENTS)

    @property
    def restrictions(self) -> DataFrame:
        return self.table(RESTRICTIONS)
