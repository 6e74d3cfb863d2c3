"""CSV extracts in, CSV results out.

Reading comes in two modes. :func:`read_csv_inferred` infers types from the data, or from a
stated share of it, and turns codes such as ``07001`` into numbers.
:func:`read_csv_typed` reads every field as text, binds columns by header name, and
converts them to the table's declared types with ``try_cast``: a field that does not
parse becomes NULL and its row is kept, extra columns are ignored and a missing column
fails the load.

Text stays exactly as delivered: no trimming, doubled quotes inside quoted fields,
quoted fields may span lines, an empty unquoted field is NULL and a quoted empty field
is the empty string.

Results are written with every field quoted, so a result with a single column never
loses a NULL row (an empty unquoted line would be skipped by CSV readers) and NULL stays
distinguishable from the text ``NA``.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.tables import schema_of

# Stands for a quoted empty field while parsing; it cannot occur in delivered text.
_EMPTY_MARK = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "mode": "PERMISSIVE",
    # Part files whose headers differ fail instead of being read in the first one's order.
    "enforceSchema": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# For writing extracts: NULL as an empty unquoted field, the empty string as "", and
# timestamps with all six fractional digits.
EXTRACT_WRITE_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


# Reads every line after the header as one field: a separator and a quote that occur in no text.
LINE_OPTIONS = {"header": "true", "sep": "\u0001", "quote": "\u0000", "escape": "\u0000", "enforceSchema": "false", "maxCharsPerColumn": "-1"}

# A line whose quoted fields all end on it. The possessive quantifiers keep long fields off the stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+)?+'
WHOLE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def read_records(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None, options: dict | None = None) -> DataFrame:
    """Read a CSV file or folder with many tasks per file, one record a line.

    A field that goes on in the next line fails the read, as does a line with too many or too few
    fields. Columns take their names from the header, or from ``schema``, and are text without one.
    """
    lines = spark.read.options(**LINE_OPTIONS).csv(path)
    if not lines.columns:
        return spark.createDataFrame([], schema or T.StructType())
    names = next(csv.reader(lines.columns))
    line = F.col("`" + lines.columns[0].replace("`", "``") + "`")
    schema = schema or T.StructType([T.StructField(n, T.StringType()) for n in names])
    if len(schema) != len(names) or len({n.lower() for n in names}) < len(names):
        raise ValueError(f"{path} has the header {names}; expected {len(schema)} different names")
    fields = F.from_csv(line, schema.toDDL(), {**(options or READ_OPTIONS), "mode": "FAILFAST"})
    broken = F.concat(F.lit("a field spans lines in the CSV record: "), F.substring(line, 1, 200))
    whole = F.when(~line.contains('"') | line.rlike(WHOLE_RECORD), fields).otherwise(F.raise_error(broken))
    return lines.select(whole.alias("_record")).select("_record.*")


def read_csv_inferred(
    spark: SparkSession, path: str, schema: T.StructType | None = None, sampling_ratio: float = 1.0, multi_line: bool = True
) -> DataFrame:
    """Load a CSV file or folder with a header, inferring column types from the data.

    Inference is a pass of its own over the data. ``sampling_ratio`` infers from that share of the
    rows, and a given ``schema`` needs no inference; a value that does not fit its type then fails
    the read. For ``multi_line`` see :func:`read_csv_text`.
    """
    if not path:
        raise ValueError("a CSV path is required")
    options = {"header": "true", "quote": '"', "escape": '"', "multiLine": str(multi_line).lower(), "samplingRatio": str(sampling_ratio)}
    if schema is None and sampling_ratio >= 1 and multi_line:
        return spark.read.options(**options, inferSchema="true").csv(path)
    schema = schema or spark.read.options(**options, inferSchema="true").csv(path).schema
    if multi_line:
        return spark.read.schema(schema).options(**options, mode="FAILFAST", enforceSchema="false").csv(path)
    return read_records(spark, path, schema, options)


def read_csv_text(spark: SparkSession, path: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Load a CSV file or folder with every field as text, exactly as delivered.

    With ``multi_line`` (the default) quoted fields may contain line breaks, and each file is
    parsed by one task. ``multi_line=False`` splits every file across tasks; a line break inside a
    field then fails the read.
    """
    if not path:
        raise ValueError("a CSV path is required")
    raw = spark.read.options(**READ_OPTIONS).csv(path) if multi_line else read_records(spark, path)
    return raw.select(
        *[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], table: str, multi_line: bool = True) -> DataFrame:
    """Load a crash extract from CSV with the table's declared column types.

    Columns bind by header name; a declared column absent from the header raises
    ``ValueError``. Values that do not parse as the declared type become NULL.
    """
    schema = schema_of(table)
    text = read_csv_text(spark, path, multi_line)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{table} extract at {path} lacks column(s) {missing}")
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The part files of an extract, in groups that share a header."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in map(unquote, spark.read.text(path).inputFiles()):
        groups.setdefault(tuple(spark.read.options(**READ_OPTIONS).csv(file).columns), []).append(file)
    return list(groups.values())


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", options: dict | None = None) -> None:
    """Write ``df`` as a folder of CSV parts with a header line (save mode passed through)."""
    if not path:
        raise ValueError("an output path is required")
    df.write.mode(mode).options(**(options or WRITE_OPTIONS)).csv(path)
