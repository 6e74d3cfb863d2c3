"""Streaming reads of crash rows and the result-table sink shared by the streaming jobs.

Rows arrive as Parquet files appended to a folder. The file source records in its
checkpoint which files each micro-batch took, so a restarted query resumes with the
next unprocessed files and replays an unfinished batch with exactly the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.sources.tables import schema_of


def table_source(folder: str, table: str) -> str:
    """A path pattern for ``<folder>/<table>.parquet``, be it one file or a folder of part files.

    A stream takes a plain path for a folder; a pattern matches either.
    """
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def read_rows_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the rows of one crash table from Parquet files appearing in ``folder``.

    ``file_glob`` restricts the files taken (for example ``crash_units.parquet`` when the
    folder holds several tables); ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema_of(table))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch as the new content of ``path``.

    Used with complete output mode, where every batch is the whole current result. A
    replayed batch rewrites the same content, so replays are harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start(
    result: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "complete",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``result`` with a ``foreachBatch`` sink and a durable checkpoint.

    By default the query processes everything available and stops (``availableNow``);
    pass ``processing_time`` (such as ``"1 minute"``) to keep it running.
    """
    writer = result.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
