"""Reconciling laboratory export drops as they arrive.

Exports are re-issued as new files in a landing folder. The sorted-set rule
(distinct non-null values of a cell, sorted as text, joined by '|') does not
depend on arrival order, so it is a streaming aggregation: each micro-batch
reads only the new files, Spark keeps one state row per (subject, visit,
feature) - bounded by the size of the study matrix, not by the rows
received - and emits the cells that changed. Every emitted cell is appended
with its batch id to a Parquet folder; :func:`current_cells` reads the latest
version of each cell. Progress and state live in the checkpoint folder the
caller passes, which must be on shared storage so a restarted query resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.conflicts import join_set
from ..operators.columns import strip_prefix

# Columns of a single-value result export, read as text.
RESULT_COLUMNS = ("patno", "clinical_event", "type", "testname", "testvalue", "units")


def text_schema(columns=RESULT_COLUMNS) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def export_stream(spark: SparkSession, folder: str, prefix: str, schema: StructType | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files in ``folder`` whose names start with ``prefix``, as a stream
    of text rows with the file name in ``_file``."""
    reader = (
        spark.readStream.schema(schema or text_schema())
        .option("header", "true")
        .option("escape", '"')
        .option("pathGlobFilter", f"{prefix}*")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder).withColumn("_file", F.col("_metadata.file_name"))


def reconciled_cells(stream: DataFrame, feature_prefix: str, subject: str = "patno", visit: str = "clinical_event",
                     name: str = "testname", value: str = "testvalue", strip: str = "SUBJ-") -> DataFrame:
    """Streaming cells: per subject, visit and feature ``<prefix>_<name>``, the
    sorted '|'-joined set of distinct non-null values received so far."""
    cells = stream.where(F.col(name).isNotNull()).select(
        strip_prefix(subject, strip).alias("patno"),
        F.col(visit).alias("event_id"),
        F.concat(F.lit(f"{feature_prefix}_"), F.col(name)).alias("feature"),
        F.col(value).alias("value"),
    )
    grouped = cells.groupBy("patno", "event_id", "feature").agg(F.collect_set("value").alias("values"))
    return grouped.select("patno", "event_id", "feature", join_set(F.col("values")).alias("value"))


def start_reconciliation(cells: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Write changed cells of every micro-batch to ``output`` (Parquet, with the
    batch id); ``available_now`` processes what has landed and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)

    writer = cells.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_cells(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of every cell written by :func:`start_reconciliation`.

    A micro-batch that Spark re-runs after a failure appends its cells again
    under the same batch id with the same values, so the latest version of a
    cell does not change: the output tolerates lost executors and restarts.
    """
    written = spark.read.parquet(output)
    return written.groupBy("patno", "event_id", "feature").agg(F.max_by("value", "batch_id").alias("value"))
