"""A current table of visits that is kept up while form records keep arriving.

Per form and subject visit the record updated last wins, whatever the order of arrival. Spark
keeps one state row per visit; every micro-batch appends the visits that it changed to a Parquet
folder, with the batch's number, and readers take the latest version of each.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import to_text
from ..session import shared_dir
from ..sources.tables import FORM_TABLES, read_table
from .drops import start_reconciliation

VISIT = ["table", "patno", "event_id"]
STAMP = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d*)?$"


def update_time(stamp: str) -> Column:
    """Time of a stamp with or without a fraction; null, which sorts first, if it is unreadable."""
    return F.when(F.col(stamp).rlike(STAMP), F.try_to_timestamp(F.regexp_replace(stamp, r"\.$", "")))


def visit_records(records: DataFrame, table: str) -> DataFrame:
    """Rows of one form with their other columns as a map of text, without empty cells."""
    others = [name for name in records.columns if name not in ("rec_id", "last_update", *VISIT)]
    cells = F.map_from_arrays(
        F.array(*[F.lit(name) for name in others]), F.array(*[to_text(name, records.schema[name].dataType) for name in others]))
    return records.select(
        F.lit(table).alias("table"), "patno", "event_id", "rec_id", "last_update",
        F.map_filter(cells, lambda _, value: value.isNotNull()).alias("cells"))


def latest_records(records: DataFrame) -> DataFrame:
    """The winning record of each visit among those received so far, and how many there are.
    Equal times go to the largest ``rec_id``; records that arrive twice count once."""
    grouped = records.groupBy(*VISIT).agg(
        F.max_by(F.struct("rec_id", "last_update", "cells"), F.struct(update_time("last_update"), "rec_id")).alias("record"),
        F.collect_set("rec_id").alias("ids"))
    return grouped.select(*VISIT, "record.rec_id", "record.last_update", F.size("ids").cast("bigint").alias("n_records"), "record.cells")


def update_visits(spark: SparkSession, root: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in all form records that have arrived below ``root`` since the last call with the same
    ``checkpoint``, and return the current table of visits kept in ``output``.

    Both folders must be on shared storage. A call that was stopped goes on where it was: a batch
    that runs again has the same number and the same rows, so nothing is lost or counted twice.
    """
    streams = []
    for name in FORM_TABLES:
        reader = spark.readStream.schema(read_table(spark, root, name).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        # As a pattern, the path may be a single file or a folder of files.
        path = os.path.join(root, f"{name}[.]parquet")
        streams.append(visit_records(reader.parquet(path), name))
    start_reconciliation(latest_records(reduce(DataFrame.unionByName, streams)), output, checkpoint).awaitTermination()
    return current_visits(spark, output)


def current_visits(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of every visit written to ``output``."""
    written = spark.read.parquet(output)
    values = [name for name in written.columns if name not in (*VISIT, "batch_id")]
    return written.groupBy(*VISIT).agg(F.max_by(F.struct(*values), "batch_id").alias("latest")).select(*VISIT, "latest.*")


def current_visit_records(spark: SparkSession, root: str) -> DataFrame:
    """The current table of visits after all form records have been streamed into a new one."""
    return update_visits(spark, root, shared_dir(spark, "visits"), shared_dir(spark, "visits-progress"))
