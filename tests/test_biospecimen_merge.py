"""Source choice of the merged assay matrix: include beats exclude, excluded
sources are never read, and the matrix splits exactly by source."""

import os

from pyspark.sql import functions as F
from cohortlake.plans.assays import (
    SOURCE_ORDER,
    matrix_by_source,
    merge_biospecimen_sources,
    merged_biospecimen_matrix,
    pick_sources,
)


def test_pick_sources():
    assert pick_sources() == SOURCE_ORDER
    assert pick_sources(include=["project_222", "urine_proteomics"], exclude=["project_222"]) == [
        "urine_proteomics",
        "project_222",
    ]
    assert "project_196" not in pick_sources(exclude=["project_196"])


def test_matrix_splits_by_source(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    full = merge_biospecimen_sources(spark, root)
    one = merge_biospecimen_sources(spark, root, include=["project_9000"])
    rest = merge_biospecimen_sources(spark, root, exclude=["project_9000"])
    assert one.where(~F.col("column").startswith("project_9000_")).count() == 0
    assert rest.where(F.col("column").startswith("project_9000_")).count() == 0
    assert full.exceptAll(one.unionByName(rest)).count() == 0
    assert one.unionByName(rest).exceptAll(full).count() == 0
    assert full.groupBy("patno", "event_id", "column").count().where("count > 1").count() == 0


def test_excluded_tables_are_not_read(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    panels_only = matrix_by_source(spark, root, include=["project_9000", "project_222"])
    plan = panels_only._jdf.queryExecution().executedPlan().toString()
    assert "npx_results" in plan and "assay_results" not in plan


def test_checked_rows_are_split_between_accepted_and_quarantine(spark, data_dir, tmp_path):
    from cohortlake.plans.assays import checked_and_written

    root = os.path.join(data_dir, "odd")
    out = str(tmp_path / "checked")
    status = checked_and_written(spark, root, out)
    accepted = spark.read.parquet(f"{out}/accepted")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    source = spark.read.parquet(os.path.join(root, "assay_results.parquet"))
    assert accepted.count() + quarantine.count() == source.count() == status.count()
    assert accepted.columns == source.columns
    assert quarantine.where(F.col("reason").isNull() | (F.col("status") != "rejected")).count() == 0
    assert accepted.exceptAll(source).count() == 0


def test_written_matrix_reports_and_may_be_empty(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    assert merged_biospecimen_matrix(spark, root, exclude=SOURCE_ORDER, out=str(tmp_path / "none")).count() == 0
    written = merged_biospecimen_matrix(spark, root, include=["project_222"], out=str(tmp_path / "one"))
    report = spark.read.parquet(str(tmp_path / "one" / "source_rows")).first()
    assert (report["source"], report["n_rows"]) == ("project_222", written.count())
    assert spark.read.parquet(str(tmp_path / "one" / "surplus_rows")).first()[0] == 0
