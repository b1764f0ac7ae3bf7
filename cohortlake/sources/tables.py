"""Reading the study's export tables.

Every table lives in one folder as ``<name>.parquet``. Readers stay lazy, so a
job only scans the columns and row groups its plan needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir

FORM_TABLES = ("updrs_part1", "updrs_part2", "cognition_scores", "vital_signs", "parkinsonism_features")
LOG_TABLES = ("ledd_meds", "concomitant_meds")
ASSAY_TABLES = ("assay_results", "npx_results")
CODE_TABLES = ("indication_codes", "indication_lexicon")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


# Declared schemas of tables read with a fixed layout rather than the file's own.
TABLE_SCHEMAS = {
    "participants": (
        "patno string, cohort bigint, cohort_definition string, sex bigint, enroll_date string, "
        "enroll_age double, enroll_status string, status_date string, orig_entry string, last_update string"
    ),
}


def read_table(spark: SparkSession, root: str, name: str, declared: bool = False) -> DataFrame:
    """Lazily read one export table from ``root``; with ``declared`` the table's
    declared schema is imposed (a file whose columns do not fit it fails)."""
    reader = spark.read.schema(TABLE_SCHEMAS[name]) if declared else spark.read
    return reader.parquet(table_path(root, name))


def save_table(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``out`` (default: a fresh folder below the
    shared checkpoint location) and return the table as written, so later
    steps read the stored result instead of recomputing its lineage."""
    spark = df.sparkSession
    path = out or shared_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}

# Column layout of each export table, in file order.
TABLE_COLUMNS = {
    "participants": ["patno", "cohort", "cohort_definition", "sex", "enroll_date", "enroll_age", "enroll_status",
                     "status_date", "orig_entry", "last_update"],
    "updrs_part1": ["rec_id", "patno", "event_id", "pag_name", "infodt", "nupsourc", "np1cog", "np1hall", "np1dprs",
                    "np1anxs", "np1apat", "np1dds", "orig_entry", "last_update", "np1rtot"],
    "updrs_part2": ["rec_id", "patno", "event_id", "pag_name", "infodt", "nupsourc", "np2spch", "np2salv", "np2swal",
                    "np2eat", "np2dres", "np2hygn", "np2hwrt", "np2hobb", "np2turn", "np2trmr", "np2rise", "np2walk",
                    "np2frez", "orig_entry", "last_update", "np2ptot"],
    "cognition_scores": ["rec_id", "patno", "event_id", "pag_name", "infodt", "mcaalttm", "mcacube", "mcaclckc",
                         "mcaclckn", "mcaclckh", "mcaabstr", "mcadate", "mcavfnum", "mcatot", "orig_entry", "last_update"],
    "vital_signs": ["rec_id", "patno", "event_id", "pag_name", "infodt", "wgtkg", "htcm", "tempc", "bparm", "syssup",
                    "diasup", "hrsup", "sysstnd", "diastnd", "hrstnd", "orig_entry", "last_update"],
    "parkinsonism_features": ["rec_id", "patno", "event_id", "pag_name", "infodt", "featbrady", "featposins",
                              "featrigid", "feattremor", "orig_entry", "last_update"],
    "ledd_meds": ["rec_id", "patno", "event_id", "pag_name", "ledtrt", "leddosstr", "leddstrmg", "leddose", "leddosfrq",
                  "totdda", "ledd", "startdt", "stopdt", "orig_entry", "last_update"],
    "concomitant_meds": ["rec_id", "patno", "event_id", "pag_name", "cmtrt", "cmindc", "cmindc_text", "startdt",
                         "stopdt", "orig_entry", "last_update"],
}

# Double-typed columns of the export tables.
DOUBLE_COLUMNS = {
    "participants": {"enroll_age"},
    "vital_signs": {"wgtkg", "htcm", "tempc"},
    "ledd_meds": {"leddstrmg", "leddose", "leddosfrq"},
}

# Columns that hold whole numbers in every export table that has them; all others but the double
# columns are text.
WHOLE_NUMBERS = {
    "rec_id", "cohort", "sex", "nupsourc", "bparm", "syssup", "diasup", "hrsup", "sysstnd", "diastnd", "hrstnd", "cmindc",
    "projectid", "assay_index", "src_row", "code",
}
WHOLE_NUMBER_PREFIXES = ("np1", "np2", "mca", "feat")
DOUBLES = {"missingfreq", "missing_freq", "lod", "npx", "lsilorng", "lsihirng", "abnorm"}.union(*DOUBLE_COLUMNS.values())


def declared_type(column: str) -> str:
    """Type of a column of the export tables, by its name."""
    if column in DOUBLES:
        return "double"
    return "bigint" if column in WHOLE_NUMBERS or column.startswith(WHOLE_NUMBER_PREFIXES) else "string"
