"""The current table of visits: against plain Python over whole tables, and over several arrivals."""

import math
import re

from cohortlake.sources.tables import FORM_TABLES
from cohortlake.streaming.visits import current_visit_records, update_visits

SCHEMA = "rec_id long, patno string, event_id string, note string, size double, last_update string"


def test_equals_the_latest_record_of_all_tables(spark, data_dir):
    root, expected = f"{data_dir}/odd", {}
    for table in FORM_TABLES:
        for row in spark.read.parquet(f"{root}/{table}.parquet").collect():
            record = row.asDict()
            visit = expected.setdefault((table, row["patno"], row["event_id"]), {})
            visit[row["rec_id"]] = {name: value for name, value in record.items() if value is not None and value == value}
    found = {tuple(row[:3]): row for row in current_visit_records(spark, root).collect()}
    assert found.keys() == expected.keys()
    for visit, records in expected.items():
        stamp = lambda rec_id: records[rec_id].get("last_update") or ""
        last = max(records, key=lambda rec_id: (stamp(rec_id) if re.match(r"\d{4}-", stamp(rec_id)) else "", rec_id))
        cells = {name: str(value) for name, value in records[last].items() if name not in ("rec_id", "patno", "event_id", "last_update")}
        assert found[visit][3:] == (last, records[last].get("last_update"), len(records), cells)


def test_records_that_arrive_late_or_twice(spark, tmp_path):
    """A later call goes on where the last one ended; an older record that comes late changes only the count."""
    root, kept, progress = (str(tmp_path / name) for name in ("landing", "visits", "progress"))

    def arrive(rows):
        for table in FORM_TABLES:
            data = rows if table == "updrs_part1" else []
            spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        return sorted(map(tuple, update_visits(spark, root, kept, progress, files_per_batch=1).drop("table").collect()), key=repr)

    first = (1, "a", "BL", "x", 78.0, "2015-01-02 00:00:00")
    assert arrive([first, (2, "a", None, None, math.nan, "soon")]) == [
        ("a", "BL", 1, first[-1], 1, {"note": "x", "size": "78.0"}), ("a", None, 2, "soon", 1, {})]
    assert arrive([first, (9, "a", "BL", "old", 1.0, "2015-01-01 23:59:59.5"), (3, "a", None, "y", None, "2010-01-01 00:00:00.0")]) == [
        ("a", "BL", 1, first[-1], 2, {"note": "x", "size": "78.0"}), ("a", None, 3, "2010-01-01 00:00:00.0", 2, {"note": "y"})]
    assert arrive([(4, "a", "BL", None, None, "2015-01-02 00:00:00.000")])[0] == ("a", "BL", 4, "2015-01-02 00:00:00.000", 3, {})
