"""Laboratory and panel exports: feature naming, aliased headers, and panel
values stacked with read counts. Rows are made up for the test."""

from cohortlake.plans.assays import blood_chemistry, npx_with_counts, olink_panel
from tests.conftest import rows, sort_rows

LAB = "patno string, event_id string, ltstcode string, ltstname string, lsires string, lsilorng string, lsihirng string, src_file string, src_row bigint"

LAB_ROWS = [
    ("SUBJ-1", "BL", " HGB ", " Hemo globin ", None, "12", "16", "f_1of2", 0),
    ("SUBJ-1", "BL", "HGB", "Hemo globin", "14.1", None, "17", "f_1of2", 1),
    ("1", "BL", "UA", "Urine", "Negative", None, None, "f_2of2", 0),
]


def test_blood_chemistry_names_and_first_values(spark):
    out = rows(blood_chemistry(spark.createDataFrame(LAB_ROWS, LAB)))
    assert out == sort_rows(
        [
            ("1", "BL", "BCH_HGB_Hemo_globin_LSIRES", 14.1),
            ("1", "BL", "BCH_HGB_Hemo_globin_LSILORNG", 12.0),
            ("1", "BL", "BCH_HGB_Hemo_globin_LSIHIRNG", 16.0),
            ("1", "BL", "BCH_UA_Urine_LSIRES", None),
            ("1", "BL", "BCH_UA_Urine_LSILORNG", None),
            ("1", "BL", "BCH_UA_Urine_LSIHIRNG", None),
        ]
    )


def test_blood_chemistry_text_results(spark):
    out = rows(blood_chemistry(spark.createDataFrame(LAB_ROWS, LAB), value_type="string"))
    assert ("1", "BL", "BCH_UA_Urine_LSIRES", "Negative") in out
    assert ("1", "BL", "BCH_HGB_Hemo_globin_LSIRES", "14.1") in out


PANEL = "patno string, clinical_event string, uniprot string, assay string, missing_freq double, lod double, npx double, projectid bigint, src_file string, src_row bigint"


def test_olink_panel_aliases_and_no_tissue(spark):
    df = spark.createDataFrame(
        [("SUBJ-7", "V04", "P1", "IL6", 0.1, None, 2.0, 214, "Project_214_Olink_1of2.csv", 3),
         ("SUBJ-7", "V04", "P1", "IL6", 0.2, 0.5, 3.0, 214, "Project_214_Olink_2of2.csv", 0)],
        PANEL,
    )
    out = rows(olink_panel(df, 214))
    assert out == sort_rows(
        [("7", "V04", "214_P1_IL6_MISSINGFREQ", 0.1), ("7", "V04", "214_P1_IL6_LOD", 0.5), ("7", "V04", "214_P1_IL6_NPX", 2.0)]
    )


def test_npx_with_counts_is_an_outer_join_in_long_form(spark):
    npx = spark.createDataFrame(
        [("1", "BL", "P1", "A", 0.1, 0.2, 0.3, 196, "OLINK_Project_196_URINE_NPX_1of1.csv", 0)],
        "patno string, event_id string, uniprot string, assay string, missingfreq double, lod double, npx double, projectid bigint, src_file string, src_row bigint",
    )
    counts = spark.createDataFrame(
        [("1", "BL", "P1", "A", 10, 1, 2, 3, 196, "OLINK_Project_196_URINE_Counts_1of1.csv", 0),
         ("2", "BL", "P2", "B", 20, 1, 2, 3, 196, "OLINK_Project_196_URINE_Counts_1of1.csv", 1)],
        "patno string, event_id string, uniprot string, assay string, count bigint, incubationcontrolcount bigint, "
        "amplificationcontrolcount bigint, extensioncontrolcount bigint, projectid bigint, src_file string, src_row bigint",
    )
    out = npx_with_counts(npx, counts)
    got = {(r[0], r[2]): r[3] for r in out.collect()}
    assert len(got) == 3 + 4 + 4
    assert got[("1", "196_URINE_P1_A_NPX")] == 0.3 and got[("1", "196_URINE_P1_A_COUNT")] == 10.0
    assert ("2", "196_URINE_P2_B_NPX") not in got and got[("2", "196_URINE_P2_B_EXT")] == 3.0


def test_panel_without_count_files(spark):
    npx = spark.createDataFrame(
        [("1", "BL", "P1", "A", 0.1, 0.2, 0.3, 196, "OLINK_Project_196_URINE_NPX_1of1.csv", 0)],
        "patno string, event_id string, uniprot string, assay string, missingfreq double, lod double, npx double, projectid bigint, src_file string, src_row bigint",
    )
    assert npx_with_counts(npx, None).count() == 3
