"""Cleaning rules: blood-pressure bands, uncertain answers, month dates, the
ordered dose rules and the five indication tiers."""

import datetime

import pytest

from cohortlake.functions.clinical import LEDD_RULES
from cohortlake.operators.clean import (
    apply_code_map,
    band_blood_pressure,
    build_code_map,
    equivalent_dose,
    parse_month_dates,
    recode_uncertain,
)
from tests.conftest import rows


@pytest.mark.parametrize(
    "sys,dia,code,label",
    [
        (110, 70, 0, "Normal"),
        (125, 75, 1, "Elevated"),
        (135, 85, 2, "Stage 1 HTN"),
        (190, 85, 2, "Stage 1 HTN"),  # the third band is an 'or'
        (150, 95, 3, "Stage 2 HTN"),
        (185, 95, 4, "Hypertensive crisis"),
        (150, 125, 4, "Hypertensive crisis"),
        (None, 80, None, None),
        (120, None, None, None),
    ],
)
def test_blood_pressure_bands(spark, sys, dia, code, label):
    df = spark.createDataFrame([(sys, dia, sys, dia)], "syssup bigint, diasup bigint, sysstnd bigint, diastnd bigint")
    out = band_blood_pressure(df).collect()[0]
    assert (out["sup_bp_code"], out["sup_bp_label"]) == (code, label)
    assert (out["stnd_bp_code"], out["stnd_bp_label"]) == (code, label)


def test_recode_uncertain(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "featbrady bigint")
    assert rows(recode_uncertain(df, ["featbrady"])) == [(0.0,), (0.5,), (1.0,), (None,)]
    assert rows(recode_uncertain(df, ["featbrady"], None)) == [(0.0,), (1.0,), (None,), (None,)]


def test_month_dates(spark):
    df = spark.createDataFrame([("03/2012",), ("3/2012",), ("13/2012",), ("2012-03",), (None,)], "d string")
    got = [r[0] for r in parse_month_dates(df, ["d"]).collect()]
    assert got == [datetime.date(2012, 3, 1), datetime.date(2012, 3, 1), None, None, None]


# One drug name per rule (made-up log rows), with strength 10 mg x 2 units x 3 per day = 60.
DOSE_CASES = [
    ("Xadago", "", 1, 150.0, None),
    ("Trihexyphenidyl", "", 2, 100.0, None),
    ("Duopa infusion", "", 3, 66.0, None),
    ("Inbrija", "", 4, 41.4, None),
    ("Madopar", "", 5, 51.0, None),
    ("Nourianz", "", 6, None, 0.2),
    ("Ongentys opicapone", "", 7, None, 0.5),
    ("Entacapone", "", 8, None, 0.33),
    ("Pramipexole", "", 9, 6000.0, None),
    ("Requip", "", 10, 1200.0, None),
    ("Neupro", "", 11, 1818.0, None),
    ("Piribedil", "", 12, 60.0, None),
    ("Selegiline", "PO", 13, 600.0, None),
    ("Apomorphine film", "", 14, 90.0, None),
    ("Selegiline", "sublingual", 15, 4800.0, None),
    ("Osmolex", "", 16, 60.0, None),
    ("Amantadine CR", "", 17, 75.0, None),
    ("Amantadine", "", 18, 60.0, None),
    ("Rytary", "", 19, 30.0, None),
    ("Levodopa controlled", "", 20, 45.0, None),
    ("Carbidopa/Levodopa", "", 21, 60.0, None),
    ("Aspirin", "", 12, 60.0, None),  # 'piri' also matches aspirin, as the rule list says
    ("Unlisted", "", None, None, None),
    (None, "", None, None, None),
]


def test_every_dose_rule_has_a_case():
    assert sorted({c[2] for c in DOSE_CASES if c[2]}) == [r[0] for r in LEDD_RULES]


@pytest.mark.parametrize("name,route,rule,value,factor", DOSE_CASES)
def test_dose_rules(spark, name, route, rule, value, factor):
    df = spark.createDataFrame(
        [(name, route, 10.0, 2.0, 3.0, None)],
        "ledtrt string, leddosstr string, leddstrmg double, leddose double, leddosfrq double, ledd string",
    )
    out = equivalent_dose(df).collect()[0]
    assert out["rule"] == rule
    assert out["ledd_value"] == pytest.approx(value) if value is not None else out["ledd_value"] is None
    assert out["ledd_factor"] == factor


def test_recorded_dose_is_kept(spark):
    df = spark.createDataFrame(
        [("Sinemet", "", 1.0, 1.0, 1.0, "300"), ("Comtan", "", 1.0, 1.0, 1.0, "LD x 0.33")],
        "ledtrt string, leddosstr string, leddstrmg double, leddose double, leddosfrq double, ledd string",
    )
    out = rows(equivalent_dose(df), "ledtrt", "ledd_value", "ledd_factor", "rule")
    assert out == [("Comtan", None, 0.33, None), ("Sinemet", 300.0, None, None)]


def _codes(spark):
    labels = ["Anxiety", "Atrial Fibrillation / Arrhythmias", "Depression", "Hypertension", "Pain", "Other"]
    codes = [1, 2, 10, 14, 17, 25]
    return spark.createDataFrame(list(zip(codes, labels)), "code bigint, label string")


def _lexicon(spark):
    # Made-up terms for the test.
    return spark.createDataFrame(
        [("ed", 20, "exact"), ("low mood", 10, "synonym"), ("sad", 10, "synonym"), ("sad", 14, "synonym"),
         ("bp", 14, "fragment"), ("ache", 17, "fragment"), ("ach", 1, "fragment")],
        "term string, code bigint, tier string",
    )


def test_indication_tiers(spark):
    texts = spark.createDataFrame(
        [("ed",), ("arrhythmia",), ("a",), ("sad",), ("high bp",), ("headache",), ("nothing known",), ("",)], "text string"
    )
    out = rows(build_code_map(texts, _codes(spark), _lexicon(spark)))
    assert out == [
        ("a", 1, 2),  # substring of several labels: code 1 first in text order
        ("arrhythmia", 2, 2),
        ("ed", 20, 1),
        ("headache", 1, 4),  # contains 'ache' (17) and 'ach' (1): lowest code
        ("high bp", 14, 4),
        ("nothing known", 25, 5),
        ("sad", 14, 3),  # two synonyms: highest code
    ]


def test_apply_code_map_precedence(spark):
    meds = spark.createDataFrame(
        [(1, "X", 14, "whatever"), (2, "ASPIRIN", None, None), (3, "X", None, "  Headache\t"), (4, "X", None, "zzz"),
         (5, "UNLISTED", None, " ")],
        "rec_id bigint, cmtrt string, cmindc bigint, cmindc_text string",
    )
    code_map = spark.createDataFrame([("headache", 17)], "text string, code bigint")
    out = rows(apply_code_map(meds, code_map, _codes(spark)), "rec_id", "cmindc", "cmindc_text")
    assert out == [(1, 14, "Hypertension"), (2, 17, "Pain"), (3, 17, "Pain"), (4, None, "UNKNOWN"), (5, 25, "Other")]


@pytest.mark.parametrize("sys,dia,code", [(None, None, 3), (110, None, 2), (None, 95, 3), (None, 125, 4), (115, 75, 0)])
def test_blood_pressure_missing_values_fall_through(spark, sys, dia, code):
    df = spark.createDataFrame([(sys, dia, sys, dia)], "syssup bigint, diasup bigint, sysstnd bigint, diastnd bigint")
    out = band_blood_pressure(df, missing="fallthrough").collect()[0]
    assert out["sup_bp_code"] == code
