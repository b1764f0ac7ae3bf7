"""Misspelt names, on rows made up for the test."""

from cohortlake.operators.spelling import correct_names

from .conftest import rows, sort_rows


def test_correct_names(spark):
    """Each kind of slip, a chain of two, short words, two slips, and names too frequent to be slips."""
    counts = {"Aspirin": 8, " aspirn ": 4, "asprn": 2, "Apsirin": 1, "aspirine": 1, "aspixxn": 1, "vitamin d": 8, "vitamin  e": 1,
              "vitamn d": 1, "vitamn e": 1, "ibuprofen": 4, "ibuprofin": 3, "": 5, None: 2}
    data = [(name, f"{name}{i}") for name, n in counts.items() for i in range(n)] + [("aspirin", "Aspirin0")]
    found = correct_names(spark.createDataFrame(data, "drug string, patno string"), "drug", "patno")
    assert rows(found) == sort_rows([
        ("aspirin", 9, "aspirin", 16), ("aspirn", 4, "aspirin", 16), ("asprn", 2, "aspirin", 16), ("apsirin", 1, "aspirin", 16),
        ("aspirine", 1, "aspirin", 16), ("aspixxn", 1, "aspixxn", 1), ("vitamin d", 8, "vitamin d", 9), ("vitamin e", 1, "vitamin e", 1),
        ("vitamn d", 1, "vitamin d", 9), ("vitamn e", 1, "vitamn e", 1), ("ibuprofen", 4, "ibuprofen", 4), ("ibuprofin", 3, "ibuprofin", 3)])
