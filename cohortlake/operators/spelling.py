"""Bringing misspelt names to the spelling that most rows use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import save_table

MIN_LETTERS = 5  # of a word that may hold a slip
MIN_RATIO = 2  # rows of the right spelling for each row of a misspelling


def normal_name(name: str) -> Column:
    """Lower case, no white space around the text and single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def one_slip(a: Column, b: Column) -> Column:
    """Whether two words differ by one character inserted, deleted or replaced, or by two
    neighbours swapped."""
    swapped = lambda at: F.concat(F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)),
                                  F.substring(a, at + 2, F.length(a))) == b
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (a != b) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of rows of ``names`` (name, n_rows) that differ by one slip in one word: name, its
    likelier spelling ``target`` and ``target_rows``.

    Words one slip apart become equal when the right character is taken out of one or both.
    Names are joined on what is left then, so only those that nearly agree ever meet."""
    words = names.withColumn("words", F.split("name", " "))
    word = F.col("word")
    places = words.select("name", "n_rows", "words", F.posexplode("words").alias("at", "word")).where(F.length(word) >= MIN_LETTERS)
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda at: F.concat(
        F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word))))
    around = F.transform("words", lambda each, at: F.when(at != F.col("at"), each).otherwise(""))
    keyed = places.select("name", "n_rows", "word", F.concat_ws(" ", around).alias("around"), "at",
                          F.explode(F.array_distinct(F.concat(F.array(word), without))).alias("rest"))
    others = keyed.select("around", "at", "rest", F.col("name").alias("target"), F.col("n_rows").alias("target_rows"), F.col("word").alias("target_word"))
    return keyed.join(others, ["around", "at", "rest"]).where(
        (F.col("target_rows") >= MIN_RATIO * F.col("n_rows")) & one_slip(word, F.col("target_word"))).select("name", "target", "target_rows")


def correct_names(rows: DataFrame, name: str, subject: str) -> DataFrame:
    """One row per distinct name: n_rows, ``corrected`` and n_subjects, the subjects with any name
    of the same correction.

    A name is a misspelling of a close one with at least twice its rows; the most frequent is taken,
    then the first as text. This is followed up to a name that is none. Null and blank names drop out.
    """
    named = rows.select(normal_name(name).alias("name"), F.col(subject).alias("subject")).where("name <> ''")
    names = save_table(named.groupBy("name").agg(F.count("*").alias("n_rows")), "names")
    best = Window.partitionBy("name").orderBy(F.desc("target_rows"), "target")
    targets = close_names(names).withColumn("choice", F.row_number().over(best)).where("choice = 1").select("name", "target")
    targets = save_table(targets, "spellings")
    # Rows at least double with each step, so chains are short; every round halves what is left of them.
    while True:
        further = targets.join(targets.toDF("target", "next"), "target", "left")
        if further.where("next IS NOT NULL").isEmpty():
            break
        targets = save_table(further.select("name", F.coalesce("next", "target").alias("target")), "spellings")
    corrected = F.coalesce("target", "name").alias("corrected")
    subjects = named.join(targets, "name", "left").groupBy(corrected).agg(F.count_distinct("subject").alias("n_subjects"))
    return names.join(targets, "name", "left").select("name", "n_rows", corrected).join(subjects, "corrected").select(
        "name", "n_rows", "corrected", "n_subjects")
