"""Quality rules for documents: word and line statistics, then n-gram perplexity.

Text of a language has a typical perplexity under a character model of the corpus.
Padding, shouting and templates are easier to predict than that, and noise is harder,
so every language has a lower and an upper bound.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import broadcast_if_small
from ..sources.tables import read_table, save_table
from .kneser_ney import CharacterModel, count_grams

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Half-width of a language's band, in robust standard deviations around its median.
BAND_WIDTH = 5.0
MIN_DEVIATION = 0.02  # bits per character; for languages with few or equal documents

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bits double"


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur twice or more, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def text_statistics(spark: SparkSession, model: CharacterModel, text: Column) -> Column:
    """Struct column of a text's statistics. ``bits`` is the mean per character under
    ``model``, null for empty texts; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def describe(text: str | None) -> tuple:
        if not text:
            return 0, 0, 0, 0, 0, None
        words = WORD.findall(text)
        return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
                repeated_words(words), shared.value.bits(text))

    @F.pandas_udf(STATISTICS)
    def describe_all(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in STATISTICS.split(", ")]
        return pd.DataFrame([describe(text) for text in texts], columns=names).astype({"bits": float})

    return describe_all(text)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """One row per document: its statistics, ``base_failed`` and ``kept``.

    A document fails the base rules with under 50 words or more than half of them in
    repeated windows. The others are kept if their bits per character lie within their
    language's band, which is set around the median of that language's documents that
    pass the base rules. The n-gram model and the bands come from all documents.

    Null and empty texts fail the base rules. Documents without a language share a band.
    Repeated rows are judged one by one; other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = count_grams(rows).toPandas()
    model = CharacterModel(counts["gram"].to_numpy(), counts["n"].to_numpy())
    scored = rows.select(id_col, F.coalesce("lang", F.lit("")).alias("lang"),
                         text_statistics(spark, model, F.col("text")).alias("found"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # Kept as a small table, so that texts are scored once for both the bands and the verdicts.
    scored = save_table(scored.select(id_col, "lang", "found.*").withColumn("base_failed", failed), "text-statistics")

    quartiles = F.percentile_approx("bits", [0.25, 0.5, 0.75], 10000)
    bands = scored.where("NOT base_failed").groupBy("lang").agg(quartiles.alias("q")).select(
        "lang", F.col("q")[1].alias("middle"),
        F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(MIN_DEVIATION)).alias("deviation"))
    typical = F.abs(F.col("bits") - F.col("middle")) <= BAND_WIDTH * F.col("deviation")
    # One row per language; joined without a shuffle, as one language may hold most documents.
    return scored.join(broadcast_if_small(save_table(bands, "perplexity-bands")), "lang", "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(typical, F.lit(False))).alias("kept"),
        F.pow(F.lit(2.0), F.col("bits")).alias("perplexity"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return judge_quality(read_table(spark, root, "documents"))
