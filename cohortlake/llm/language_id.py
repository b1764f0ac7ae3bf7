"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds (multiplies)
its letters' vectors, each permuted by its place; a text's vector bundles (adds) its
n-grams' vectors, and so does a language's prototype over all its training texts. A
text gets the language whose prototype is closest by cosine.

The dot product of a text with a prototype is the sum of its n-grams' dot products, so
those are computed once per n-gram, and no text's vector has to be built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

UNKNOWN = "und"
DIMENSIONS = 2048
SEED = 9
LETTERS = 64  # 0 stands between words, 1-26 are a-z, others share the rest by code point
GRAMS = LETTERS**3
SLICE = 1 << 20  # characters handled at a time


@cache
def letter_codes() -> np.ndarray:
    """Letter number of every code point; 0 for all that is not a letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    points = np.arange(0x110000)
    codes = np.where(letters, 27 + points % (LETTERS - 27), 0).astype(np.uint8)
    codes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return codes


def text_grams(text: str) -> np.ndarray:
    """Numbers of a text's letter trigrams, in order; case is ignored, and all that
    stands between two words counts as one gap."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = letter_codes()[points]
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]].astype(np.int32)
    return (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(GRAMS, dtype=np.int64))
            waiting, size = [], 0
            for text in texts:
                waiting.append(text_grams(text))
                size += len(waiting[-1])
                if size > SLICE:
                    total += np.bincount(np.concatenate(waiting), minlength=GRAMS)
                    waiting, size = [], 0
            if waiting:
                total += np.bincount(np.concatenate(waiting), minlength=GRAMS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "gram": seen, "n": total[seen]})


class Profiles:
    """What each n-gram adds to a text's dot product with each language's prototype."""

    def __init__(self, counts: pd.DataFrame, dimensions: int = DIMENSIONS, seed: int = SEED):
        self.languages = sorted(counts["lang"].unique())
        self.dimensions = dimensions
        grams = np.sort(counts["gram"].unique())
        table = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        columns = counts["lang"].map({lang: i for i, lang in enumerate(self.languages)}).to_numpy(dtype=np.int64)
        table[np.searchsorted(grams, counts["gram"]), columns] = counts["n"]

        letters = np.random.default_rng(seed).choice(np.array([-1, 1], dtype=np.float32), (LETTERS, dimensions))
        first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        parts = np.array_split(np.arange(len(grams)), -(-len(grams) // 2048) or 1)
        bound = lambda g: first[g // LETTERS**2] * second[g // LETTERS % LETTERS] * letters[g % LETTERS]
        prototypes = sum(table[part].T @ bound(grams[part]) for part in parts)
        prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1)
        # n-grams that no training text has are nearly orthogonal to all prototypes: 0.
        self.weights = np.zeros((GRAMS, len(self.languages)), dtype=np.float32)
        for part in parts:
            self.weights[grams[part]] = bound(grams[part]) @ prototypes.T

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, cosine held to 0..1); ties go to the first language by name."""
        grams = text_grams(text) if text else np.zeros(0, dtype=np.int32)
        if not self.languages or not grams.any():
            return UNKNOWN, 0.0
        found, n = np.unique(grams, return_counts=True)
        # Bound vectors are nearly orthogonal, which gives the length of their sum.
        length = np.sqrt(self.dimensions * np.square(n.astype(np.float64)).sum())
        scores = n @ self.weights[found] / length
        best = int(scores.argmax())
        return self.languages[best], float(min(1.0, max(0.0, scores[best])))


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles of the languages in ``labelled``, from all its rows with text and
    language. Spark counts the n-grams; the driver receives at most one count per
    language and possible n-gram, however many rows there are."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    partial = rows.dropna().mapInPandas(_count_grams, "lang string, gram long, n long")
    return Profiles(partial.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def predict_language(spark: SparkSession, profiles: Profiles, text: Column) -> Column:
    """Struct column (lang, score) for each text. Null texts and texts without any
    letter get ``und`` with score 0. Only the text is looked at."""
    shared = spark.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang", "score"])

    return predict(text)


def held_out_fold(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fixed quarter by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_table(spark, root, "documents")
    profiles = learn_profiles(docs.where(~held_out_fold(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out_fold(F.col("doc_id")).alias("held_out"),
        predict_language(spark, profiles, F.col("text")).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
