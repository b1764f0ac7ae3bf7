"""A modified Kneser-Ney model of character n-grams.

Spark counts the four-character sequences of all texts. Characters fall into 64 classes,
which bounds the model at 2^24 n-grams whatever the corpus. The highest order is kept as
two arrays sorted by n-gram key (key, log probability); the lower orders, needed for
sequences never seen, fill small dense arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = 64
ORDER = 4
CHUNK = 1 << 22  # characters counted at a time

# Characters with a class of their own, from class 1 on; class 0 stands before a text.
OWN_CLASS = "abcdefghijklmnopqrstuvwxyz \n.,;:!?'\"-()0#*$%&|<>@/=_"


@cache
def character_classes() -> np.ndarray:
    """Class of every code point. Digits share a class, and so do capitals A-Z and other
    white space; all further characters share the remaining classes by code point."""
    first = len(OWN_CLASS) + 1
    classes = (first + 2 + np.arange(0x110000) % (CLASSES - first - 2)).astype(np.uint8)
    classes[[ord(c) for c in "\t\r\v\f "]] = first
    classes[ord("A"):ord("Z") + 1] = first + 1
    classes[[ord(c) for c in OWN_CLASS]] = np.arange(1, first)
    classes[ord("0"):ord("9") + 1] = OWN_CLASS.index("0") + 1
    return classes


def character_grams(text: str) -> np.ndarray:
    """Key of the n-gram that ends at each character of ``text``. A run of equal marks,
    digits or blanks counts as one, so that padding cannot make a text look predictable."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = character_classes()[points].astype(np.int32)
    repeated = np.r_[False, codes[1:] == codes[:-1]] & (codes > 26) & (codes <= len(OWN_CLASS) + 1)
    codes = np.concatenate([np.zeros(ORDER - 1, dtype=np.int32), codes[~repeated]])
    n = len(codes) - ORDER + 1
    keys = codes[:n]
    for place in range(1, ORDER):
        keys = keys * CLASSES + codes[place:place + n]
    return keys


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting, size = [], 0

    def counted() -> pd.DataFrame:
        grams, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pd.DataFrame({"gram": grams, "n": n})

    for batch in batches:
        for text in batch["text"]:
            waiting.append(character_grams(text))
            size += len(waiting[-1])
            if size >= CHUNK:
                yield counted()
                waiting, size = [], 0
    if waiting:
        yield counted()


def count_grams(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(gram, n) over all texts; null texts have none."""
    rows = texts.select(F.col(text_col).alias("text")).dropna()
    return rows.mapInPandas(_count_batches, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (int((counts == k).sum()) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 0.9])  # too few rare n-grams to estimate from
    y = n1 / (n1 + 2 * n2)
    found = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


class CharacterModel:
    """Log probabilities from the n-gram counts of a corpus."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        self.keys, counts = grams[order].astype(np.int32), counts[order]
        levels = [(self.keys, counts)]
        for length in range(ORDER - 1, 0, -1):
            # A shorter n-gram counts once for each different character before it.
            suffixes, before = np.unique(levels[-1][0] % CLASSES**length, return_counts=True)
            levels.append((suffixes, before))
        lower = np.full(1, 1 / CLASSES)
        for length, (keys, n) in enumerate(reversed(levels), start=1):
            contexts = keys // CLASSES
            discount = _discounts(n)[np.minimum(n, 3)]
            total = np.bincount(contexts, n, minlength=CLASSES ** (length - 1))
            freed = np.bincount(contexts, discount, minlength=CLASSES ** (length - 1))
            backoff = np.where(total > 0, freed / np.maximum(total, 1), 1.0)
            shorter = keys % CLASSES ** (length - 1) if length > 1 else np.zeros_like(keys)
            seen = (n - discount) / total[contexts] + backoff[contexts] * lower[shorter]
            if length == ORDER:
                self.log_seen = np.log2(seen).astype(np.float32)
                self.log_backoff = np.log2(np.maximum(backoff, 1e-9)).astype(np.float32)
                self.log_lower = np.log2(lower).astype(np.float32)
            else:
                every = np.arange(CLASSES**length)
                own = lower[every % CLASSES ** (length - 1)] if length > 1 else np.full(CLASSES, lower[0])
                level = backoff[every // CLASSES] * own
                level[keys] = seen
                lower = level

    def bits(self, text: str) -> float:
        """Mean bits per character of a text that has at least one; perplexity is 2 to that power."""
        keys, n = np.unique(character_grams(text), return_counts=True)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        unseen = self.log_backoff[keys // CLASSES] + self.log_lower[keys % CLASSES ** (ORDER - 1)]
        return -float(n @ np.where(self.keys[at] == keys, self.log_seen[at], unseen)) / int(n.sum())
