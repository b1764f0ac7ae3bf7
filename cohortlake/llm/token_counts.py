"""Word-piece token counts without building the pieces.

Greedy longest-match tokenisation in linear time: the vocabulary is a trie whose nodes
also say where to go on when no longer piece fits (the failure link) and how many tokens
that completes. Reading a word is then one walk that adds up numbers.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WORD_START = "▁"
ROOT = 0


class PieceCounter:
    """Counts the greedy pieces of words for a vocabulary. A character that no piece
    covers counts as one token for each of its UTF-8 bytes."""

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.fail, self.popped = [ROOT], [0]
        tokens = set()
        for piece in [*sorted(set("".join(pieces))), *pieces]:
            node = ROOT
            for char in piece:
                node = self.next[node].setdefault(char, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            tokens.add(node)
        single = {piece for piece in pieces if len(piece) == 1}
        self.fail, self.popped = [ROOT] * len(self.next), [0] * len(self.next)
        level = [(ROOT, char, node) for char, node in self.next[ROOT].items()]
        while level:  # parents before children
            for parent, char, node in level:
                if parent == ROOT:
                    self.popped[node] = 1 if char in single else len(char.encode("utf-8", "surrogatepass"))
                elif node in tokens:
                    self.popped[node] = 1
                else:
                    at, popped = self.fail[parent], self.popped[parent]
                    while char not in self.next[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    self.fail[node], self.popped[node] = self.next[at][char], popped
            level = [(node, char, child) for _, _, node in level for char, child in self.next[node].items()]

    def count(self, word: str) -> int:
        """Number of tokens of one word."""
        links, fail, popped = self.next, self.fail, self.popped
        node, total = ROOT, 0
        for char in word:
            while (after := links[node].get(char)) is None:
                if node == ROOT:
                    total += len(char.encode("utf-8", "surrogatepass"))
                    after = ROOT
                    break
                total += popped[node]
                node = fail[node]
            node = after
        while node != ROOT:
            total += popped[node]
            node = fail[node]
        return total


def read_pieces(path: str) -> list[str]:
    """The text pieces of a sentencepiece model file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]


def token_counts(spark: SparkSession, counter: PieceCounter, text: Column) -> Column:
    """Struct column (n_words, n_tokens) of each whole text. Words are split at white
    space and start with the vocabulary's word mark. Null and empty texts have none."""
    shared = spark.sparkContext.broadcast(counter)

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        known = lru_cache(maxsize=1 << 17)(shared.value.count)
        rows = []
        for text in texts:
            words = (text or "").split()
            rows.append((len(words), sum(
                known(WORD_START + word) if len(word) <= 64 else shared.value.count(WORD_START + word)
                for word in words)))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return count(text)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Words and word-piece tokens of every document. ``tokenizers`` is the folder of the
    vocabulary file, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    counter = PieceCounter(read_pieces(os.path.join(folder, "piece_bpe_32k.model")))
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", token_counts(spark, counter, F.col("text")).alias("found")).select("doc_id", "found.*")
