"""Documents as token ids in compact binary files.

A Parquet table holds one row for each run of documents. Its ``data`` is a series of coded
blocks that can be read alone and carry checksums; the other columns say which documents the
ids belong to. Documents lie in ascending order of their ids over the whole table.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.tables import read_table
from .batches import small_batches
from .range_coder import BLOCK, decode_blocks, encode_blocks, split_blocks

END_ID = 2
RUN_IDS = 1 << 16  # ids in a row of the table, more only for a longer document
BATCH_IDS = 1 << 21  # ids coded together
ENCODED_TOGETHER = 4096  # words handed to the tokenizer at once
NO_ID = -(1 << 63)

FILE_SCHEMA = "part int, first long, doc_ids array<long>, lengths array<long>, data binary"
DIGEST_SCHEMA = "doc_id long, part int, before long, n_tokens long, ids_crc32 long"
TOUCHING_BLANKS = re.compile(r"\s\s|\0")
MARKED = re.compile(r"[A-Za-z][.,;:!?]\Z")


class TextEncoder:
    """Token ids of texts, exactly as the tokenizer file gives them.

    A byte-level tokenizer starts a new piece at a blank before a word and between a letter and
    a full stop or the like, so a text can be cut there, and each distinct word is encoded once
    for all texts given together. Texts with blanks next to each other are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a worker on every core; threads of the tokenizer would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype=np.int32).tobytes()
                for at in range(0, len(pieces), ENCODED_TOGETHER)
                for found in self.tokenizer.encode_batch_fast(pieces[at:at + ENCODED_TOGETHER], add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words. Those that end in a mark are put together from the word and the mark."""
        marked = {word for word in words if MARKED.search(word)}
        parts = list(set(words).difference(marked).union(*[(word[:-1], word[-1]) for word in marked]))
        known = dict(zip(parts, self._encode(parts)))
        return [known[word[:-1]] + known[word[-1]] if word in marked else known[word] for word in words]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = pc.split_pattern(pa.array(
            [None if TOUCHING_BLANKS.search(text) else text.replace(" ", "\0 ") for text in texts], pa.string()), "\0")
        words = cut.flatten().dictionary_encode()
        coded = self._encode_words(words.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(coded), dtype=np.int32)
        lengths = np.array([len(own) // 4 for own in coded], dtype=np.int64)
        places = words.indices.to_numpy()
        sizes = lengths[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        stream = ids[np.repeat((np.cumsum(lengths) - lengths)[places] - ends[:-1], sizes) + np.arange(ends[-1])]
        last = ends[np.cumsum(cut.value_lengths().fill_null(0).to_numpy())]
        found = np.split(stream, last[:-1])
        return [np.frombuffer(self._encode([text])[0], dtype=np.int32) if whole else own
                for text, whole, own in zip(texts, cut.is_null().to_pylist(), found)]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]


def _write(path: str, end_id: int):
    def rows(documents: list[tuple[int, np.ndarray]], first: int) -> pd.DataFrame:
        runs, size = [[]], 0
        for document in documents:
            if size >= RUN_IDS:
                runs.append([])
                size = 0
            runs[-1].append(document)
            size += len(document[1])
        streams = [np.concatenate([ids for _, ids in run]) for run in runs]
        blocks = [[ids[at:at + BLOCK] for at in range(0, len(ids), BLOCK)] for ids in streams]
        coded = iter(encode_blocks([block for run in blocks for block in run]))
        found = []
        for run, ids, own in zip(runs, streams, blocks):
            found.append((TaskContext.get().partitionId(), first, [doc_id for doc_id, _ in run],
                          [len(ids) for _, ids in run], b"".join(next(coded) for _ in own)))
            first += len(ids)
        return pd.DataFrame(found, columns=["part", "first", "doc_ids", "lengths", "data"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, waiting, size, first = TextEncoder(path), [], 0, 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(list(batch["text"]))):
                waiting.append((doc_id, np.append(ids, np.int32(end_id))))
                size += len(ids) + 1
                if size >= BATCH_IDS:
                    yield rows(waiting, first)
                    waiting, size, first = [], 0, first + size
        if waiting:
            yield rows(waiting, first)

    return write


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with the tokenizer file ``tokenizer``, end it with ``end_id`` and
    write all ids to ``path`` by ascending document id. Returns the table as written.

    Null texts count as empty and consist of the end id. Rows without a document id come
    first; rows that repeat one follow each other in the order of their texts. Ids must be below 65,536. Other columns
    are not read.
    """
    rows = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with small_batches(docs.sparkSession):
        ordered.mapInPandas(_write(tokenizer, end_id), FILE_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(FILE_SCHEMA).parquet(path)


def read_documents(files: pd.DataFrame) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(doc_id, part, ids before it in the part, ids) of every document in rows of the table."""
    blocks = [split_blocks(data) for data in files["data"]]
    ids = iter(decode_blocks([block for run in blocks for block in run]))
    for part, first, doc_ids, lengths, own in zip(
            files["part"], files["first"], files["doc_ids"], files["lengths"], blocks):
        stream = np.concatenate([next(ids) for _ in own])
        ends = np.cumsum(lengths)
        for doc_id, end, length in zip(doc_ids, ends, lengths):
            yield doc_id, part, first + end - length, stream[end - length:end]


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in DIGEST_SCHEMA.split(", ")]
    for batch in batches:
        for at in range(0, len(batch), BATCH_IDS // RUN_IDS):
            yield pd.DataFrame(
                [(doc_id, part, before, len(ids), zlib.crc32(ids.tobytes()))
                 for doc_id, part, before, ids in read_documents(batch.iloc[at:at + BATCH_IDS // RUN_IDS])],
                columns=columns)


def token_index(files: DataFrame) -> DataFrame:
    """Where each document's ids stand in the whole sequence, read back from the files:
    doc_id, start, n_tokens and a checksum of its ids."""
    parts = files.groupBy("part").agg(
        F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).collect()
    starts, total = [], 0
    for part in sorted(parts, key=lambda row: row["part"]):  # one row for each write task
        starts.append((part["part"], total))
        total += part["n"]
    offsets = files.sparkSession.createDataFrame(starts, "part int, offset long")
    return files.mapInPandas(_digest, DIGEST_SCHEMA).join(F.broadcast(offsets), "part").select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"),
        (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents written as token ids and found again in the files. ``tokenizers`` is the
    folder of the tokenizer file, by default the one that TOKENIZER_DIR names."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_index(write_token_ids(read_table(spark, root, "documents"), shared_dir(spark, "token-ids"), tokenizer))
