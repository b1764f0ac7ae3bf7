"""Training-data pipeline: from a raw document table to shuffled shards of a balanced mix.

Each stage takes the documents that the one before kept. ``run`` applies all stages, storing
the result of each, so a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.bloom import build_filter, may_contain
from cohortlake.llm.decontamination import find_leaks
from cohortlake.llm.language_id import UNKNOWN, learn_profiles, predict_language
from cohortlake.llm.mixing import mix
from cohortlake.llm.sharding import write_shards
from cohortlake.llm.similarity_join import similar_documents
from cohortlake.operators.merge import broadcast_if_small
from cohortlake.session import shared_dir
from cohortlake.sources.tables import read_table, save_table


# A row's own key, which it has also if its doc_id is missing or shared. Only rows equal in both
# id and text share one.
KEY = "own row key"


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def split_by(docs: DataFrame, keys: DataFrame, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows that cannot have one of ``keys``, rows that may, and the stored keys. A Bloom filter
    lets most documents pass without a shuffle."""
    keys = save_table(keys.distinct(), name)
    possible = may_contain(docs.sparkSession, build_filter(keys, KEY), F.col(KEY))
    return docs.where(~possible), docs.where(possible), keys


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the profiles, learned from the labelled ones, can name.
    Null texts and texts without letters go."""
    found = predict_language(spark, learn_profiles(docs), F.col("text"))
    return docs.where(found["lang"] != UNKNOWN)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Documents with missing or shared ids are told
    apart by their texts; rows that repeat an id and text are one document. Texts without words
    have no copies."""
    rows = keyed(docs)
    groups = similar_documents(rows, id_col=KEY)
    rest, copies, dropped = split_by(rows, groups.where("doc_id <> component_id").select(F.col("doc_id").alias(KEY)), "dropped")
    kept = rest.unionByName(copies.join(dropped, KEY, "left_anti"))
    repeated = rows.groupBy(KEY).agg(F.count("*").alias("n")).where("n > 1").select(KEY)
    once, again, _ = split_by(kept, repeated, "repeated")
    return once.unionByName(again.dropDuplicates([KEY])).select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark question was found, whatever their ids."""
    rows = keyed(docs)
    leaks = find_leaks(rows, read_table(spark, sf_dir, "benchmark"), id_col=KEY).select(F.col("doc_id").alias(KEY)).distinct()
    return rows.join(broadcast_if_small(save_table(leaks, "leaked")), KEY, "left_anti").select(*docs.columns)


def balanced_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which rare sources, languages and topics have more weight. The documents'
    columns are left as they are, also where the mix has columns of the same names."""
    packed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("doc_id"), "text", "source", "lang")
    return mix(packed).where("kept").select("document.*")


def shuffled_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in random order over 16 shards of equal row count."""
    return write_shards(docs, shared_dir(spark, "shards"))


STAGES = [
    ("language", known_language),
    ("near copies", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("mix", balanced_mix),
    ("shards", shuffled_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``; returns the shards."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
