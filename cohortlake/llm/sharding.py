"""Shuffled, evenly filled shards of a table too large to shuffle in memory.

An external shuffle in two passes. The first scatters rows uniformly into buckets
small enough for one task's memory, by a seeded hash. The second puts each bucket
in random order with a Fisher-Yates shuffle and writes it. Buckets laid end to end
form one random order of all rows, which is cut into shards of equal row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.tables import read_table

SHARDS = 16
SEED = 20
# Text bytes of one bucket. A task holds a few copies of one bucket at a time.
BUCKET_BYTES = 16 * 1024 * 1024


def write_shards(rows: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED,
                 size_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all ``rows`` in random order to ``path/shard=0`` up to ``shards - 1``.

    Shards differ by at most one row. The files hold the rows' columns plus ``slot``,
    the row's place in its shard, gapless from 0; columns already called shard or slot
    are replaced. Returns the table as written. The same rows, seed and bucket size
    give the same buckets. An empty table gives an empty result.

    Rows are scattered by a hash of all their columns, so any column may be null or
    repeated. Rows that are equal in every column share a bucket. ``size_col`` is the
    column that holds nearly all bytes of a row and sets the number of buckets.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    total = rows.agg(F.sum(F.coalesce(F.octet_length(F.col(size_col)), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    mixed = F.xxhash64(F.lit(seed), *[F.col(f"`{name}`") for name in rows.columns])
    bucket = F.pmod(mixed, F.lit(buckets)).alias("bucket")

    # One row per bucket, so a few bytes for each bucket_bytes of text.
    counts = rows.groupBy(bucket).agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    n = counts.agg(F.sum("n")).first()[0] or 0

    scattered = rows.select(bucket, mixed.alias("mixed"), F.struct("*").alias("row")).repartition(buckets, "bucket")
    filled = scattered.groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("mixed", "row"))).alias("rows"))
    shuffled = filled.withColumn("rows", F.shuffle("rows", seed))
    placed = (
        shuffled.join(starts, "bucket")
        .select("start", F.posexplode("rows").alias("place", "item"))
        .select((F.col("start") + F.col("place")).alias("at"), "item.row")
    )
    # Shard s holds the places from ceil(s * n / shards) on. The rows' columns stay packed until
    # the end, so their names may be anything.
    shard = F.expr(f"cast((at * {shards}L) div {max(n, 1)}L AS INT)")
    first = F.expr(f"(shard * {n}L + {shards - 1}L) div {shards}L")
    out = placed.withColumn("shard", shard).select("row.*", "shard", (F.col("at") - first).alias("slot"))
    out.write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal row count, described from the written files:
    size in bytes plus 1, checksum of the text, shard and place in the shard."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    written = write_shards(docs, shared_dir(spark, "shards"))
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return written.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
