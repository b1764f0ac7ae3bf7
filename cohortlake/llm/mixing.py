"""Mixing a corpus to target shares of its tokens.

Iterative proportional fitting rakes the token totals of all combinations of source,
language and topic until each of the three has its target shares of a wanted total.
Documents are then sampled with the probabilities that follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import broadcast_if_small, full_join
from ..sources.tables import read_table, save_table

ROUNDS = 20
TOLERANCE = 3e-5  # of the kept tokens, for each value
SEED = 6

# Share of all tokens that the mix keeps.
KEPT_SHARE = 0.6
# Present shares to this power give the targets: below 1, rare values gain on common ones.
SMOOTHING = 0.9

# A text's topic is the first with a mark in it, else "general".
TOPICS = {
    "legal": ["License", "license", "Copyright", "copyright", "ights reserved"],
    "contact": ["@"],
    "tables": [" | "],
}


def topic_of(text: Column) -> Column:
    marked = lambda marks: reduce(Column.__or__, [text.contains(mark) for mark in marks])
    return F.coalesce(*[F.when(marked(marks), F.lit(topic)) for topic, marks in TOPICS.items()], F.lit("general"))


def token_count(text: Column) -> Column:
    """Tokens of a text, taken as one for each blank or line break and one more; a null
    text has none."""
    blanks = F.length(text) - F.length(F.replace(F.replace(text, F.lit(" ")), F.lit("\n")))
    return F.coalesce(blanks + 1, F.lit(0)).cast("long")


def token_totals(docs: DataFrame, columns: list[str], tokens: str = "n_tokens") -> DataFrame:
    """Tokens of every combination of ``columns``, stored: the one pass over all texts that
    targets and weights need."""
    return save_table(docs.groupBy(*columns).agg(F.sum(tokens).alias("tokens")), "token-totals")


def smoothed_targets(totals: DataFrame, power: float = SMOOTHING) -> dict[str, DataFrame]:
    """Target token shares for :func:`rake`: each value's present share to ``power``."""
    targets = {}
    for column in [name for name in totals.columns if name != "tokens"]:
        found = totals.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
        whole = found.agg(F.sum("share")).first()[0] or 1.0
        targets[column] = found.withColumn("share", F.col("share") / whole)
    return targets


def wanted_tokens(totals: DataFrame, column: str, target: DataFrame, total: float) -> DataFrame:
    """(``column``, wanted): ``total`` dealt out by the shares in ``target``, where no value gets
    more tokens than it has: what it cannot take goes to the others. Values without a share
    divide what the shares leave of 1 in their present proportions."""
    have = totals.groupBy(column).agg(F.sum("tokens").alias("have"))
    values = save_table(full_join(have, target.select(column, "share"), [column], "left"), "mix-values")
    listed, unlisted = values.agg(F.sum("share"), F.sum(F.when(F.col("share").isNull(), F.col("have")))).first()
    left = max(0.0, 1 - (listed or 0.0)) / (unlisted or 1)
    share = F.coalesce("share", F.col("have") * left)
    level, n_before = 0.0, -1
    while True:
        full = F.col("have") <= share * level
        n_full, taken, open_shares = values.agg(
            F.count_if(full), F.sum(F.when(full, F.col("have"))), F.sum(F.when(~full, share))).first()
        # The level only rises, so each round fills more values or is the last. Sums of shares
        # can differ in their last digits from one run to the next and tell nothing.
        if n_full == n_before or not open_shares:
            return values.select(column, F.least(F.col("have"), share * level).alias("wanted"))
        level, n_before = max(level, (total - (taken or 0)) / open_shares), n_full


def rake(totals: DataFrame, targets: dict[str, DataFrame], kept: float = KEPT_SHARE) -> DataFrame:
    """``totals`` with the ``weight`` of every combination, such that ``kept`` of all tokens
    remain and each column of ``targets`` has its target shares of them.

    Weights from 1 on count as 1; the other combinations make up for it. If the targets
    contradict each other, the result is the fit when rounds no longer improve it. Every
    value has a factor of its own, and the driver receives only sums.
    """
    total = kept * (totals.agg(F.sum("tokens")).first()[0] or 0)
    cells = totals.withColumn("weight", F.lit(float(kept)))
    if not total:
        return cells
    for i, (name, target) in enumerate(targets.items()):
        wanted = wanted_tokens(totals, name, target, total).withColumnRenamed("wanted", f"wanted{i}")
        cells = save_table(full_join(cells, wanted, [name], "left"), "mix-cells")
    weight, tokens, last = F.col("weight"), F.col("tokens"), float("inf")
    for _ in range(ROUNDS):
        offs = []
        for i, name in enumerate(targets):
            sums = cells.groupBy(name).agg(
                F.first(f"wanted{i}").alias("goal"), F.sum(F.when(weight < 1, tokens * weight).otherwise(0.0)).alias("free"),
                F.sum(F.when(weight < 1, 0).otherwise(tokens)).alias("full"))
            goal, free, full = F.col("goal"), F.col("free"), F.col("full")
            # Combinations kept whole stay so; the rest are scaled to what is left for them.
            step = F.when((free > 0) & (goal > full), (goal - full) / free).when(
                free + full > 0, goal / (free + full)).otherwise(1.0)
            steps = sums.select(name, step.alias("step"), F.abs(free + full - goal).alias(f"off{i}"))
            cells = save_table(full_join(cells.drop(f"off{i}"), steps, [name], "left")
                               .withColumn("weight", weight * F.col("step")).drop("step"), "mix-cells")
            offs.append(F.max(f"off{i}"))
        worst = max(cells.agg(*offs).first())
        if worst < TOLERANCE * total or worst > 0.99 * last:
            break
        last = worst
    return cells.select(*totals.columns, "weight")


def calibrate(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", seed: int = SEED) -> DataFrame:
    """``docs`` with ``weight``, ``probability`` and ``kept``.

    ``weights`` has the weight of each combination of values, as from :func:`rake`. Where a
    weight reaches 1 all documents are kept and none is repeated: a rare value never thins out
    the rest. A document is kept when a seeded hash of its id, even over 0 to 1, is below its
    probability: rows that repeat an id with equal columns share its fate. Added columns
    replace ones of the same name. An empty table stays empty.
    """
    names = [name for name in weights.columns if name not in ("tokens", "weight")]
    docs = docs.drop("weight", "probability", "kept")
    chance = F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    weighted = full_join(docs, broadcast_if_small(weights.select(*names, "weight")), names, "left")
    return weighted.select(*docs.columns, "weight").withColumn(
        "probability", F.least(F.col("weight"), F.lit(1.0))).withColumn("kept", chance < F.col("probability"))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with topic and tokens, calibrated to smoothed shares of sources, languages
    and topics; see :func:`calibrate` for the other columns added."""
    rows = docs.withColumn("topic", topic_of(F.coalesce("text", F.lit("")))).withColumn(
        "n_tokens", token_count(F.col("text")))
    totals = token_totals(rows, ["source", "lang", "topic"])
    return calibrate(rows, rake(totals, smoothed_targets(totals)))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its tokens, its calibrated probability and whether the mix keeps it."""
    return mix(read_table(spark, root, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "kept")
