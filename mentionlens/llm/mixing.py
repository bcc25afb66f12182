"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

1. Targets: every source gets its weight's share of the mix, but at most a set
   number of times its own size; what is over goes to the others by weight.
2. Blocks: each source's documents are shuffled (by a hash of id and text, so the
   order does not depend on how the table is split) and cut into blocks of equally
   many words.
3. Schedule: slot i of the mix is the point ``frac(i * golden ratio)``.  The source
   whose share of the unit interval holds the point owns the slot.  These points are
   spread so evenly that each stretch of the mix has nearly the target shares.
4. The r-th slot of a source takes its r-th block, starting over when all are used.

Running sums and ranks are taken in two steps, first per chunk and then inside it,
so neither a dominant source nor the schedule passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.session import fresh_folder

GOLDEN = 0.6180339887498949
WORD = "[^\\x20\\x09-\\x0D]+"
ROWS_PER_CHUNK = 20_000


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], volume: float,
                   max_repeats: float) -> dict[str | None, float]:
    """Words to take from each source.

    ``weights`` repeat over the sources in code-point order, the missing source last.
    Together the sources give ``volume`` times all words, none over ``max_repeats``
    times its own.  The result is in that order too.
    """
    ordered = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    left, free, targets = volume * sum(sizes.values()), ordered, {}
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > max_repeats * sizes[s]]
        if not full:
            targets |= {s: left * weight[s] / total for s in free}
            break
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free = [s for s in free if s not in targets]
    return {s: targets[s] for s in ordered}


def place_blocks(rows: DataFrame, block_words: int) -> DataFrame:
    """``(row, source_no, block, words)``: the words of each document that lie in each block of its source.

    Documents stand in the order of ``place``, a 64-bit hash.
    """
    chunks = max(1, -(-rows.count() // ROWS_PER_CHUNK))
    shuffled = rows.where("size > 0").withColumn("chunk", F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * chunks))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shuffled.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
              .select("source_no", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("source_no", "chunk").orderBy("place", "row")
    ends = (shuffled.withColumn("through", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(starts, ["source_no", "chunk"])
            .withColumn("end", F.col("before") + F.col("through")).withColumn("start", F.col("end") - F.col("size")))
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    return (ends.select("row", "source_no", "start", "end", block.alias("block"))
            .select("row", "source_no", "block",
                    (F.least("end", (F.col("block") + 1) * block_words)
                     - F.greatest("start", F.col("block") * block_words)).alias("words")))


def schedule_slots(spark, slots: int, shares: Sequence[float]) -> DataFrame:
    """``(slot, source_no, rank)``: the source that owns each slot, and its how-manieth slot that is."""
    bounds, edge = [], 0.0
    for share in shares:
        edge += share
        bounds.append(edge)
    point = F.col("slot") * F.lit(GOLDEN) - F.floor(F.col("slot") * F.lit(GOLDEN))
    owner = F.size(F.filter(F.array(*[F.lit(b) for b in bounds[:-1]]), lambda b: b <= F.col("point")))
    owned = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
             .select("slot", owner.cast("long").alias("source_no"), F.floor(F.col("slot") / ROWS_PER_CHUNK).alias("chunk")))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (owned.groupBy("source_no", "chunk").count()
               .select("source_no", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("source_no", "chunk").orderBy("slot")
    return (owned.withColumn("nth", F.row_number().over(within)).join(earlier, ["source_no", "chunk"])
            .select("slot", "source_no", (F.col("before") + F.col("nth") - 1).alias("rank")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5, max_repeats: int = 2,
                block_words: int = 64, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents' shares in the mix, and the mix itself.

    First table, a row per document: its id, ``source``, ``size`` (words, 0 for a missing
    text), ``source_size``, ``target`` (words wanted from its source) and ``taken``.
    Second table, a row per piece: ``slot``, ``row`` and ``words``, in the order of
    ``slot``.  A document is never taken more than ``max_repeats`` times.  Rows
    without a source form a source of their own; repeated rows count as documents
    of their own.  One number per source reaches the driver.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "mix")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                 F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                 F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("place"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, volume, max_repeats)
    total = sum(targets.values())
    table = [(i, s, sizes[s], float(targets[s]), max(1, -(-sizes[s] // block_words)))
             for i, s in enumerate(targets)]
    sources = spark.createDataFrame(table, "source_no long, source string, source_size long, target double, blocks long")
    rows = (rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"]))
            .select("row", "id", rows["source"], "size", "place", "source_no", "source_size", "target"))
    slots = schedule_slots(spark, round(total / block_words), [t[3] / total for t in table] if total else [1.0])
    mix = (slots.join(F.broadcast(sources.select("source_no", "blocks")), "source_no")
           .where(F.col("rank") < max_repeats * F.col("blocks"))
           .withColumn("block", F.col("rank") % F.col("blocks"))
           .join(place_blocks(rows.select("row", "source_no", "size", "place"), block_words), ["source_no", "block"])
           .select("slot", "row", "words"))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    shares = (rows.join(taken, "row", "left")
              .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                      F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
    return shares, mix
