"""A uniform shuffle into shards of exact size, by a hypergeometric communication matrix.

How many rows each input partition sends to each shard is drawn first, so that the
numbers are those of a uniform shuffle and every shard gets exactly its size.  Rows
are then permuted within their partition, sent by those numbers and permuted again
within their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.storage import stored


def hypergeometric(good: int, bad: int, taken: int, drawn: np.random.Generator) -> int:
    """How many good ones are among `taken` drawn without replacement from good and bad ones, at any size.

    The chances round the mean follow from each other by exact ratios; beyond twelve deviations nothing is left.
    """
    least, most = max(0, taken - bad), min(taken, good)
    total = good + bad
    mean = taken * good / total if total else 0.0
    reach = 12 * (mean * (bad / total) * ((total - taken) / max(total - 1, 1))) ** 0.5 + 12 if total else 0
    low, high = max(least, int(mean - reach)), min(most, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (taken - k)) - np.log((k + 1) * (bad - taken + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, drawn.random() * chances[-1], "right"))


def communication_matrix(sent: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that go from each partition to each shard; shard sizes differ by one at most."""
    total = sum(sent)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    drawn = np.random.Generator(np.random.PCG64(seed))
    matrix = np.zeros((len(sent), shards), np.int64)
    for part, left in enumerate(sent):
        # A sample without replacement from the places still free, shard by shard.
        others = sum(room)
        for shard in range(shards):
            others -= room[shard]
            n = hypergeometric(room[shard], others, left, drawn)
            matrix[part, shard] = n
            room[shard] -= n
            left -= n
    return matrix


def shuffled_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """rows with `shard`, from 0, and `slot`, their gapless place in it from 0.

    Columns of these names are replaced.  All rows take part, whatever they hold; equal rows are
    placed one by one.  Shards stay empty when there are fewer rows.  The driver sees one number for
    each partition and sends back one for each partition and shard.
    """
    rows = rows.drop("shard", "slot")
    # Written once: partitions and row numbers then stay the same when tasks run again.
    numbered = stored(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                                  F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "numbered")
    sent = sorted(tuple(r) for r in numbered.groupBy("part").count().collect())
    matrix = communication_matrix([n for _, n in sent], shards, seed).cumsum(axis=1)
    ends = rows.sparkSession.createDataFrame([(part, bounds.tolist()) for (part, _), bounds in zip(sent, matrix, strict=True)],
                                             "part int, ends array<bigint>")
    local = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), "at"), "at")
    dealt = stored(numbered.select("part", "at").withColumn("turn", F.row_number().over(local)).join(F.broadcast(ends), "part")
                   .select("at", F.size(F.filter("ends", lambda end: end < F.col("turn"))).alias("shard"), F.xxhash64(F.lit(seed + 1), "at").alias("luck"))
                   .withColumn("cell", F.shiftright("luck", 56)), "dealt")
    # A shard is ordered by luck in 256 cells of about equal size, so that no task orders a whole shard.
    first = dealt.groupBy("shard", "cell").count().select(
        "shard", "cell", (F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count")).alias("first"))
    within = Window.partitionBy("shard", "cell").orderBy("luck", "at")
    placed = (dealt.withColumn("turn", F.row_number().over(within)).join(F.broadcast(first), ["shard", "cell"])
              .select("at", "shard", (F.col("first") + F.col("turn") - 1).alias("slot")))
    return numbered.join(placed, "at").select("row.*", "shard", "slot")
