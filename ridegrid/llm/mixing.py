"""Mixes sources to target weights with the cube method of balanced sampling.

Every document of a source is due the same number of times, a whole number and a
fraction.  The fractions are inclusion probabilities, which the flight phase moves
through the null space of the balancing constraints until they are 0 or 1, so that the
number of documents and of words that a source gives stay at their expected totals.
Blocks of documents fly on their own, and what each leaves undecided, two at most,
meets again in fewer blocks; the last one of a source lands by the least error in words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.storage import stored

BLOCK = 4096
WORD = r"[^\x20\x09-\x0D]+"
_DECIDED = "unit bigint, source string, size bigint, chance double, taken boolean"


def word_count(text: Column) -> Column:
    """Words of a text; none where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Words that each source is to give.

    Sources in code point order, null last, take the weights in turn and share `share` times all
    words.  No target passes `most` times its source's size; what is over goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, result, open_ = share * sum(sizes.values()), {}, list(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            return result | {s: unit * weight[s] for s in open_}
        for s in full:
            result[s] = most * sizes[s]
            left -= result[s]
        open_ = [s for s in open_ if s not in result]
    return result


def flight(chances: np.ndarray, sizes: np.ndarray, drawn: np.random.Generator) -> np.ndarray:
    """Moves chances to 0 or 1, all but two at most, keeping their sum and that of chance times size."""
    chances = chances.astype(float).tolist()
    sizes = sizes.astype(float).tolist()
    luck = drawn.random(len(chances)).tolist()
    held: list[int] = []
    for k in range(len(chances)):
        if 0 < chances[k] < 1:
            held.append(k)
        if len(held) < 3:
            continue
        a, b, c = held
        # Orthogonal to (1, 1, 1) and to the sizes; equal sizes leave two of them to trade places.
        step = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        step = step if any(step) else (1.0, -1.0, 0.0)
        up = min((1 - chances[i]) / s if s > 0 else chances[i] / -s for i, s in zip(held, step, strict=True) if s)
        down = min(chances[i] / s if s > 0 else (1 - chances[i]) / -s for i, s in zip(held, step, strict=True) if s)
        move = up if luck[k] * (up + down) < down else -down
        for i, s in zip(held, step, strict=True):
            chances[i] += move * s
            chances[i] = 0.0 if chances[i] < 1e-9 else 1.0 if chances[i] > 1 - 1e-9 else chances[i]
        held = [i for i in held if 0 < chances[i] < 1]
    return np.array(chances)


def landing(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rounds the last open chances so that the words come nearest to what is expected."""
    left = np.flatnonzero((chances > 0) & (chances < 1))
    due = (chances[left] * sizes[left]).sum()
    options = np.array([[k >> i & 1 for i in range(len(left))] for k in range(1 << len(left))]).reshape(-1, len(left))
    chances = chances.copy()
    chances[left] = options[np.argmin(np.abs(options @ sizes[left] - due))]
    return chances


def _balanced(units: DataFrame, seed: int) -> DataFrame:
    """(unit, taken) of units(unit, source, size, chance), balanced within each source."""
    decided, turn = [], 0
    while True:
        blocks = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

        def fly(table: pa.Table) -> pa.Table:
            # Large documents are decided first: what stays open in the end is small.
            table = table.sort_by([("size", "descending"), ("unit", "ascending")])
            chances, sizes = table["chance"].to_numpy(), table["size"].to_numpy()
            chances = flight(chances, sizes, np.random.Generator(np.random.PCG64([seed, turn, int(table["unit"][0].as_py()) & 0xFFFFFFFF])))
            if table["blocks"][0].as_py() == 1:
                chances = landing(chances, sizes)
            return pa.table({"unit": table["unit"], "source": table["source"], "size": table["size"], "chance": chances,
                             "taken": pa.array(chances == 1, pa.bool_(), mask=(chances > 0) & (chances < 1))})

        flown = stored(units.join(blocks, units["source"].eqNullSafe(blocks["source"])).drop(blocks["source"])
                       .withColumn("block", F.pmod(F.xxhash64("unit", F.lit(turn)), "blocks"))
                       .select("unit", "source", "size", "chance", "blocks", "block")
                       .groupBy("source", "block").applyInArrow(fly, _DECIDED), "flown")
        decided.append(flown.where("taken IS NOT NULL").select("unit", "taken"))
        units, turn = flown.where("taken IS NULL").drop("taken"), turn + 1
        if units.isEmpty():
            break
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    return result


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each distinct row of docs(text, source, ...).

    Returns unit (a hash of the whole row), copies (rows that are equal to it), size (words),
    source, source_size, target and times, one entry for each copy.  The columns of docs
    that are not named so come along, except text.  Null and empty texts have size 0 and
    are never taken.  Equal rows share one draw, so results don't depend on how rows are
    dealt to tasks.  The driver sees one total for each source.
    """
    # Columns that only come along have names that no working column has.
    own = {c: f"own {c}" for c in docs.columns if c not in ("text", "source", "unit", "copies", "size", "source_size", "target", "times")}
    rows = docs.select(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("unit"), word_count(F.col("text").cast("string")).alias("size"),
                       F.col("source").cast("string").alias("source"), *[F.col(f"`{c}`").alias(name) for c, name in own.items()])
    units = stored(rows.groupBy("unit", "size", "source").agg(F.count("*").alias("copies"), *[F.first(f"`{name}`").alias(name) for name in own.values()]), "units")
    sizes = {r[0]: r[1] for r in units.groupBy("source").agg(F.sum(F.col("size") * F.col("copies"))).collect()}
    goal = targets(sizes, weights, share, most)
    goals = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(goal[s]), goal[s] / sizes[s] if sizes[s] else 0.0) for s in sizes],
        "of string, source_size bigint, target double, rate double")
    due = (units.join(goals, units["source"].eqNullSafe(goals["of"]), "left").drop("of")
           .withColumn("due", F.when(F.col("size") > 0, F.least(F.col("rate"), F.lit(float(most))) * F.col("copies")).otherwise(0.0))
           .withColumn("whole", F.floor(F.col("due") + 1e-9)).withColumn("chance", F.greatest(F.col("due") - F.col("whole"), F.lit(0.0))))
    drawn = _balanced(due.where("chance > 0").select("unit", "source", "size", "chance"), seed)
    total = F.col("whole") + F.coalesce(F.col("taken").cast("bigint"), F.lit(0))
    return (due.join(drawn, "unit", "left").withColumn("total", total)
            .withColumn("times", F.transform(F.sequence(F.lit(1).cast("bigint"), F.col("copies")),
                                             lambda k: F.floor(F.col("total") / F.col("copies")) + (k <= F.col("total") % F.col("copies")).cast("bigint")))
            .select("unit", "copies", "size", "source", "source_size", "target", "times", *[F.col(f"`{name}`").alias(c) for c, name in own.items()]))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix, with the columns of docs, each as often as mix_plan takes it."""
    plan = mix_plan(docs, **options).select("unit", F.aggregate("times", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("times"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("unit")).dropDuplicates(["unit"])
    return rows.join(plan.where("times > 0"), "unit").select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times")))).select("row.*")
