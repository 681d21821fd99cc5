"""Links nearly equal vectors through a pivot-permutation index.

Reference points (pivots) are a bounded sample of the vectors, thinned so that near copies have one
pivot at most among them.  A vector is described by its nearest pivots in order and enters the
inverted list of each; one that links with a pivot enters that list alone, where all it links
with are.  Vectors that meet in a list are compared exactly.  Lists are cut into
blocks, and a task compares two blocks, so a list of any length is whole work for many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.components import connected_components
from ridegrid.llm.storage import stored

NEAREST = 8
#: Least angle between pivots, in link angles.  Above 3, vectors that link never link with two different pivots;
#: at 3.2, a vector has at most four pivots within two link angles, so that they are among its NEAREST.
APART = 3.2
MOST_PIVOTS = 4096
VECTORS_A_PIVOT = 256
BLOCK = 1024


def thinned(units: np.ndarray, cosine: float) -> np.ndarray:
    """The unit vectors that lie APART link angles or more from all kept before them."""
    most = np.cos(min(APART * np.arccos(np.clip(cosine, -1, 1)), np.pi))
    free, kept = np.ones(len(units), bool), []
    for k in range(len(units)):
        if free[k]:
            kept.append(k)
            free &= units @ units[k] <= most
    return units[kept]


def _pivots(nodes: DataFrame, cosine: float) -> np.ndarray:
    """A thinned sample of unit vectors: one for VECTORS_A_PIVOT vectors, between 16 and MOST_PIVOTS, before thinning."""
    n = min(max(nodes.count() // VECTORS_A_PIVOT, 16), MOST_PIVOTS)
    rows = nodes.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(n).select("unit").collect()
    if not rows:
        return np.zeros((0, 0))
    size = len(rows[0][0])
    return thinned(np.array([r[0] for r in rows if len(r[0]) == size]), cosine)


def _described(nodes: DataFrame, pivots: np.ndarray, cosine: float) -> DataFrame:
    """nodes with `near`, the numbers of their nearest pivots, nearest first; only the first where it links with the vector.

    Vectors of another length than the pivots share one list.
    """
    table = nodes.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = table.value
        for batch in batches:
            near = []
            for unit in batch["unit"]:
                x = unit.values.to_numpy()
                if len(x) == pivots.shape[1]:
                    close = pivots @ x
                    order = np.argsort(-close, kind="stable")
                    near.append(order[:1 if close[order[0]] >= cosine else NEAREST].tolist())
                else:
                    near.append([0])
            yield batch.append_column("near", pa.array(near, pa.list_(pa.int32())))

    return nodes.mapInArrow(describe, "node bigint, label string, copies bigint, unit array<double>, near array<int>")


def _compare(cosine: float):
    """Links within one pair of blocks: for each vector how many it has, and the first of those it is joined with."""
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        pivot, low, high = (x.as_py() for x in key[1:])
        nodes, block = table["node"].to_numpy(), table["block"].to_numpy()
        weight = table["copies"].to_numpy()
        unit = np.array(table["unit"].to_pylist())
        near = np.zeros((len(nodes), MOST_PIVOTS), np.float32)
        for row, own in enumerate(table["near"].to_pylist()):
            near[row, own] = 1
        used = np.flatnonzero(near.any(0))
        before = near[:, used[used < pivot]]
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        # A pair that shares several pivots belongs to the list of the first.
        here = before[a] @ before[b].T == 0
        linked = here & (unit[a] @ unit[b].T >= cosine)
        if low == high:
            np.fill_diagonal(linked, False)
        found = np.zeros(len(nodes), np.int64)
        found[a] += linked @ weight[b]
        if low != high:
            found[b] += weight[a] @ linked
        first = np.arange(len(nodes))
        while True:
            new = first.copy()
            new[a] = np.minimum(new[a], np.where(linked, first[b][None, :], len(nodes)).min(1, initial=len(nodes)))
            new[b] = np.minimum(new[b], np.where(linked, new[a][:, None], len(nodes)).min(0, initial=len(nodes)))
            if (new == first).all():
                break
            first = new
        some = found > 0
        return pa.table({"node": nodes[some], "links": found[some], "joined": nodes[first[some]]})

    return compare


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors(vec_id, embedding, label).

    Vectors link when their labels are equal and not null, their lengths agree and their cosine
    reaches the bound.  Null, empty or zero vectors and those with null or non-finite
    components link with nothing.  component_id is the smallest vec_id that links reach and kept
    says that it is the row's own.  Rows that repeat are vectors of their own and link with each
    other.  Other columns are ignored.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(vectors.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
        .withColumn("node", F.when(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0),
                                   F.xxhash64("label", "embedding"))), "vectors")
    top = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    nodes = (rows.where("node IS NOT NULL").groupBy("node", "label", "embedding").agg(F.count("*").alias("copies"))
             .withColumn("top", top).withColumn("unit", F.transform("embedding", lambda x: x / F.col("top")))
             .withColumn("norm", F.sqrt(F.aggregate("unit", F.lit(0.0), lambda s, x: s + x * x)))
             .select("node", F.concat_ws(":", F.size("embedding"), "label").alias("label"), "copies",
                     F.transform("unit", lambda x: x / F.col("norm")).alias("unit")))
    nodes = stored(nodes, "nodes")
    lists = stored(_described(nodes, _pivots(nodes, cosine), cosine), "lists").withColumn("pivot", F.explode("near"))
    sizes = lists.groupBy("label", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (lists.join(sizes, ["label", "pivot"])
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = stored(dealt.select("label", "pivot", "low", "high", "node", "block", "copies", "unit", "near")
                   .groupBy("label", "pivot", "low", "high")
                   .applyInArrow(_compare(cosine), "node bigint, links bigint, joined bigint"), "found")
    reached = connected_components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    names = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    classes = (names.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
               .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.min("least").over(Window.partitionBy("component")).alias("component_id")))
    return (rows.select("vec_id", "node").join(classes, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
