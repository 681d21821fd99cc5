"""A Merkle manifest of a dataset, stored by content, and proofs read from it.

Rows are leaves, ordered by key within their source.  Runs of 16 digests are hashed into one,
level by level, until a source has one digest, its subroot; the subroots' own tree ends in the
root.  The manifest keeps a record from each digest to its children.

A proof is read by going down from the root: the digits of a leaf's rank in base 16 choose a
child at each level, and the other children are what the proof needs.  Leaves under one node go
down together, so each record is read once, and no table holds more than a row for each node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.storage import stored

DIGIT_BITS = 4


def digest(*parts: Column) -> Column:
    """Lowercase hex sha256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: '-' for each null, else the value's UTF-8 byte count, ':' and the value as text."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """rows with `tree`, the rank of their group (null first), `place`, their rank within it, and `height`, its number of levels.

    Ranks start at 0.  Groups may hold most of the rows: rows are sorted in ranges, and only one
    count for each range and group is put in order.
    """
    keys = [F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    sorted_rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "ranges")
    within, ranges = Window.partitionBy(group), Window.partitionBy("part")
    counts = (sorted_rows.groupBy("part", group).agg(F.count("*").alias("n"), F.min("at").alias("first"))
              .withColumn("before", F.sum("n").over(within.orderBy("part")) - F.col("n")).withColumn("all", F.sum("n").over(within))
              .withColumn("new", F.when(F.col("before") == 0, 1).otherwise(0)))
    # Groups are numbered range by range: those that begin in earlier ranges come first.
    starts = counts.groupBy("part").agg(F.sum("new").alias("new")).select(
        F.col("part").alias("range"), (F.sum("new").over(Window.orderBy("part")) - F.col("new")).alias("earlier"))
    numbered = (counts.join(F.broadcast(starts), F.col("part") == F.col("range"))
                .withColumn("tree", F.col("earlier") + F.sum("new").over(ranges.orderBy("first")) - 1)
                .withColumn("tree", F.max("tree").over(within.orderBy("part"))))
    height = F.when(F.col("all") == 1, 0).otherwise(F.ceil(F.length(F.bin(F.col("all") - 1)) / DIGIT_BITS))
    offsets = numbered.select(F.col("part").alias("range"), F.col(group).alias("of"), "tree", (F.col("before") - F.col("first")).alias("offset"),
                              height.cast("int").alias("height"))
    return (sorted_rows.join(offsets, (F.col("part") == F.col("range")) & F.col(group).eqNullSafe(F.col("of")))
            .withColumn("place", F.col("at") + F.col("offset")).drop("part", "at", "range", "of", "offset"))


def _parents(nodes: DataFrame, *kept: str) -> DataFrame:
    """One node for each run of 16: its digest and its children, in order, each with the columns kept."""
    child = F.struct((F.col("place") % 16).cast("int").alias("digit"), "digest", *kept)
    return (nodes.groupBy("tree", F.shiftright("place", DIGIT_BITS).alias("place"), "height").agg(F.sort_array(F.collect_list(child)).alias("below"))
            .withColumn("digest", digest(F.array_join("below.digest", ""))))


def tree_levels(nodes: DataFrame, *kept: str) -> list[DataFrame]:
    """All levels above nodes(tree, place, height, digest), lowest first; a tree ends at its height."""
    tallest = nodes.agg(F.max("height")).first()[0] or 0
    levels = []
    for level in range(tallest):
        below = levels[-1].drop("below") if levels else nodes
        levels.append(stored(_parents(below.where(F.col("height") > level), *(() if levels else kept)), "level"))
    return levels


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path, lowest level first, lead to."""
    return F.aggregate(path, leaf, lambda below, level: digest(level["before"], below, level["after"]))


@dataclass
class Manifest:
    """Stored tables of a manifest: records(digest, children), the groups' subroots and the leaves in runs of 16."""

    root: str | None
    levels: int
    records: DataFrame | None
    subroots: DataFrame
    runs: DataFrame | None
    lone: DataFrame


def built(leaves: DataFrame) -> Manifest:
    """The manifest of leaves(source, key, digest, ...), ordered by key within each source.

    Null sources and keys come first, repeated keys are ordered by digest.  Any source may hold most of
    the leaves.  Without leaves the root is None.  The driver sees a few numbers and the root.
    """
    kept = [c for c in leaves.columns if c not in ("source", "digest")]
    placed = stored(ranked(stored(leaves, "digests"), "source", ["key", "digest"]).drop("source"), "leaves")
    lower = tree_levels(placed, *kept)
    tops = [level.where(F.col("height") == k) for k, level in enumerate([placed, *lower])]
    subroots = stored(reduce(DataFrame.union, [t.select("tree", "height", "digest") for t in tops]), "subroots")
    sources = subroots.count()
    levels = -(-max(sources - 1, 0).bit_length() // DIGIT_BITS)
    upper = tree_levels(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(levels).alias("height"), "digest"))
    top = (upper[-1] if upper else subroots).select("digest").first()
    records = [level.select("digest", F.col("below.digest").alias("children")) for level in [*lower, *upper]]
    return Manifest(top and top.digest, levels, stored(reduce(DataFrame.union, records).dropDuplicates(["digest"]), "records") if records else None,
                    subroots, lower[0] if lower else None, placed.where("height = 0"))


def _with_children(nodes: DataFrame, records: DataFrame) -> DataFrame:
    return nodes.join(records.withColumnRenamed("digest", "record"), F.col("digest") == F.col("record")).drop("record", "digest")


def _past(digit: Column) -> Column:
    """The path with one more level: the children before and after the chosen one."""
    return F.concat("path", F.array(F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                                             F.array_join(F.slice("children", digit + 2, F.lit(16)), "").alias("after"))))


def _down(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """All children of nodes(place, digest, path, ...), each with its own place and path."""
    chosen = _with_children(nodes, records).select("*", F.posexplode("children").alias("digit", "digest"))
    return (chosen.withColumn("path", _past(F.col("digit"))).withColumn("place", F.col("place") * 16 + F.col("digit")).drop("children", "digit"))


def proofs(manifest: Manifest) -> DataFrame:
    """Each leaf with its columns, subroot and path: the digests before and after its own at each level, from the leaf up."""
    lone = manifest.lone
    start = lone.sparkSession.createDataFrame([] if manifest.root is None else [(0, manifest.root, [])],
                                              "place bigint, digest string, path array<struct<before:string,after:string>>")
    for _ in range(manifest.levels):
        start = _down(start, manifest.records)
    tops = stored(start.select(F.col("place").alias("tree"), "digest", F.col("digest").alias("subroot"), "path")
                  .join(manifest.subroots.select("tree", "height"), "tree").withColumn("place", F.lit(0).cast("bigint")), "tops")
    kept = [c for c in lone.columns if c not in ("tree", "place", "height")]
    found = lone.join(tops.select("tree", "subroot", "path"), "tree").select(*kept, "subroot", F.reverse("path").alias("path"))
    if manifest.runs is None:
        return found
    nodes = None
    for level in range(tops.agg(F.max("height")).first()[0], 0, -1):
        entering = tops.where(F.col("height") == level).drop("height")
        nodes = entering if nodes is None else nodes.unionByName(entering)
        if level > 1:
            nodes = _down(nodes, manifest.records)
    runs = _with_children(nodes, manifest.records).join(manifest.runs.select("tree", "place", "below"), ["tree", "place"])
    leaves = runs.select("subroot", "path", "children", F.explode("below").alias("leaf"))
    return found.unionByName(leaves.select(*[f"leaf.{c}" for c in kept], "subroot", F.reverse(_past(F.col("leaf.digit"))).alias("path")))
