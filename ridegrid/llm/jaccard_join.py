"""Joins documents whose word n-gram sets are alike, by adaptive multi-match prefixes.

All shingles have one global order, rare ones first.  Two sets that are alike
enough share at least m shingles among the first |set| - ceil(t |set|) + m of each.
Documents whose prefixes hold frequent shingles would meet many others, so they take
a longer prefix and must then share correspondingly more of it before their whole
sets are compared.

Groups of copies stay linear: equal sets are one node, each prefix shingle first
proposes only its most typical node as partner, and what that links is one
component.  Later only pairs across components are proposed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.components import connected_components
from ridegrid.llm.hashed_counts import hashed_counts
from ridegrid.llm.storage import stored
from ridegrid.llm.words import mix, shingle_hashes, text_slices, word_hashes

SKETCH_BITS = 22
FILTER_BITS = 24
#: Estimated partners for which a prefix asks for one more shared shingle, then again at each doubling.
PARTNERS = 32
MOST_SHARED = 12
#: 64-bit words that mark which shingles a prefix holds.
MARKS = 8


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text."""
    for row, data, offsets in text_slices(texts):
        hashes, begins = shingle_hashes(*word_hashes(data, offsets), width)
        for k in range(len(begins) - 1):
            found = np.sort(hashes[begins[k]:begins[k + 1]])
            yield row + k, found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def _set_id(found: np.ndarray) -> int:
    """A 64-bit digest of a set: equal sets have equal ones."""
    return int((mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)).astype(np.int64))


def _profile(found: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each of n / 4 to n / 2 equal ranges of hashes.

    Hashes are evenly spread, so a range holds a few and one byte a count is enough.
    """
    bits = max(1, len(found).bit_length() - 2)
    return np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8)


def _may_be_alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """False only where the profiles of two sets rule out that similarity.

    Two sets share no more of a range than the smaller of their counts.
    """
    size = min(len(x), len(y))
    x, y = (profile.reshape(size, -1).sum(axis=1, dtype=np.int64) for profile in (x, y))
    shared = int(np.minimum(x, y).sum())
    return 100 * shared >= percent * (int(x.sum() + y.sum()) - shared)


def _least_overlap(n: int, percent: int) -> int:
    return -(-percent * n // 100)


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, set_id, n, need, typical, end, profile, tokens) of each document.

    tokens is its prefix, end the place of its last one in the order of all shingles, need how many
    a partner must share, n the size of its set and typical how common its shingles are on average.  Of equal sets in one task only
    the first brings its profile and tokens.
    """
    def every(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(batch["text"]):
            yield shingle_hashes(*word_hashes(data, offsets), width)[0]

    counts = hashed_counts(docs.select("text"), every, SKETCH_BITS)
    usual = counts.mean()
    # Quarter octaves keep the table small and the order of nearly equal counts random.
    level = np.round(4 * np.log2(1 + counts)).astype(np.uint8)
    table = docs.sparkSession.sparkContext.broadcast(level)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, seen = table.value, set()
        for batch in batches:
            rows: dict[str, list] = {k: [] for k in schema.names}
            names = batch["doc_id"]
            for row, found in _sets(batch["text"], width):
                n, need, typical, end, profile, tokens = len(found), 0, 0.0, 0, None, None
                own = _set_id(found) if n else None
                if n and own not in seen:
                    seen.add(own)
                    common = level[found & np.uint64(len(level) - 1)]
                    typical = float(common.mean())
                    by = np.argsort(common, kind="stable")
                    free = n - _least_overlap(n, percent)
                    partners = np.maximum(2.0 ** (common[by[:free + 1]] / 4) - 1 - 4 * usual, 0).sum()
                    need = 1 + min(int(np.log2(1 + partners / PARTNERS)), MOST_SHARED - 1, n - free - 1)
                    last = by[free + need - 1]
                    end = (int(common[last]) << 55) | (int(found[last]) >> 9)
                    tokens = found[by[:free + need]].astype(np.int64)
                    profile = _profile(found).tobytes()
                for key, value in zip(rows, (names[row], own, n, need, typical, end, profile, tokens), strict=True):
                    rows[key].append(value.as_py() if key == "doc_id" else value)
            yield pa.RecordBatch.from_pydict(rows, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("set_id", pa.int64()), ("n", pa.int32()), ("need", pa.int32()),
                        ("typical", pa.float32()), ("end", pa.int64()), ("profile", pa.binary()), ("tokens", pa.list_(pa.int64()))])
    return docs.mapInArrow(build, "doc_id bigint, set_id bigint, n int, need int, typical float, end bigint, profile binary, tokens array<bigint>")


def _alike(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of pairs(a, b) whose whole sets reach the threshold.

    Small profiles(set_id, profile) rule most other pairs out first.  Then only texts that
    a table of fixed size says may be in a pair leave their task.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_may_be_alike(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8), percent)
                    for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs.join(profiles.select(F.col("set_id").alias("a"), F.col("profile").alias("x")), "a")
                   .join(profiles.select(F.col("set_id").alias("b"), F.col("profile").alias("y")), "b")
                   .select("a", "b", "x", "y").mapInArrow(possible, "a bigint, b bigint"), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    asked = hashed_counts(ends, lambda batch: iter([np.asarray(batch["set_id"]).view(np.uint64)]), FILTER_BITS, present=True)
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(asked))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(table.value)
        sent: set[int] = set()
        for batch in batches:
            ids, sets = [], []
            for _, found in _sets(batch["text"], width):
                if len(found) and asked[(i := _set_id(found)) & (len(asked) - 1)] and i not in sent:
                    sent.add(i)
                    ids.append(i)
                    sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], names=["id", "hashes"])

    sets = stored(docs.select("text").mapInArrow(chosen, "id bigint, hashes binary").dropDuplicates(["id"]), "sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint"))


def _across(tokens: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that may reach the threshold.

    Prefixes follow one global order, so what precedes a shared shingle in one set and occurs in no
    other component is missing from the other set; where a prefix ends first, all of it is so.  A set of a family whose own shingles alone put
    it below the threshold therefore meets none of the family, however large that is.
    """
    token, own = Window.partitionBy("token"), Window.partitionBy("set_id")
    enough = f"{100 + percent} * {{}} >= {percent} * ({{}})"
    grouped = (tokens.join(known.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    mixed = (grouped.withColumn("low", F.min("component").over(token)).withColumn("high", F.max("component").over(token))
             .where("low <> high")
             .withColumn("rank", F.row_number().over(own.orderBy("place")))
             .withColumn("rest", F.col("n") - F.col("place") - 1)
             .withColumn("usable", F.count("*").over(own) + F.col("beyond"))
             .select("token", "set_id", "component", "n", "need", "rank", "rest", "end", "usable",
                     *[F.expr(f"bit_or(if(token & {MARKS - 1} = {k}, shiftleft(1L, int(token >> 8 & 63)), 0L))").over(own).alias(f"marks{k}")
                       for k in range(MARKS)]))
    # The smallest partner that size allows is the easiest to reach.
    able = (mixed.withColumn("least", F.greatest(F.min("n").over(token), F.ceil(F.col("n") * percent / 100)))
            .where(enough.format("(rank + rest)", "n + least"))
            .withColumn("low", F.min("component").over(token)).withColumn("high", F.max("component").over(token))
            .where("low <> high").drop("least", "low", "high"))
    other = able.select("token", *[F.col(c).alias(f"{c}_b") for c in able.columns if c != "token"])
    # A mark that the other set lacks stands for at least one shingle that it lacks.
    lacking = lambda a, b: " - ".join(["", *[f"bit_count(marks{k}{a} & ~marks{k}{b})" for k in range(MARKS)]])
    return (able.join(other, "token").where("set_id < set_id_b AND component <> component_b")
            .where(f"100 * least(n, n_b) >= {percent} * greatest(n, n_b)")
            .where(enough.format("(least(rank, rank_b) + least(rest, rest_b))", "n + n_b"))
            .where(enough.format(f"if(`end` <= end_b, usable{lacking('', '_b')}, usable_b{lacking('_b', '')})", "n + n_b"))
            .groupBy(F.col("set_id").alias("a"), F.col("set_id_b").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("need", "need_b")).alias("need"),
                 F.min(F.least("rest", "rest_b")).alias("rest"), F.first(F.col("n") + F.col("n_b")).alias("sizes"))
            .where("shared >= need").where(enough.format("(shared + rest)", "sizes")).select("a", "b"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs(doc_id, text).

    Two documents link when their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100; component_id is the smallest doc_id that
    links reach.  A text with fewer words is one shingle.  A null or wordless text has
    none and links with nothing.  Rows that repeat each get their row; null doc_ids
    never name a component unless all of its rows lack one.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = stored(prefixes(docs, width, percent), "prefixes")
    nodes = found.where("tokens IS NOT NULL").select("set_id", "n", "need", "typical", "end", (F.col("n") - F.size("tokens")).alias("beyond")).dropDuplicates(["set_id"])
    profiles = found.where("tokens IS NOT NULL").select("set_id", "profile").dropDuplicates(["set_id"])
    token = Window.partitionBy("token")
    # Most shingles of a prefix occur in one set only and end here.
    tokens = stored(found.select("set_id", F.posexplode("tokens").alias("place", "token"))
                    .withColumn("low", F.min("set_id").over(token)).withColumn("high", F.max("set_id").over(token))
                    .where("low <> high").select("token", "place", "set_id").distinct().join(nodes, "set_id"), "tokens")

    near = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    centred = (tokens.withColumn("top", F.max(F.struct("typical", "set_id", "n", "need")).over(token))
               .where("set_id <> top.set_id")
               .select(F.col("set_id").alias("a"), F.col("top.set_id").alias("b"), "n", F.col("top.n").alias("m"),
                       F.least("need", "top.need").alias("need")).where(near))
    proposed = centred.groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("need").alias("need")).where("shared >= need").select("a", "b")
    first = stored(_alike(proposed, profiles, docs, width, percent), "alike")
    second = _alike(_across(tokens, connected_components(first), percent), profiles, docs, width, percent)

    reached = connected_components(first.unionByName(second)).withColumnRenamed("node", "set_id")
    classes = (found.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
               .join(reached, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    named = classes.select("set_id", F.min("least").over(Window.partitionBy("component")).alias("component_id"))
    return (found.select("doc_id", "set_id", "n").join(named, "set_id", "left")
            .select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
