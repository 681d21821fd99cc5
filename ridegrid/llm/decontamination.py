"""Finds benchmark items inside documents, whole or slightly changed.

A document is read in windows as long as each item.  SimHash fingerprints of windows
and items meet in a multi-index: 64 bits fall into eight blocks, and two fingerprints
within RADIUS bits agree in one block up to RADIUS // 8 bits, so looking up each block
with that tolerance misses none.  A weighted Jaccard similarity of the shingles, in
which a shingle weighs as often as it occurs, then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.words import shingle_hashes, text_slices, word_hashes

RADIUS = 23
BLOCKS = 8
#: Items that are broadcast together; a larger benchmark takes more passes.
ITEMS_A_PASS = 1 << 14
TABLE_BITS = 22

_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1)


def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash, as 8 bytes, of the runs of `size` shingles that begin at starts."""
    low = int(starts.min())
    part = shingles[low:int(starts.max()) + size]
    votes = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes, axis=0)])
    at = starts - low
    return np.packbits(sums[np.minimum(at + size, len(part))] - sums[at] > 0, axis=1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles."""
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(part, minlength=len(values)) for part in (where[:len(a)], where[len(a):]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """The shingles and fingerprints of benchmark items, by their length."""

    def __init__(self, ids: list, texts: list, width: int, similarity: float):
        self.width, self.similarity = width, similarity
        self.by_size: dict[int, dict] = {}
        for row, data, offsets in text_slices(pa.array(texts, pa.string())):
            hashes, begins = shingle_hashes(*word_hashes(data, offsets), width)
            for k in range(len(begins) - 1):
                own = hashes[begins[k]:begins[k + 1]]
                if len(own):
                    group = self.by_size.setdefault(len(own), {"ids": [], "shingles": []})
                    group["ids"].append(ids[row + k])
                    group["shingles"].append(own)
        every = [x for g in self.by_size.values() for x in g["shingles"]]
        self.known = np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint64)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.known & np.uint64(len(self.table) - 1)] = True
        value = np.arange(256)
        for size, group in self.by_size.items():
            group["prints"] = np.concatenate([fingerprints(x, np.zeros(1, np.int64), size) for x in group["shingles"]])
            near = _ONES[value[None, :, None] ^ group["prints"].T[:, None, :]] <= RADIUS // BLOCKS
            group["near"] = np.packbits(near, axis=2)

    def _in_items(self, shingles: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(self.table[shingles & np.uint64(len(self.table) - 1)])
        at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
        return maybe[self.known[at] == shingles[maybe]] if len(maybe) else maybe

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, object, int, int, float]]:
        """(row, item id, first word, words, similarity) of the best window for each item in each text."""
        if not len(self.known):
            return
        for row, data, offsets in text_slices(texts):
            shingles, begins = shingle_hashes(*word_hashes(data, offsets), self.width)
            hits = self._in_items(shingles)
            for k in np.unique(np.searchsorted(begins, hits, "right") - 1):
                own = shingles[begins[k]:begins[k + 1]]
                seen = np.zeros(len(own) + 1, np.int64)
                seen[hits[(hits >= begins[k]) & (hits < begins[k + 1])] - begins[k] + 1] = 1
                for found in self._in_document(own, np.cumsum(seen)):
                    yield (row + int(k), *found)

    def _in_document(self, own: np.ndarray, seen: np.ndarray) -> Iterator[tuple[object, int, int, float]]:
        for size, group in self.by_size.items():
            starts = np.arange(max(1, len(own) - size + 1))
            # A window that is alike enough shares this many shingles with its item.
            shared = seen[np.minimum(starts + size, len(own))] - seen[starts]
            starts = starts[shared >= self.similarity * size]
            if not len(starts):
                continue
            prints = fingerprints(own, starts, size)
            near = np.bitwise_or.reduce(group["near"][np.arange(BLOCKS)[None, :], prints], axis=1)
            window, item = np.nonzero(np.unpackbits(near, axis=1, count=len(group["ids"])))
            close = _ONES[prints[window] ^ group["prints"][item]].sum(1) <= RADIUS
            best: dict[int, tuple[float, int]] = {}
            for w, i in zip(window[close], item[close], strict=True):
                alike = weighted_similarity(own[starts[w]:starts[w] + size], group["shingles"][i])
                if alike >= self.similarity and alike > best.get(i, (0,))[0]:
                    best[i] = (alike, int(starts[w]))
            for i, (alike, start) in best.items():
                yield group["ids"][i], start, min(size, len(own)) + self.width - 1, alike


def _indexes(items: DataFrame, width: int, similarity: float) -> Iterator[ItemIndex]:
    held: list = []
    for item in items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).toLocalIterator():
        held.append(item)
        if len(held) == ITEMS_A_PASS:
            yield ItemIndex(*map(list, zip(*held, strict=True)), width, similarity)
            held = []
    if held:
        yield ItemIndex(*map(list, zip(*held, strict=True)), width, similarity)


def benchmark_matches(docs: DataFrame, items: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): the best window of each item in each document.

    docs has doc_id and text, items item_id and text.  An item of fewer than `width`
    words only matches a document that is that text as a whole.  Null and empty texts match nothing;
    rows that repeat on either side give repeated matches; an empty benchmark gives no rows.
    """
    schema = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items, width, similarity):
        table = docs.sparkSession.sparkContext.broadcast(index)

        def match(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(table.value.matches(batch["text"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([r[0] for r in rows], pa.int64()))]
                    + [pa.array([r[k] for r in rows], kind) for k, kind in ((1, pa.int64()), (2, pa.int64()), (3, pa.int64()), (4, pa.float64()))],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        found = found.unionByName(docs.mapInArrow(match, schema))
    return found


def decontaminated(docs: DataFrame, items: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of docs, with all their columns, in which benchmark_matches finds nothing."""
    for index in _indexes(items, width, similarity):
        table = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[r[0] for r in table.value.matches(batch["text"])]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
