"""Toxicity scores from logistic regression over hashed words, word pairs and skip-grams.

FTRL-proximal learns one weight for each hash cell, each at its own rate; its L1 term leaves
most at exactly 0, so that the model is a short list which every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.storage import stored
from ridegrid.llm.words import mix, text_slices, word_hashes

BITS = 20
_NEXT, _SKIP = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct cells) of each text's words, adjacent pairs and pairs with one word between."""
    cell = lambda x: (mix(x) >> np.uint64(64 - BITS)).astype(np.int64)
    for row, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        single, pair, skip = cell(words), cell(words[:-1] * _NEXT + words[1:]), cell(words[:-2] * _SKIP + words[2:])
        for k in range(len(first) - 1):
            a, b = first[k], first[k + 1]
            yield row + k, np.unique(np.concatenate([single[a:b], pair[a:max(a, b - 1)], skip[a:max(a, b - 2)]]))


@dataclass
class FtrlProximal:
    """Online logistic regression with per-coordinate rates, L1 and L2 terms; cell 2**BITS is the bias."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0

    def __post_init__(self):
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, cells: np.ndarray, label: int) -> None:
        at = np.append(cells, 1 << BITS)
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        more = np.sqrt(self.n[at] + slope * slope) - np.sqrt(self.n[at])
        self.z[at] += slope - more / self.alpha * w
        self.n[at] += slope * slope


def sample(docs: DataFrame, known: DataFrame, most_texts: int) -> DataFrame:
    """(text, toxic) of at most most_texts distinct texts of docs(doc_id, text) with a label in known(doc_id, toxic).

    The texts with the smallest hashes are taken, each once however often it is copied; it counts as toxic if one
    of its labels says so.  Hashes and labels alone are shuffled to choose them; then only the chosen texts move.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    labelled = stored(texts.select("doc_id", "hash").join(known.where("toxic IS NOT NULL"), "doc_id").groupBy("hash").agg(F.max("toxic").cast("int").alias("toxic")), "labelled")
    # Hashes are spread evenly, so this bound leaves little more than what is asked for.
    share = min(1.0, 1.2 * most_texts / max(labelled.count(), 1))
    near = labelled.where(F.col("hash") <= F.lit(min(int((share - 0.5) * 2 ** 64), 2 ** 63 - 1)))
    chosen = near.orderBy("hash").limit(most_texts)
    return texts.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.first("text").alias("text"), F.first("toxic").alias("toxic"))


def train(docs: DataFrame, known: DataFrame, most_texts: int = 20000, passes: int = 4, least_seen: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """(cells, weights) other than 0, learnt from the labelled texts of `sample`.

    They are learnt in one task: the bound keeps that task the same however large the corpus is.  Cells
    in fewer than least_seen of them are left out, as they would only name single texts.  Without any label
    the model is empty.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [(cells.astype(np.int32), batch["toxic"][row].as_py()) for batch in batches for row, cells in features(batch["text"])]
        rows_with = np.zeros(1 << BITS, np.int32)
        for cells, _ in seen:
            rows_with[cells] += 1
        seen = [(cells[rows_with[cells] >= least_seen], label) for cells, label in seen]
        model = FtrlProximal()
        for turn in range(passes):
            for k in np.random.Generator(np.random.PCG64(turn)).permutation(len(seen)):
                model.learn(*seen[k])
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["cell", "weight"])

    found = sample(docs, known, most_texts).select("text", "toxic").coalesce(1).sortWithinPartitions("text").mapInArrow(learn, "cell bigint, weight double").collect()
    return np.array([r[0] for r in found], np.int64), np.array([r[1] for r in found])


def scored(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, score) of every whole text of docs(doc_id, text); null texts score as empty ones."""
    table = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, values = table.value
        weights = np.zeros((1 << BITS) + 1)
        weights[cells] = values
        for batch in batches:
            sums = np.full(len(batch), weights[-1])
            for row, own in features(batch["text"]):
                sums[row] += weights[own].sum()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(score, "doc_id bigint, score double")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents of one fold, which training never sees; also where doc_id is null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of docs(doc_id, text).

    Learns from the rows of labels(doc_id, toxic) outside the held-out fold; a document
    with several labels counts as toxic if one says so.  Without labels all score 0.5.  Whole texts
    are scored, however long, repeated rows each; other columns are ignored.
    """
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train(docs.select("doc_id", F.col("text").cast("string")), known, **options)
    return scored(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
