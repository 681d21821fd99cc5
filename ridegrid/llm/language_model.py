"""Keeps documents that read like trusted text, by an n-gram language model of each language.

The model is an interpolated modified Kneser-Ney model of six bytes.  The n-grams of all trusted
text are counted in a table that is dealt out by language and context, so it may grow with the
corpus.  Documents are packed in blocks.  Each block asks the table once for every n-gram that it
holds, and the answers are joined to the block.  Every piece of the table goes to as many tasks as
the number of blocks calls for, so no task answers for the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ridegrid.llm.hashed_counts import hashed_counts
from ridegrid.llm.storage import stored
from ridegrid.llm.words import mix, text_slices

ORDER = 6
#: The lowest order; its contexts decide in which piece of the table all longer n-grams are.
LEAST_ORDER = 3
PIECES = 64
#: Bytes of text in a block; each row counts as a few more.
BLOCK_BYTES = 16 << 20
ROW_BYTES = 64
#: Partitions of documents whose questions about a piece of the table may meet in one task.
PARTITIONS_A_SHARE = 32
FILTER_BITS = 24
#: Lengths are told apart by powers of two, up to the longest string.
BANDS = 32
#: Held-out documents from which on a band's own limit stands alone.
ENOUGH = 100

_REORDERED = "The documents came in another order when they were read again; store them first."


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ORDER bytes that end at each byte, as a number; zeros stand before the beginning of a text."""
    gram = data.astype(np.int64)
    into = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for k in range(1, ORDER):
        gram[k:] |= np.where(into[k:] >= k, data[:-k].astype(np.int64) << (8 * k), 0)
    return gram


def _piece(grams: np.ndarray) -> np.ndarray:
    """Where in the table n-grams are, by the context of the lowest order."""
    context = (grams >> 8) & ((1 << 8 * (LEAST_ORDER - 1)) - 1)
    return (mix(context.astype(np.uint64)) % np.uint64(PIECES)).astype(np.int64)


def _by_language(rows: pa.StructArray) -> Iterator[tuple[str | None, np.ndarray, pa.Array]]:
    """(language, places, texts) for each language of rows(lang, text)."""
    langs = rows.field("lang").dictionary_encode()
    code = langs.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    for k in np.unique(code):
        at = np.flatnonzero(code == k)
        yield None if k < 0 else langs.dictionary[int(k)].as_py(), at, rows.field("text").take(pa.array(at))


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of texts in order, and how often each occurs."""
    found = [np.unique(_grams(data, offsets), return_counts=True) for _, data, offsets in text_slices(texts)]
    grams, at = np.unique(np.concatenate([np.zeros(0, np.int64), *(x[0] for x in found)]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([np.zeros(0), *(x[1] for x in found)]), len(grams)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Sorted numbers as compressed steps, equal places of all steps side by side."""
    return pa.compress(np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(packed, n * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view("<i8").ravel().cumsum()


def _find(values: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each asked number in sorted values, and whether it is there."""
    at = np.minimum(np.searchsorted(values, asked), max(len(values) - 1, 0))
    return at, values[at] == asked if len(values) else np.zeros(len(asked), bool)


def kneser_ney(grams: np.ndarray, counts: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Natural logarithms of the probability of the last byte of each asked n-gram after the others.

    grams are sorted and hold all that share a context of the lowest order.  Lower orders count in how many
    contexts an n-gram occurs; each order has discounts for counts of one, two and more.  Below the lowest, all bytes are equally likely.
    """
    orders = [(grams, counts)]
    for order in range(ORDER - 1, LEAST_ORDER - 1, -1):
        orders.append(np.unique(orders[-1][0] & ((1 << 8 * order) - 1), return_counts=True))
    chance = np.full(len(asked), 1 / 256)
    for order, (known, c) in zip(range(LEAST_ORDER, ORDER + 1), reversed(orders), strict=True):
        n = [max(int((c == k).sum()), 1) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        off = np.array([0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) for k in (1, 2, 3))])[np.minimum(c, 3)]
        contexts, of = np.unique(known >> 8, return_inverse=True)
        total, spared = np.bincount(of, c, len(contexts)), np.bincount(of, off, len(contexts))
        own = asked & ((1 << 8 * order) - 1)
        at, seen = _find(known, own)
        context, met = _find(contexts, own >> 8)
        if len(known):
            new = (np.where(seen, (c - off)[at], 0) + spared[context] * chance) / total[context]
            chance = np.where(met, new, chance)
    return np.log(chance)


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.StructArray]:
    """The `row` column in runs of about `size` bytes of text; a longer text makes a run of its own.

    Only the texts decide where runs end, not how Spark batches the rows or what other columns come along.
    """
    held, free = [], size
    for batch in batches:
        rows = batch["row"]
        ends = np.cumsum(pc.binary_length(rows.field("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_BYTES)
        begin = 0
        while begin < len(rows):
            before = ends[begin - 1] if begin else 0
            end = max(int(np.searchsorted(ends, before + free, "right")), begin if held else begin + 1)
            if end > begin:
                held.append(rows.slice(begin, end - begin))
                free -= int(ends[end - 1] - before)
                begin = end
            if begin < len(rows):
                yield pa.concat_arrays(held)
                held, free = [], size
    if held:
        yield pa.concat_arrays(held)


def train(trusted: DataFrame) -> DataFrame:
    """(lang, piece, size, grams, counts): how often each n-gram occurs in trusted(row), a struct with lang and text.

    grams are packed in order, counts as their running sum.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for lang, _, texts in _by_language(block):
                grams, n = _distinct(texts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(_piece(grams), pa.int32()), pa.array(grams), pa.array(n)],
                                                 names=["lang", "piece", "gram", "n"])

    def pack(piece: pa.Table) -> pa.Table:
        order = np.argsort(piece["gram"].to_numpy())
        grams, counts = piece["gram"].to_numpy()[order], piece["n"].to_numpy()[order]
        return pa.table({"lang": piece["lang"][:1], "piece": piece["piece"][:1], "size": pa.array([len(grams)], pa.int64()),
                         "grams": [_pack(grams)], "counts": [_pack(np.cumsum(counts))]})

    # Dealt out by piece at once, so that counting and packing need no shuffle of their own.
    return stored(trusted.mapInArrow(count, "lang string, piece int, gram bigint, n bigint").repartition("lang", "piece")
                  .groupBy("lang", "piece", "gram").agg(F.sum("n").alias("n"))
                  .groupBy("lang", "piece").applyInArrow(pack, "lang string, piece int, size bigint, grams binary, counts binary"), "grams")


def with_perplexity(docs: DataFrame, model: DataFrame) -> DataFrame:
    """docs(row), a struct with lang and text, with how surprising each whole text is to its language's model, per byte.

    perplexity is null for null and empty texts.  In a language without trusted text all bytes are equally likely.
    docs are read twice and must come in the same order each time, as stored tables do; otherwise an error is raised.
    """
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.StructArray]]:
        return ((TaskContext.get().partitionId(), k, block) for k, block in enumerate(blocks(batches)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, k, block in named(batches):
            for lang, _, texts in _by_language(block):
                grams, _ = _distinct(texts)
                piece = _piece(grams)
                own = [(p, grams[piece == p]) for p in np.unique(piece)]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(own), pa.string()), "piece": pa.array([p for p, _ in own], pa.int32()),
                    "share": pa.array([part // PARTITIONS_A_SHARE] * len(own), pa.int32()), "block": [f"{part}-{k}"] * len(own),
                    "size": pa.array([len(x) for _, x in own], pa.int64()), "asked": pa.array([_pack(x) for _, x in own], pa.binary())})

    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        empty = np.zeros(0, np.int64)
        grams = _unpack(known["grams"][0].as_py(), known["size"][0].as_py()) if len(known) else empty
        counts = np.diff(_unpack(known["counts"][0].as_py(), len(grams)), prepend=0) if len(known) else empty
        sizes = asked["size"].to_pylist()
        parts = [_unpack(x.as_py(), n) for x, n in zip(asked["asked"], sizes, strict=True)]
        every, at = np.unique(np.concatenate([empty, *parts]), return_inverse=True)
        # Three digits of each logarithm are plenty for a mean over a whole text.
        logs = np.split(kneser_ney(grams, counts, every).astype("<f2")[at], np.cumsum(sizes)[:-1]) if parts else []
        return asked.append_column("logs", pa.array([x.tobytes() for x in logs], pa.binary())).select(["block", "lang", "piece", "logs"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, k, block in named(batches):
            sink = pa.BufferOutputStream()
            batch = pa.RecordBatch.from_arrays([block], ["row"])
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"block": [f"{part}-{k}"], "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def score(packed: pa.Table, answers: pa.Table) -> pa.Table:
        if len(packed) != 1:
            raise ValueError(_REORDERED)
        rows = pa.ipc.open_stream(packed["rows"][0].as_buffer()).read_all().combine_chunks()
        block = rows["row"].combine_chunks() if isinstance(rows["row"], pa.ChunkedArray) else rows["row"]
        found: dict[str | None, list[tuple[int, bytes]]] = {}
        for lang, piece, logs in zip(answers["lang"].to_pylist(), answers["piece"].to_pylist(), answers["logs"], strict=True):
            found.setdefault(lang, []).append((piece, np.frombuffer(logs.as_py(), "<f2")))
        result = np.full(len(rows), np.nan)
        for lang, own, texts in _by_language(block):
            slices = [(row, offsets, *np.unique(_grams(data, offsets), return_inverse=True)) for row, data, offsets in text_slices(texts)]
            grams = np.unique(np.concatenate([np.zeros(0, np.int64), *(distinct for _, _, distinct, _ in slices)]))
            given = np.concatenate([np.zeros(0, "<f2"), *(logs for _, logs in sorted(found.get(lang, []), key=lambda x: x[0]))])
            if len(given) != len(grams):
                raise ValueError(_REORDERED)
            logs = np.empty(len(grams))
            logs[np.argsort(_piece(grams), kind="stable")] = given
            for row, offsets, distinct, of in slices:
                sums = np.concatenate([[0], np.cumsum(logs[np.searchsorted(grams, distinct)][of])])
                n = np.diff(offsets)
                result[own[row:row + len(n)]] = np.where(n > 0, np.exp(-np.diff(sums[offsets]) / np.maximum(n, 1)), np.nan)
        return rows.append_column("perplexity", pa.array(result, from_pandas=True))

    texts = docs.select(F.struct("row.lang", "row.text").alias("row"))
    shares = -(-texts.rdd.getNumPartitions() // PARTITIONS_A_SHARE)
    asked = texts.mapInArrow(ask, "lang string, piece int, share int, block string, size bigint, asked binary")
    # Null languages are equal here, which cogrouping by key respects.
    key = ["lang", "piece", "share"]
    answers = (model.withColumn("share", F.explode(F.array(*[F.lit(k) for k in range(max(shares, 1))]))).groupBy(*key).cogroup(asked.groupBy(*key))
               .applyInArrow(answer, "block string, lang string, piece int, logs binary"))
    return (docs.mapInArrow(pack, "block string, rows binary").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(score, StructType([*docs.schema.fields]).add("perplexity", DoubleType())))


def _trusted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, lang, text) of the documents in ids; a table of fixed size keeps most other texts out of the shuffle."""
    asked = hashed_counts(ids, lambda batch: iter([batch["doc_id"].to_numpy().view(np.uint64)]), FILTER_BITS, present=True)
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(asked))

    def maybe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(table.value).astype(bool)
        for batch in batches:
            ids = batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(asked[ids & (len(asked) - 1)]))

    return docs.mapInArrow(maybe, docs.schema).join(ids, "doc_id")


def limits_by_length(found: dict[int | None, tuple[int, float]]) -> list[float]:
    """A limit for each band of lengths from (documents, quantile) of those seen; None has that of all lengths.

    A band with too few documents takes the next shorter one's limit if that is larger, the first that of all lengths.
    """
    limits, last = [], found[None][1]
    for band in range(BANDS):
        n, own = found.get(band, (0, 0.0))
        last = own if n >= ENOUGH else max(own, last)
        limits.append(last)
    return limits


def judgements(docs: DataFrame, labels: DataFrame, quantile: float = 0.999) -> DataFrame:
    """(row, perplexity, limit, accepted) for every row of docs(doc_id, text, lang, ...), a struct of all its columns.

    Text is trusted where labels(doc_id, quality) has quality 1.  Four fifths of it train the model.  The
    limit is that quantile of the perplexities of the other trusted documents of the same language and about the same
    length, as short clean texts vary far more than long ones.  A language without trusted text to
    compare with cannot be judged: its limit is infinite and its texts are accepted.  Null and empty texts are not accepted.
    """
    ids = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint")).distinct()
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("text").cast("string"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    trusted = stored(_trusted(texts, ids).select(F.struct("lang", "text").alias("row"), held_out.alias("held_out")), "trusted")
    model = train(trusted.where("NOT held_out").select("row"))
    band = F.least(F.floor(F.log2(F.greatest(F.octet_length(F.col("row.text").cast("string")), F.lit(1)))), F.lit(BANDS - 1)).cast("int")
    found: dict[str | None, dict] = {}
    for lang, every, length, n, limit in (
            with_perplexity(trusted.where("held_out").select("row"), model).select("row.lang", band.alias("band"), "perplexity").where("perplexity IS NOT NULL")
            .rollup(F.struct("lang").alias("of"), "band")
            .agg(F.grouping("band").alias("every"), F.count("*").alias("n"), F.percentile_approx("perplexity", quantile, 10000).alias("limit"))
            .where("of IS NOT NULL").select("of.lang", "every", "band", "n", "limit").collect()):
        found.setdefault(lang, {})[None if every else length] = n, limit
    limits = {lang: limits_by_length(own) for lang, own in found.items()}
    table = docs.sparkSession.createDataFrame([*limits.items()], "of string, limits array<double>")
    rows = with_perplexity(docs.select(F.struct("*").alias("row")), model)
    return (rows.join(F.broadcast(table), F.col("row.lang").eqNullSafe(F.col("of")), "left")
            .select("row", "perplexity", F.coalesce(F.get("limits", F.coalesce(band, F.lit(0))), F.lit(float("inf"))).alias("limit"))
            .withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False))))


def judged(docs: DataFrame, labels: DataFrame, quantile: float = 0.999) -> DataFrame:
    """docs with perplexity, limit and accepted of `judgements`, which replace columns of these names."""
    new = ["perplexity", "limit", "accepted"]
    return judgements(docs, labels, quantile).select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in new], *new)
