"""Token archives: documents as Huffman-coded token ids that blocks decode on their own.

An archive is a folder with two Parquet tables.  `code` lists the length of each
id's code word; lengths alone fix a canonical Huffman code.  `blocks` holds runs of
whole documents in ascending doc_id order: their ids as one bit string, with the bit
offset of every CHECKPOINT-th id, so that a block decodes all its stretches at once
by table lookup and needs no other block.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm.storage import stored
from ridegrid.llm.words import text_slices

CHECKPOINT = 128
BLOCK_IDS = 1 << 18
#: Bytes of text whose distinct chunks are encoded together, and how many words the tokenizer gets at once.
SLICE_BYTES = 1 << 24
RUN_WORDS = 1 << 14
#: Words remembered between calls; each takes about 40 bytes.
KNOWN_WORDS = 1 << 20
#: ASCII signs other than letters, digits and white space.
SIGNS = string.punctuation
#: Lower-case Latin letters that no normal form or case folding changes.
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c.islower())
BLOCK_SCHEMA = ("part int, first bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
                "checkpoints binary, payload binary")


def _taken(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ids one after another, and where each begins there (and the last one ends)."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)], ends


class ChunkEncoder:
    """Encodes texts through their white-space separated chunks, each distinct one of a call once.

    Only for byte-level tokenizers that drop white space and part letters from punctuation, so that
    words and the signs that close them encode alike anywhere, and that change plain lower-case
    letters in no way before their model sees them.  With lower_case, A-Z are folded first, which
    suits tokenizers that lower-case anyway and makes more chunks equal.  Between calls only plain
    words are remembered, in Arrow arrays and at most KNOWN_WORDS, or one call's if it has more.
    """

    def __init__(self, tokenizer_file: str, lower_case: bool):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.lower_case = Tokenizer.from_file(tokenizer_file), lower_case
        self.letters_only = Tokenizer(self.tokenizer.model)
        self.letters_only.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, self.suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if self.suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.large_string()), np.zeros(0, np.uint32)

    def _learn(self, words: pa.Array) -> None:
        """Encode the plain words not known yet; the tokenizer sees many as one text."""
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.known)))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
        ids = [self.ids]
        for at in range(0, len(new), RUN_WORDS):
            run = new.slice(at, RUN_WORDS)
            text = pc.binary_join(pa.ListArray.from_arrays([0, len(run)], run), pa.scalar(" ", run.type))[0].as_py()
            ids.append(np.array(self.letters_only.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32))
        self.known, self.ids = pa.concat_arrays([self.known, new]), np.concatenate(ids)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known ids, and where those of each plain word begin and how many there are."""
        self._learn(words)
        ends = np.flatnonzero(self.ends_word[self.ids]) + 1
        lengths = np.diff(ends, prepend=0)
        at = pc.index_in(words, value_set=self.known).to_numpy()
        return self.ids, (ends - lengths)[at], lengths[at]

    def _others(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for any chunks, by the tokenizer's own search for word bounds."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for at in range(0, len(chunks), RUN_WORDS):
            rows = [x.ids for x in self.tokenizer.encode_batch_fast(chunks.slice(at, RUN_WORDS).to_pylist(), add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(rows), np.uint32))
            lengths += map(len, rows)
        lengths = np.array(lengths, np.int64)
        return np.concatenate(ids), np.cumsum(lengths) - lengths, lengths

    def _distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct chunks in a row, and where each one's begin (and the last one's end)."""
        closed = pc.match_substring_regex(chunks, f"^[{LETTERS}]+[{re.escape(SIGNS)}]+$")
        words = pc.if_else(closed, pc.utf8_rtrim(chunks, SIGNS), chunks)
        signs = pc.if_else(closed, pc.utf8_ltrim(chunks, LETTERS), "")
        parts = pa.concat_arrays([words, signs]).dictionary_encode()
        names = parts.dictionary
        plain = pc.match_substring_regex(names, f"^[{LETTERS}]+$")
        if not self.suffix:  # Then ids don't show where a word ends.
            plain = pc.and_(plain, False)
        words, others = self._words(names.filter(plain)), self._others(names.filter(pc.invert(plain)))
        ids = np.concatenate([words[0], others[0]])
        plain = plain.to_numpy(zero_copy_only=False)
        begins, lengths = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
        begins[plain], lengths[plain] = words[1:]
        begins[~plain], lengths[~plain] = others[1] + len(words[0]), others[2]
        at = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, ends = _taken(ids, begins[at], lengths[at])
        return ids, ends[::2]

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        column = pa.array(texts, pa.large_string())
        if self.lower_case:
            # Control tokens such as <|x|> are matched before lower-casing.
            column = pc.if_else(pc.match_substring(column, "<|"), column, pc.ascii_lower(column))
        rows = pc.ascii_split_whitespace(column)
        chunks = rows.flatten().dictionary_encode()
        ids, begins = self._distinct(chunks.dictionary)
        at, lengths = chunks.indices.to_numpy(), np.diff(begins)
        bounds = rows.offsets.to_numpy()
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            own = at[begin:end]
            yield _taken(ids, begins[own], lengths[own])[0]


_ENCODERS: dict[tuple, ChunkEncoder] = {}


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, lower_case: bool = True, width: str = "<u4") -> DataFrame:
    """(doc_id, ids): the ids of each whole text and end_id, as integers of the NumPy type `width`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (tokenizer_file, lower_case)
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, ChunkEncoder(*key))
        end = np.array([end_id], width).tobytes()
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                data = data.tobytes()
                texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ids = [x.astype(width).tobytes() + end for x in encoder.encode(texts)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(ids)), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, "doc_id bigint, ids binary")


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """Lengths of an optimal prefix code with no word over limit bits (package-merge).

    Symbols that never occur get length 0.  The limit rises where it can't hold them all.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        weights = np.concatenate([leaves, packages])
        by = np.argsort(weights, kind="stable")
        levels.append(by < len(leaves))
        weights = weights[by]
        packages = weights[0:len(weights) // 2 * 2:2] + weights[1:len(weights) // 2 * 2:2]
    take = 2 * (len(leaves) - 1)
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """The canonical code: words ascend by length, then by symbol."""
    words = np.zeros(len(lengths), np.uint64)
    code = before = 0
    for length in range(1, int(lengths.max(initial=0)) + 1):
        code <<= length - before
        before = length
        of = np.flatnonzero(lengths == length)
        words[of] = code + np.arange(len(of), dtype=np.uint64)
        code += len(of)
    return words


def pack(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code words of ids as big-endian 64-bit words, and the bit offset of every CHECKPOINT-th id."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    cell, room = begins >> 6, 64 - (begins & 63) - size
    value = words[ids]
    head = np.where(room >= 0, value << np.maximum(room, 0).astype(np.uint64), value >> np.maximum(-room, 0).astype(np.uint64))
    out = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    out[cell[first]] = np.add.reduceat(head, first)
    over = np.flatnonzero(room < 0)
    out[cell[over] + 1] += value[over] << (64 + room[over]).astype(np.uint64)
    return out.astype(">u8"), begins[::CHECKPOINT]


def unpack(payload: bytes, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The n ids of a bit string; every stretch between checkpoints advances in step."""
    symbols, sizes, limit = table
    cells = np.frombuffer(payload, ">u8").astype(np.uint64)
    at = checkpoints.astype(np.int64)
    out = np.zeros((CHECKPOINT, len(at)), np.uint32)
    last = (len(cells) - 1) * 64 - 1
    for k in range(CHECKPOINT):
        cell, shift = at >> 6, (at & 63).astype(np.uint64)
        window = (cells[cell] << shift) | ((cells[cell + 1] >> np.uint64(1)) >> (np.uint64(63) - shift))
        key = window >> np.uint64(64 - limit)
        out[k] = symbols[key]
        at = np.minimum(at + sizes[key], last)
    return out.T.ravel()[:n]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbol and length for each window of as many bits as the longest word has."""
    limit = int(lengths.max(initial=1))
    order = np.lexsort([np.arange(len(lengths)), lengths])
    order = order[lengths[order] > 0]
    span = 1 << (limit - lengths[order].astype(np.int64))
    fill = (1 << limit) - span.sum()
    symbols = np.concatenate([np.repeat(order, span), np.zeros(fill, np.int64)]).astype(np.uint32)
    return symbols, np.concatenate([np.repeat(lengths[order], span), np.ones(fill, np.uint8)]).astype(np.int64), limit


def _narrowest(tokenizer_file: str, end_id: int) -> str:
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def _id_counts(tokens: DataFrame, width: str) -> np.ndarray:
    """How often each id occurs; one row an id reaches the driver, bounded by the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(np.frombuffer(ids.as_buffer(), width))
                if len(found) > len(total):
                    found[:len(total)] += total
                    total = found
                else:
                    total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((r[0] for r in rows), default=0) + 1, np.int64)
    for i, n in rows:
        counts[i] = n
    return counts


def write_archive(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, lower_case: bool = True) -> None:
    """Tokenize every document of docs(doc_id, text) and write the archive to a new folder.

    Null texts are empty: they keep their end_id.  Rows that repeat are written as
    often as they occur, null doc_ids come first, and an empty table gives an empty
    archive.  Other columns are ignored.  The tokens are stored once, so a lost
    executor costs no second tokenization.
    """
    spark = docs.sparkSession
    width = _narrowest(tokenizer_file, end_id)
    tokens = stored(tokenized(docs, tokenizer_file, end_id, lower_case, width), "tokens")
    lengths = code_lengths(_id_counts(tokens, width))
    words = code_words(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, first, names, held, n_held = TaskContext.get().partitionId(), 0, [], [], 0

        def flushed() -> pa.RecordBatch:
            bits, marks = pack(np.concatenate(held), lengths, words)
            return pa.RecordBatch.from_pylist([{
                "part": part, "first": first, "doc_ids": names, "n_tokens": [len(x) for x in held],
                "checkpoints": marks.astype("<u4").tobytes() if len(bits) < 1 << 26 else marks.astype("<u8").tobytes(),
                "payload": bits.tobytes()}], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("n_tokens", pa.list_(pa.int64())), ("checkpoints", pa.binary()), ("payload", pa.binary())])
        for batch in batches:
            for name, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                names.append(name)
                held.append(np.frombuffer(ids.as_buffer(), width))
                n_held += len(held[-1])
                if n_held >= BLOCK_IDS:
                    yield flushed()
                    first, names, held, n_held = first + n_held, [], [], 0
        if held:
            yield flushed()

    code = [(i, int(n)) for i, n in enumerate(lengths) if n]
    spark.createDataFrame(code, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")
    (tokens.withColumn("tie", F.xxhash64("ids")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): every document of an archive, ids as little-endian 32-bit integers.

    start counts the ids of all documents before it.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    code = spark.read.schema("id int, bits int").parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r[0] for r in code), default=0) + 1, np.uint8)
    for i, bits in code:
        lengths[i] = bits
    table = decoding_table(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                n = np.array(batch["n_tokens"][row].as_py())
                payload = batch["payload"][row].as_py()
                marks = np.frombuffer(batch["checkpoints"][row].as_buffer(), "<u4" if len(payload) < 1 << 29 else "<u8")
                ids = unpack(payload, marks, n.sum(), table)
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(batch["first"][row].as_py() + ends - n), pa.array(n),
                     pa.array([x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    size = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)
    # One small row for each task that wrote blocks.
    parts = blocks.select("part", size.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (blocks.join(F.broadcast(parts), "part").withColumn("first", F.col("first") + F.col("before"))
            .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def with_crc32(tokens: DataFrame) -> DataFrame:
    """ids replaced by ids_crc32, the unsigned CRC-32 of their bytes."""
    return tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
