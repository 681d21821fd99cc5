"""Working names as columns of the input, unusual sizes, and models against plain versions."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridegrid.llm import language_model, mixing, personal_data, sharding, toxicity
from ridegrid.session import ship_package

WORKING_NAMES = ["accepted", "at", "band", "block", "cell", "chance", "component", "copies", "count", "digest", "due", "grams", "kept", "limit", "limits",
                 "luck", "of", "own", "part", "perplexity", "place", "rate", "row", "share", "size", "taken", "times", "total", "turn", "unit", "whole"]


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def words(n, seed):
    drawn = random.Random(seed)
    return " ".join("".join(drawn.choices("abcdefgh", k=drawn.randint(2, 7))) for _ in range(n))


def test_stages_return_all_columns_unchanged(spark, tmp):
    import corpus_pipeline

    docs = spark.createDataFrame([(k, words(40, k), "en", f"s{k % 2}") for k in range(60)], "doc_id bigint, text string, lang string, source string")
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in WORKING_NAMES])
    docs.write.parquet(f"{tmp}/wide.parquet")
    docs = spark.read.parquet(f"{tmp}/wide.parquet")
    spark.createDataFrame([(k, 1) for k in range(60)], "doc_id bigint, quality int").write.parquet(f"{tmp}/labels.parquet")
    spark.createDataFrame([(1, words(40, 999))], "item_id bigint, text string").write.parquet(f"{tmp}/benchmark.parquet")
    given = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tmp)
        found = result.select(*docs.columns).collect()
        assert found and {tuple(r) for r in found} <= given, name
        assert [c for c in result.columns if c not in ("shard", "slot")] == docs.columns, name


def test_blocks_do_not_depend_on_batches():
    drawn = random.Random(4)
    texts = [None if k % 17 == 0 else "x" * drawn.choice([0, 5, 300, 2500]) for k in range(400)]
    rows = pa.array([{"text": t, "lang": "en"} for t in texts], pa.struct([("text", pa.string()), ("lang", pa.string())]))
    found = []
    for most in (1, 7, 100, 400):
        batches = [pa.RecordBatch.from_arrays([rows.slice(k, most)], ["row"]) for k in range(0, 400, most)]
        found.append([block.to_pylist() for block in language_model.blocks(iter(batches), size=2000)])
    assert all(f == found[0] for f in found) and sum(found[0], []) == rows.to_pylist()
    assert all(len(b) == 1 or sum(len(r["text"] or "") + 64 for r in b) <= 2000 for b in found[0])


def plain_kneser_ney(counts, gram):
    """Chance of the last byte of a gram, written out for one gram at a time."""
    tables = [counts]
    while len(next(iter(tables[-1]))) > language_model.LEAST_ORDER:
        tables.append(Counter(g[1:] for g in tables[-1]))
    chance = 1 / 256
    for table in reversed(tables):
        order = len(next(iter(table)))
        n = [max(sum(c == k for c in table.values()), 1) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        off = [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) for k in (1, 2, 3)]
        own, context = gram[-order:], gram[-order:-1]
        near = {g: c for g, c in table.items() if g[:-1] == context}
        if near:
            spared = sum(off[min(c, 3)] for c in near.values())
            c = near.get(own, 0)
            chance = (c - off[min(c, 3)] + spared * chance) / sum(near.values())
    return math.log(chance)


def test_model_equals_plain_kneser_ney():
    text = (words(300, 1) + " aaa aaa").encode()
    data = np.frombuffer(text, np.uint8)
    grams, counts = np.unique(language_model._grams(data, np.array([0, len(data)])), return_counts=True)
    own = language_model._piece(grams) == language_model._piece(grams[40:41])
    grams, counts = grams[own], counts[own]
    plain = {int(g).to_bytes(8, "big")[2:]: int(c) for g, c in zip(grams, counts, strict=True)}
    asked = np.unique(np.concatenate([grams[:60], grams[:20] ^ 1, grams[:20] ^ (5 << 40)]))
    assert np.allclose(language_model.kneser_ney(grams, counts, asked), [plain_kneser_ney(plain, int(g).to_bytes(8, "big")[2:]) for g in asked])


def test_language_without_trusted_text_is_not_dropped(spark):
    docs = [(k, words(60, k), "en") for k in range(300)] + [(k, "Un texte français ordinaire " * 5, "fr") for k in range(300, 310)] + [(310, None, "fr")]
    rows = language_model.judged(spark.createDataFrame(docs, "doc_id bigint, text string, lang string"),
                                 spark.createDataFrame([(k, 1) for k in range(300)], "doc_id bigint, quality int")).collect()
    french = [r for r in rows if r.lang == "fr"]
    assert [r.accepted for r in sorted(french, key=lambda r: r.doc_id)] == [True] * 10 + [False] and {r.limit for r in french} == {math.inf}


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (language_model.judged(docs, labels), toxicity.toxicity(docs, labels), mixing.mixed(docs), personal_data.personal_data(docs)):
        assert result.collect() == []


def test_billions_of_rows_are_dealt_exactly():
    sent = [700_000_000, 1, 0, 900_000_000, 400_000_002]
    matrix = sharding.communication_matrix(sent, 7, seed=3)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sent
    assert set(matrix.sum(axis=0)) == {sum(sent) // 7, sum(sent) // 7 + 1}
    expected = np.array(sent)[:, None] / 7
    assert (np.abs(matrix - expected) < 8 * np.sqrt(expected) + 2).all()


def test_draws_have_hypergeometric_chances():
    drawn = np.random.Generator(np.random.PCG64(1))
    for good, bad, taken in ((4, 6, 5), (1, 1, 1), (7, 2, 8), (3, 0, 2), (0, 5, 5), (0, 0, 0)):
        found = Counter(sharding.hypergeometric(good, bad, taken, drawn) for _ in range(4000))
        for k, n in found.items():
            chance = math.comb(good, k) * math.comb(bad, taken - k) / math.comb(good + bad, taken)
            assert abs(n / 4000 - chance) < 0.04


def test_copied_texts_fill_no_sample(spark):
    # Made-up texts, one of them copied a thousand times.
    docs = spark.createDataFrame([(k, "copied text" if k < 1000 else words(5, k)) for k in range(1100)], "doc_id bigint, text string")
    known = spark.createDataFrame([(k, k % 2) for k in range(1100)], "doc_id bigint, toxic int")
    found = toxicity.sample(docs, known, 60).collect()
    assert 40 <= len(found) <= 60 and len({r.text for r in found}) == len(found)
    assert len(toxicity.sample(docs, known, 5000).collect()) == 101


def test_failing_numbers_are_not_reported(spark):
    # Made-up numbers: the first card and address are valid, the others are not.
    text = "card 4111 1111 1111 1111 or card 4111 1111 1111 1112, host 10.0.0.1 or host 300.1.1.1; contact Maria Keller"
    spans = personal_data.personal_data(spark.createDataFrame([(k, text) for k in range(20)], "doc_id bigint, text string")).select(personal_data.digest(F.col("spans"))).first()[0]
    assert spans == "card:5:24,ip:59:67,person:95:107"
