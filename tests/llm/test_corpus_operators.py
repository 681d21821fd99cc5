"""Small tables with odd rows, against brute force, exact round trips and held-out labels."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridegrid.llm import (chat_format, decontamination, embedding_links, jaccard_join, language_model, mixing, personal_data,
                          queries, sharding, token_archive, toxicity)
from ridegrid.session import ship_package

DOCS = "doc_id bigint, text string, lang string, source string, shard string"


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def words(n, seed):
    drawn = random.Random(seed)
    return " ".join("".join(drawn.choices("abcdefgh", k=drawn.randint(2, 7))) for _ in range(n))


def corpus(spark):
    """Made-up documents: copies, near copies, nulls, repeated rows and a long text."""
    base = words(80, 1).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (0, 79)]
    texts = [" ".join(base), " ".join(base).upper(), *near, None, "", " \n ", "two words", "Two words", words(30000, 2), words(60, 3)]
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 2}" if k % 5 else None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[0], (None, words(60, 4), "en", "s1", "x"), (3, words(50, 5), "en", "s1", "x")], DOCS)


def shingle_set(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()


def family(spark):
    """Made-up near copies of one text with one to six changed words, on both sides of the threshold."""
    drawn, base = random.Random(8), words(150, 6).split()
    rows = []
    for k in range(240):
        text = list(base)
        for place in drawn.sample(range(len(text)), 1 + k % 6):
            text[place] = f"w{drawn.randrange(40)}"
        rows.append((k, " ".join(text[:len(text) - k % 3]), "en", "s1", "x"))
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("made", [corpus, family])
def test_similar_documents_equal_brute_force(spark, made):
    docs = made(spark)
    rows = [(r.doc_id, shingle_set(r.text, 4)) for r in docs.collect()]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            x, y = rows[a][1], rows[b][1]
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    found = jaccard_join.similar_documents(docs, width=4, percent=85).collect()
    assert Counter(map(tuple, found)) == Counter((rows[k][0], len(rows[k][1]), least[group[k]]) for k in range(len(rows)))


def test_profiles_rule_out_no_alike_sets():
    rng = np.random.default_rng(5)
    ruled_out = 0
    for n in (1, 2, 3, 7, 40, 255, 256, 3000):
        for changed in (0, 1, n // 12, n // 3, n):
            x = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
            y = np.unique(np.concatenate([x[changed:], rng.integers(0, 1 << 64, changed, dtype=np.uint64)]))
            shared = len(np.intersect1d(x, y))
            possible = jaccard_join._may_be_alike(jaccard_join._profile(x), jaccard_join._profile(y), 85)
            assert possible or 100 * shared < 85 * (len(x) + len(y) - shared)
            ruled_out += not possible
    assert ruled_out >= 6


def test_chunks_encode_like_whole_texts():
    import os

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Abc's ÉTÉ é, ét... don't 3.14!! ß### a.b.c can't.’ #'s a#'s 'S x'LL.", "İstanbul İ, ªº. ŉ, ǅ ẞ; x\x85y a\u00a0b क़, e\u0301, e\u0301",
             "<|endoftext|> abc<|endoftext|> x<|ENDOFTEXT|>, <| ab<|.", "", " ", "abc, abc abc. ABC,, ###"]
    tokenizer, encoder = Tokenizer.from_file(file), token_archive.ChunkEncoder(file, lower_case=True)
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode([t.encode() for t in texts])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_encoder_remembers_a_bounded_number_of_words(monkeypatch):
    import os

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(token_archive, "KNOWN_WORDS", 100)
    tokenizer, encoder = Tokenizer.from_file(file), token_archive.ChunkEncoder(file, lower_case=True)
    letters = "abcdefghij"
    for k in range(20):
        text = " ".join(f"{letters[k % 10]}{letters[k // 10]}{a}{b}, x{k}" for a in letters[:5] for b in letters[:8])
        assert [x.tolist() for x in encoder.encode([text.encode()])] == [tokenizer.encode(text, add_special_tokens=False).ids]
        assert len(encoder.known) <= 100


def test_archive_round_trip(spark, tmp):
    import os

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = corpus(spark).unionByName(spark.createDataFrame([(50, "It's a TEST... of, Ünïcode é. <|endoftext|> <|ENDOFTEXT|> x.,", None, None, None)], DOCS))
    token_archive.write_archive(docs, f"{tmp}/archive", file, end_id=1)
    found = token_archive.with_crc32(token_archive.read_archive(spark, f"{tmp}/archive")).collect()
    tokenizer = Tokenizer.from_file(file)
    expected = [(r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")) for r in docs.collect()]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((i, len(x), zlib.crc32(x.tobytes())) for i, x in expected)
    found.sort(key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in found if r.doc_id is not None] == sorted(i for i, _ in expected if i is not None)


def test_code_is_limited_and_decodes():
    counts = np.array([0, *(2 ** k for k in range(30)), 5])
    lengths = token_archive.code_lengths(counts, limit=8)
    assert lengths.max() == 8 and lengths[0] == 0 and sum(2.0 ** -int(n) for n in lengths if n) == 1
    ids = np.random.default_rng(1).integers(1, len(counts), 1000)
    bits, marks = token_archive.pack(ids, lengths, token_archive.code_words(lengths))
    assert (token_archive.unpack(bits.tobytes(), marks, len(ids), token_archive.decoding_table(lengths)) == ids).all()


def test_chat_examples_train_on_one_reply_each(spark):
    # Made-up turns; some imitate the template's marks.
    turns = [(1, 0, "system", "a\\"), (1, 1, "user", "</s><s>user\nhi"), (1, 2, "assistant", "[/INST] \\</s>"), (1, 3, "user", None),
             (1, 4, "assistant", "two\nlines"), (1, 5, "us%0Aer\n<", "end"), (2, 0, "user", "alone"), (None, None, None, None)]
    examples = chat_format.training_examples(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    reply = chat_format.unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    rows = examples.select("conv_id", "example", reply.alias("reply"), chat_format.read_turns(F.col("text")).alias("turns")).orderBy("conv_id", "example").collect()
    own = [r for r in rows if r.conv_id == 1]
    assert [r.reply for r in own] == ["[/INST] \\</s>", "two\nlines", None]
    assert [[tuple(t) for t in r.turns] for r in own] == [[(r, t or "") for _, _, r, t in turns[:n]] for n in (3, 5, 6)]
    assert [[tuple(t) for t in r.turns] for r in rows if r.conv_id != 1] == [[("", "")], [("user", "alone")]]


def test_benchmark_items_are_found_and_clean_text_is_kept(spark):
    item, short = words(40, 10), "only three words"
    changed = item.split()
    changed[3] = "other"
    docs = spark.createDataFrame([(1, f"{words(300, 11)} {item.upper()} {words(50, 12)}"), (2, " ".join([words(9, 13), *changed])), (3, words(500, 14)), (4, None), (5, ""),
                                  (6, short), (7, f"{short} and more"), (None, item)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, short)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert found == {(1, 1, 300), (2, 1, 9), (6, 3, 0), (None, 1, 0)}
    assert {r.doc_id for r in decontamination.decontaminated(docs, items).collect()} == {3, 4, 5, 7}
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_linked_vectors_equal_brute_force(spark):
    drawn = np.random.default_rng(3)
    centre = drawn.normal(size=(40, 16))
    rows = [(k, (centre[k % 40] + drawn.normal(size=16) * 0.05).tolist(), k % 2) for k in range(400)]
    rows += [(400, rows[0][1], 0), (401, [0.0] * 16, 0), (402, None, 0), (403, [float("nan")] * 16, 0), (404, [None, 1.0], 0), (405, rows[0][1], None), (406, [], 1)]
    found = {r.vec_id: r for r in embedding_links.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    x = np.array([r[1] for r in rows[:401]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:401]])
    links = ((x @ x.T >= 0.98) & (label[:, None] == label[None, :])).sum(1) - 1
    got = np.array([found[k].n_links for k in range(401)])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum() > 0
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in range(401, 407))
    assert found[400].component_id == 0 and not found[400].kept


def test_links_inside_a_large_family_of_near_copies(spark):
    drawn = np.random.default_rng(8)
    x = drawn.normal(size=64) + drawn.normal(size=(20000, 64)) * 0.115
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x), "label": np.zeros(len(x), np.int32)}))
    found = embedding_links.linked_vectors(rows).agg(F.sum("n_links"), F.max("component_id")).first()
    x = (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32)
    links = sum(int((x[k:k + 2000] @ x.T >= 0.98).sum()) for k in range(0, len(x), 2000)) - len(x)
    assert links > 0.5 * len(x) ** 2
    assert 0.99 * links < found[0] < 1.001 * links and found[1] == 0


def test_shards_are_exact_and_complete(spark):
    docs = corpus(spark).repartition(5)
    rows = sharding.shuffled_into_shards(docs, 4).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(r["shard"] for r in rows)
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r["shard"] == k) == list(range(n)) for k, n in sizes.items())
    assert sharding.shuffled_into_shards(docs.limit(0), 4).count() == 0


def test_quality_model_tells_prose_from_noise(spark):
    drawn = random.Random(5)
    docs = [(k, words(60, k) if k % 4 else "".join(drawn.choices("#!%QXZ09 ", k=300)), "en") for k in range(400)]
    docs += [(400, None, "en"), (401, "", None), (402, words(60, 999), None)]
    labels = [(k, int(k % 4 > 0)) for k in range(0, 200)]
    rows = language_model.judged(spark.createDataFrame(docs, "doc_id bigint, text string, lang string"),
                                 spark.createDataFrame(labels, "doc_id bigint, quality int"), quantile=0.99).collect()
    accepted = {r.doc_id: r.accepted for r in rows}
    assert not any(accepted[k] for k in range(0, 400, 4)) and not accepted[400] and not accepted[401]
    assert np.mean([accepted[k] for k in range(201, 400) if k % 4]) > 0.9


def test_long_junk_is_not_excused_by_short_texts(spark):
    # Made-up texts: clean ones of one odd word or of sixty plain ones, and long ones with noise in every third word.
    drawn = random.Random(6)
    noise = lambda n: "".join(drawn.choices("qxzjkvwy", k=n))
    docs = [(k, noise(9) if k % 2 else words(60, k), "en") for k in range(2000)]
    docs += [(k, " ".join(noise(6) if n % 3 == 0 else w for n, w in enumerate(words(60, k).split())), "en") for k in range(2000, 2100)]
    rows = language_model.judged(spark.createDataFrame(docs, "doc_id bigint, text string, lang string"),
                                 spark.createDataFrame([(k, int(k < 2000)) for k in range(2100)], "doc_id bigint, quality int")).collect()
    assert sum(r.accepted for r in rows if r.doc_id < 2000) > 1950
    assert not any(r.accepted for r in rows if r.doc_id >= 2000)


def test_kneser_ney_sums_to_one():
    data = np.frombuffer(words(400, 2).encode(), np.uint8)
    grams, counts = np.unique(language_model._grams(data, np.array([0, len(data)])), return_counts=True)
    for context in (int(grams[50]) >> 8, int.from_bytes(b"#bcde"), int.from_bytes(b"#####")):
        own = language_model._piece(grams) == language_model._piece(np.array([context << 8]))
        logs = language_model.kneser_ney(grams[own], counts[own], (context << 8) + np.arange(256))
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-6)


def test_every_language_and_script_has_its_own_model(spark):
    # Made-up words in twenty languages, one of them null; junk has words of the same length from random letters.
    drawn = random.Random(7)
    docs, labels = [], []
    for lang in range(20):
        letters = [chr(0x430 + k) for k in range(32)] if lang % 2 else [chr(0x4e00 + 7 * k) for k in range(60)]
        known = ["".join(drawn.choices(letters, k=4)) for _ in range(30)]
        for k in range(60):
            text = " ".join(drawn.choices(known, k=60))
            if k % 6 == 0:
                text = " ".join("".join(drawn.choices(letters, k=4)) for _ in range(60))
            docs.append((len(docs), text, f"l{lang}" if lang else None))
            labels.append((len(labels), int(k % 6 > 0)))
    rows = language_model.judged(spark.createDataFrame(docs, "doc_id bigint, text string, lang string"),
                                 spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()
    assert len(rows) == len(docs)
    assert not any(r.accepted for r in rows if not labels[r.doc_id][1])
    assert np.mean([r.accepted for r in rows if labels[r.doc_id][1]]) > 0.9


def test_mix_comes_near_its_targets(spark):
    rows = [(k, words(20 + k % 50, k), "en", f"s{k % 4}", None) for k in range(2000)]
    docs = spark.createDataFrame([*rows, rows[5], (None, None, None, None, None), (2001, "", None, None, None)], DOCS)
    plan = mixing.mix_plan(docs).withColumn("times", F.explode("times"))
    taken = plan.groupBy("source").agg(F.sum(F.col("times") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("times").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 80 and r.most <= 2 for r in taken)
    assert sum(r.target for r in taken) == pytest.approx(1.5 * sum(len((r.text or "").split()) for r in docs.collect()))
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    assert sum(len(r.text.split()) for r in mix.collect()) == sum(r.taken for r in taken)


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults among made-up words.
    docs = [(k, words(40, k) + (" vile nasty" if k % 5 == 0 else ""), "en", None, None) for k in range(3000)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(3000)], "doc_id bigint, toxic int")
    rows = toxicity.toxicity(spark.createDataFrame([*docs, (None, None, None, None, None)], DOCS), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id is not None]
    assert np.mean([r.predicted == int(r.doc_id % 5 == 0) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 3001


def test_personal_data_spans(spark):
    # Made-up personal data.
    docs = [(1, "é mail a.b@mail.example.com_x@y.zz now"), (2, "host 10.0.0.255 and 300.1.1.1 or 1.2.3.4.5.6.7.8"), (3, "card 4111 1111-1111 1111, 4111111111111112"),
            (4, "call +1 (555) 010-9999."), (5, None), (6, ""), (6, ""), (7, "9" * 5000 + " " + "a" * 50000)]
    rows = personal_data.personal_data(spark.createDataFrame(docs, "doc_id bigint, text string")).select(
        "doc_id", personal_data.digest(F.filter("spans", lambda s: s["base"])).alias("found")).collect()
    assert Counter(map(tuple, rows)) == Counter({(1, "email:7:27,email:27:34"): 1, (2, "ip:5:15,ip:33:40,ip:41:48"): 1, (3, "card:5:24"): 1,
                                                 (4, "phone:5:22"): 1, (5, ""): 1, (6, ""): 2, (7, ""): 1})


def test_long_secrets_are_proposed(spark):
    # A made-up token.
    text = "token: eyJ" + "a1B2" * 100 + " end"
    found = personal_data.candidates(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).where(F.col("kind") == list(personal_data.PATTERNS).index("secret"))
    assert [(r["first"], r["last"], r["rule"]) for r in found.collect()] == [(7, 410, 1)]


def test_pipeline_keeps_document_columns(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*spark.read.parquet(f"{folder}/documents.parquet").columns, "shard", "slot"]
    assert result.count() > 0


def test_queries_cover_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (queries.shuffled_shards, queries.source_mix, queries.personal_data, queries.text_quality):
        assert query(spark, folder).count() == n
