"""The corpus operators with production settings, each over the whole tables of a folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm import (chat_format, decontamination, embedding_links, jaccard_join, language_model, manifest, mixing, page_text, sharding,
                          whitening)
from ridegrid.llm import personal_data as personal
from ridegrid.llm import token_archive as archive
from ridegrid.llm import toxicity as toxicity_model
from ridegrid.llm.storage import stored
from ridegrid.session import scratch_path, ship_package
from ridegrid.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table for operators that run Python in tasks: executors get the package where they lack it."""
    ship_package(spark)
    return read_table(spark, folder, name)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token archive, read it back and report each one's place and checksum."""
    path = scratch_path(spark, "archive")
    archive.write_archive(_table(spark, folder, "documents"), path,
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), end_id=1)
    return archive.with_crc32(archive.read_archive(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), width=4, percent=85)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is 0.98 or more."""
    return embedding_links.linked_vectors(_table(spark, folder, "embeddings"), cosine=0.98)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold benchmark items, whole or slightly changed."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document in a uniform shuffle into 40 shards of equal count."""
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return (sharding.shuffled_into_shards(docs, 40)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    plan = mixing.mix_plan(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return (plan.withColumn("times", F.explode("times"))
            .select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels outside the held-out fold."""
    return toxicity_model.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether its language's limit accepts it."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    return language_model.judged(docs, _table(spark, folder, "labels")).drop("text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training examples, store them, and digest what is read back for each conversation.

    turns_sha256 covers role and text of every turn, loss_sha256 all trainable text.
    """
    examples = stored(chat_format.training_examples(conversations), "examples")
    reply = chat_format.unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    own = examples.select("conv_id", "example", F.length("text").alias("chars"), F.coalesce(reply, F.lit("")).alias("reply"),
                          F.when(F.col("example") == F.max("example").over(Window.partitionBy("conv_id")), F.col("text")).alias("last"))
    return (own.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"),
                                       chat_format.read_turns(F.max("last")).alias("turns"), F.sum("chars").alias("formatted_chars"))
            .withColumn("reply", F.array_join(F.transform("replies", lambda r: r["reply"]), ""))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("reply").cast("bigint").alias("loss_chars"), F.sha2("reply", 256).alias("loss_sha256"), "formatted_chars"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the base kinds, a digest of their spans, and all spans found."""
    found = personal.personal_data(read_table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == k))).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(personal.BASE)],
                        F.sha2(personal.digest(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"), personal.digest(F.col("spans")).alias("spans"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, without menus, adverts and other boilerplate."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the first eight principal components, in units of their deviation."""
    return whitening.whitened_vectors(_table(spark, folder, "embeddings"), most=8)


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in a Merkle manifest by source, tried on altered copies of a fifth of the documents.

    Altered copies have A-Z lower-cased; verified tells whether what was checked leads to the root.
    """
    docs = read_table(spark, folder, "documents")
    columns = lambda text: manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    made = manifest.built(docs.select("source", F.col("doc_id").alias("key"), columns(F.col("text")).alias("digest"), F.when(altered, columns(lower)).alias("tried")))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return (manifest.proofs(made).withColumn("folded_root", manifest.folded(F.coalesce("tried", "digest"), F.col("path")))
            .select(F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", F.lit(made.root).alias("root"),
                    F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == made.root).alias("verified")))
