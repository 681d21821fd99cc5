"""Turns a raw corpus into shuffled training shards.

Each stage takes (spark, docs, folder), where folder holds the side tables, and returns the
documents that go on; all but the last keep the columns of docs.  `run` writes each stage's result
under the shared checkpoint folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.decontamination import decontaminated
from ridegrid.llm.jaccard_join import similar_documents
from ridegrid.llm.language_model import judgements
from ridegrid.llm.mixing import mixed
from ridegrid.llm.sharding import shuffled_into_shards
from ridegrid.llm.storage import stored
from ridegrid.session import ship_package
from ridegrid.sources.tables import read_table

SHARDS = 40


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    return judgements(docs, read_table(spark, folder, "labels")).where("accepted").select("row.*")


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares most five-word shingles.

    doc_ids are to be unique: rows that share one, or have none, stay or go together, but for exact repeats.
    """
    groups = similar_documents(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or slightly changed."""
    return decontaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents, some twice, to the share of words that its weight gives."""
    return mixed(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal all documents to shards of equal count in uniformly random order."""
    return shuffled_into_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram jaccard join", keep_one_of_alike),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
