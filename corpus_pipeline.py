"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, data folder) and returns a DataFrame. All
but the last return the columns they were given. Stages are written as Parquet
and read again in between, so a lost executor costs one stage's part at most
and no plan grows over the whole run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.contamination import benchmark_items, find_benchmark_passages
from waymark.llm.near_duplicates import group_near_duplicates
from waymark.llm.packing import default_vocabulary, pack, pieces
from waymark.llm.personal_data import mask_personal_data
from waymark.llm.quality import folder_quality_model, score_quality
from waymark.llm.tasks import documents, identified_texts, saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return score_quality(rows, folder_quality_model(spark, folder)).where("predicted = 1").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, and one row of every document."""
    copies = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    unique = docs.join(copies, "doc_id", "left_anti")
    repeated = unique.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = unique.join(repeated, "doc_id", "left_anti")
    return once.unionByName(unique.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return find_benchmark_passages(docs, benchmark_items(spark, folder)).where("n_hit = 0").select("document.*")


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and the number of characters brought up to date."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document goes in sequences of at most 2048 tokens."""
    return pack(pieces(identified_texts(docs), default_vocabulary()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
