"""Prepare a corpus for training: clean, thin out, mix and shard the documents.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before
it kept.  Its result is written as Parquet and read again, so a lost executor
costs no more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.llm import balanced_shards, decontamination, jaccard_join, soft_mixing, toxicity
from tucano.session import few_rows_a_batch, stored
from tucano.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts.

    Texts that are empty or missing are accepted.
    """
    few_rows_a_batch(spark)
    model = toxicity.learn(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    accepted = toxicity.scorer(model)("text") < toxicity.THRESHOLD
    return docs.where(accepted)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts.

    Texts without words, or missing, all stay; of repeated rows one does.
    """
    few_rows_a_batch(spark)
    return jaccard_join.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items; texts that are empty or missing hold none."""
    few_rows_a_batch(spark)
    found = decontamination.with_leaks(docs.select(F.struct(*docs.columns).alias("doc"), "text"), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where(F.size("leaks") == 0).select("doc.*")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the target mix asks for, most of them once.

    A text without words counts no tokens and follows its likeliest domain.
    """
    few_rows_a_batch(spark)
    labelled = soft_mixing.labelled_domains(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    weights = soft_mixing.learn_domains(labelled, list(soft_mixing.TARGETS))
    rated = soft_mixing.mixed(docs.select(F.struct(*docs.columns).alias("doc"), "text"), weights, soft_mixing.TARGETS)
    return rated.where("copies > 0").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ``shard`` and ``slot`` of each, equal texts together.

    Missing texts have no neighbours.  Columns of these names are replaced.
    """
    docs = docs.drop("shard", "slot")
    # Copies of a document are equal rows, so each row gets a number of its own before it is placed.
    numbered = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    facts = balanced_shards.text_facts(numbered.select(F.col("number").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "number")
    places = balanced_shards.balanced_shards(facts, ["size", "text_crc32", "text_hash"]).select("number", "shard", "slot")
    return numbered.join(places, "number").select("doc.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
