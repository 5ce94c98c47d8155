"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, and its result is written as Parquet
and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriscope.llm import jobs, near_duplicates, packing, passages, quality_rules, toxicity
from nutriscope.llm.storage import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select("text", F.struct("*").alias("row"))  # measures don't replace columns of their names
    return quality_rules.judge(rows).where("kept").select("row.*")


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    classifier = jobs.toxicity_classifier(docs, jobs.read_table(spark, sf_dir, "labels"))
    toxic = toxicity.is_toxic(classifier)
    return docs.where(~toxic(F.col("text").cast("string")))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents are told apart by id and text, so different texts under one id are compared like any
    others. So are documents with a NULL id; they stay if no document of their group has an id.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("__key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__key"))
    kept = (
        keyed.select("doc_id", "__key")
        .distinct()
        .join(groups, "__key")
        .groupBy("component_id")
        .agg(first.alias("first"))
        .select("first.__key")
    )
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go."""
    others = F.struct(F.lit(None).alias(""), *(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")))
    cut = passages.remove_duplicate_spans(docs.select("doc_id", "text", others.alias("others")))
    columns = {c: F.col("others").getField(c) for c in docs.columns} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.where("n_removed < n_words").select(*(column.alias(name) for name, column in columns.items()))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens: one row per piece of a document, with its ids."""
    return packing.pack(docs, jobs.tokenizer_file(jobs.WORD_VOCABULARY), end_id=2)


STAGES = [
    ("quality rules", quality),
    ("toxicity", clean),
    ("near duplicates", distinct),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
