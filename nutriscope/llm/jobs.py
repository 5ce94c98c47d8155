"""One entry point per corpus job: job(spark, data_dir) -> DataFrame.

A data folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet. Tokenizer files are
looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriscope.llm import (
    html_text,
    license_scan,
    near_duplicates,
    packing,
    pair_bpe,
    passages,
    quality_rules,
    token_counts,
    token_files,
    toxicity,
    vector_search,
)
from nutriscope.llm.storage import shared_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is fit for training."""
    return quality_rules.judge(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines",
        "n_stop_words",
        "n_capital_runs",
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, kept from learning to test it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_classifier(documents: DataFrame, labels: DataFrame) -> toxicity.Classifier:
    """The classifier learned from documents and labels that are not held out."""
    ours = ~held_out(F.col("doc_id"))
    return toxicity.learn(documents.where(ours), labels.where(ours))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood that each document is toxic, learned from the labelled ones outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    classifier = toxicity_classifier(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score(documents, classifier).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a window of 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by integer inner product."""
    vectors = vector_search.scaled_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64)
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return near_duplicates.near_duplicates(
        read_table(spark, data_dir, "documents"), near_duplicates.Similarity(shingle=3, percent=90)
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and return where each lies, as read back from them."""
    folder = shared_folder(spark, "token-files")
    parts = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY), folder, end_id=1
    )
    return token_files.read_token_files(spark, parts, folder)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 13 words or more that earlier ones hold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.udf(passages.kept_digest, "string", useArrow=True)
    return passages.remove_duplicate_spans(documents).select(
        "doc_id", "n_words", "n_removed", digest("text").alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, related ones together."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY), end_id=2).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    return pair_bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY), digests=True
    ).select("doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document: how many places, from where to where, and their labels.

    ``base_labels`` and the places are those of whole phrases; ``labels`` has the other notices too.
    """
    scanned = license_scan.scan_notices(read_table(spark, data_dir, "documents"))
    places = F.filter("spans", lambda span: span["notice"] < len(license_scan.PHRASES))

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    return scanned.withColumn("places", places).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.col("places.start")).cast("long").alias("first_word"),
        F.array_max(F.col("places.start")).cast("long").alias("last_word"),
        joined("places").alias("base_labels"),
        joined("spans").alias("labels"),
        F.coalesce(F.array_max(F.col("spans.coverage")), F.lit(0.0)).alias("score"),
    )
