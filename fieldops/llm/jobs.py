"""The corpus operators applied to the tables of a source folder.

Each function takes the session and the folder, and returns the full result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm import (
    divergence, fingerprints, licenses, mixing, near_duplicates, packing, personal_data,
    repeated_passages, sharding, token_counts, toxicity, vector_search, whitening,
)

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.with_token_counts(_documents(spark, source_dir), tokenizer_path("byte_bpe_50k.json"))


def mix_document_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mixing.mix_sources(_documents(spark, source_dir))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard on which every document is stored."""
    return sharding.assign_shards(_documents(spark, source_dir).select("doc_id"), SHARDS)


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every 50th vector, among all others."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", vector_search.quantise(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_documents(spark, source_dir), tokenizer_path("word_bpe_49k.json"))
    return packing.pack_pieces(pieces)


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited copy, compared with each other and the next."""
    return fingerprints.compare_with_next(_documents(spark, source_dir))


def grade_document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected toxicity of every document, by a model fitted on a bounded sample of the labels.

    The table of labels has two grades: 0, and 1 for toxic.
    """
    documents = _documents(spark, source_dir)
    return toxicity.grade_documents(documents, toxicity_model(documents, source_dir))


def toxicity_model(documents: DataFrame, source_dir: str) -> toxicity.SeverityModel:
    """The model that the labels of the source folder give."""
    labels = documents.sparkSession.read.parquet(f"{source_dir}/labels.parquet")
    return toxicity.train(documents, labels.select("doc_id", F.col("toxic").alias("grade")))


def find_document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data every document holds, and where.

    ``base_sha256`` is a digest of the places of all entities of fixed format, and ``spans`` lists
    the places of all personal data, written as ``kind:start:end`` and joined by commas.
    """
    found = personal_data.find_personal_data(_documents(spark, source_dir))
    formats = personal_data.KINDS[:4]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in formats],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*formats))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def classify_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_documents(spark, source_dir))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    cut = repeated_passages.cut_repeats(_documents(spark, source_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 16 main components of every embedding, each with unit variance.

    Components become whole numbers, ``floor(64 * x) + 1000000``.  Vectors with a null or non-finite
    component are left out, as are those with one of 2**30 or more, which would lose digits.
    """
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    whole = F.transform(vector_search.quantise(F.col("embedding"), 64), lambda x: F.least(x, F.lit(2**40)) + 1_000_000)
    small = F.forall("embedding", lambda x: F.abs(x) < 2.0**30)
    return whitening.whiten(embeddings.select("vec_id", F.when(small, whole).alias("vector")), fill=1_000_000)


def scan_document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licenses that every document names or grants.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases that name a license;
    ``labels`` adds those whose notice stands in the text.  ``score`` is the highest containment of any.
    """
    found = licenses.find_licenses(_documents(spark, source_dir))
    both = F.concat("phrases", "notices")
    listed = lambda blocks: F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        listed(F.col("phrases")).alias("base_labels"), listed(both).alias("labels"),
        F.coalesce(F.array_max(F.transform(both, lambda b: b["containment"])), F.lit(0.0)).alias("score"),
    )


def compare_document_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which terms."""
    return divergence.compare_sources(_documents(spark, source_dir))
