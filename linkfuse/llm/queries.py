"""Queries that apply the operators to whole tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfuse.llm import (
    embedding_links, language_model, lexical, licenses, mixing, negatives, packing, pieces, quality, secrets, simhash, token_counts,
    top_k, vectors,
)


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _place(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"], span["end"])


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the first document of its near-duplicate group."""
    found = simhash.near_duplicates(documents(spark, data_dir), "doc_id", "text", shingle_words=3, max_bits=3)
    return found.select(
        F.col("id").alias("doc_id"), simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn by importance resampling towards text that is labelled good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    drawn = quality.Resampler(documents(spark, data_dir), labels, "doc_id", "text", "quality").sample()
    return drawn.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 1,024 words, with the ids of each sequence's documents."""
    packed = packing.pack(documents(spark, data_dir), "doc_id", "source", "text", capacity=1024)
    return packed.withColumn("doc_ids", F.col("pieces.id"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with its sources mixed in proportion to the square root of their size."""
    return mixing.replicate(documents(spark, data_dir), "doc_id", "source", "text", smoothing=0.5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts of the base shapes, a digest of their places, and all places."""
    found = secrets.find_secrets(documents(spark, data_dir), "doc_id", "text")
    base = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select(
        F.col("id").alias("doc_id"), *map(_count, secrets.SHAPES),
        F.sha2(F.array_join(F.transform(base, _place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", _place), ",").alias("spans"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license mentions of every document: family names with their places, all labels, and how sure they are."""
    found = licenses.scan(documents(spark, data_dir), "doc_id", "text")
    base = F.filter("detections", lambda d: d["rank"] == licenses.FAMILY)
    standing = F.filter("detections", lambda d: (d["rank"] == licenses.FAMILY) | ~d["suppressed"])
    certainty = F.array(*map(F.lit, licenses.CERTAINTY))
    words = F.transform(base, lambda d: d["word"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        _joined_labels(base).alias("base_labels"), _joined_labels(standing).alias("labels"),
        F.coalesce(F.array_max(F.transform(standing, lambda d: certainty[d["rank"]])), F.lit(0.0)).alias("score"),
    )


def _joined_labels(detections: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4,096 tokens.

    The tokenizer is the 32,000-piece model in the folder that ``TOKENIZER_DIR`` names.
    """
    counts = token_counts.count_tokens(documents(spark, data_dir), "doc_id", "text", _piece_model())
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids under the 32,000-piece model, and of the text that they decode to."""
    ids = pieces.encode(documents(spark, data_dir), "doc_id", "text", _piece_model())
    digests = ids.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids",
    )
    decoded = pieces.decode(digests, "ids", _piece_model())
    return decoded.withColumn("ids", F.sha2("ids", 256)).withColumnRenamed("ids", "decoded_sha256")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def _steps(rows: DataFrame) -> DataFrame:
    """Embeddings in whole steps of 1/256; null where one can't be."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return rows.withColumn("steps", F.when(vectors.is_whole(F.col("embedding")), steps)).drop("embedding")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings that score highest with each fiftieth one, by inner product in steps of 1/256."""
    rows = _steps(embeddings(spark, data_dir))
    found = top_k.top_k(rows, "vec_id", "steps", F.col("vec_id") % 50 == 0, k=5)
    return found.withColumnRenamed("id", "vec_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.93 or more within its label, and whether its group keeps it."""
    found = embedding_links.near_duplicates(embeddings(spark, data_dir), "vec_id", "embedding", "label", least_cosine=0.93)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document; a fifth of them, by a checksum of the id, are held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    found = language_model.score_documents(documents(spark, data_dir), "doc_id", "text", ~held_out)
    return found.select(
        F.col("id").alias("doc_id"), (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = lexical.search(documents(spark, data_dir), "doc_id", "text", items, "item_id", "text", k=10)
    return found.withColumnsRenamed({"query_id": "item_id", "id": "doc_id"})


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth embedding.

    They score half to 95% of what the positive does, by inner product in steps of 1/256.
    The labels of every seventh embedding are shifted by one, as noise to train against.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _steps(embeddings(spark, data_dir)).withColumn("label", label)
    return negatives.hard_negatives(
        rows, "vec_id", "steps", "label", F.col("vec_id") % 50 == 0, positives=5, negatives=3, least_percent=50, most_percent=95
    )
