"""From raw documents to training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``,
where ``docs`` is all that the step before it kept, and all but the last return
the columns of ``documents``.  ``run`` writes the result of each as Parquet and
reads it back as the next one's input, so a lost executor repeats one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfuse.llm import mixing, packing, quality, secrets, simhash
from linkfuse.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards good text rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.Resampler(docs, labels, "doc_id", "text", "quality").keep(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.one_per_group(docs, "doc_id", "text", shingle_words=3, max_bits=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and keep every document."""
    return secrets.redact(docs, "text").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh as the square root of their size."""
    return mixing.replicate(docs, "doc_id", "source", "text", smoothing=0.5)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 1,024 words."""
    packed = packing.pack(docs, "doc_id", "source", "text", capacity=1024)
    return packed.withColumn("doc_ids", F.col("pieces.id"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table to packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
