"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``. It processes all of ``docs`` and reads any other inputs, such
as labels and the benchmark, from the data directory ``sf_dir``. All stages but the last preserve the columns
of ``docs``, including extra columns of any name. Every stage drops rows with a null ``doc_id``, deduplicates
on ``doc_id`` by keeping the maximum text, treats null text as empty, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.llm import decontamination, minhash, packing, pii, quality
from findspot.llm.pii_examples import generate_synthetic_examples
from findspot.llm.queries import TOKENIZER_FILE, read_corpus_table, read_training_labels
from findspot.llm.tokens import read_tokenizer
from findspot.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules fitted on the labelled documents in ``sf_dir``."""
    model = quality.fit_quality_rules(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return quality.drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group. Documents with no words are always kept."""
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. Redaction drops no documents."""
    model = pii.fit_span_model(generate_synthetic_examples(spark))
    return pii.redact_personal_data(
        docs, model, "n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 2048-token sequences: one row per chunk, with its token ids and their checksum."""
    return packing.pack_documents(docs, read_tokenizer(TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
