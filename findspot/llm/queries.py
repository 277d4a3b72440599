"""Predefined reports: functions of ``(spark, data_dir)`` that run one operator over a whole table.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.
The reports return counts and digests instead of texts, so they are small enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.llm import (
    decontamination,
    minhash,
    packing,
    pii,
    quality,
    repeats,
    spherical_caps,
    toxicity,
    warc,
)
from findspot.llm.pii_examples import generate_synthetic_examples
from findspot.llm.tokens import read_tokenizer
from findspot.operators.joins import lookup_join
from findspot.sources.scratch import materialize, scratch_path
from findspot.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("bigint")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of good quality under a rule ensemble, and whether it is at least 0.3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_rules(documents, read_training_labels(spark, data_dir))
    return _scores_to_predictions(
        quality.score_quality(documents, model), quality.THRESHOLD
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count and component, linking same-label pairs with cosine similarity >= 0.93."""
    return spherical_caps.find_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words fall in a benchmark 10-gram, and summarize the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being toxic under two language models, and whether it is at least 0.5."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, read_training_labels(spark, data_dir)
    )
    return _scores_to_predictions(
        toxicity.score_toxicity(documents, model), toxicity.THRESHOLD
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report each document's removal counts and a digest of the rest."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts by kind and a digest of each document's strict PII spans, plus a list of all its spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return _array_size(
            F.filter("spans", lambda span: span.strict & (span.kind == kind))
        ).alias(f"n_{kind}")

    model = pii.fit_span_model(generate_synthetic_examples(spark))
    return pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(F.filter("spans", lambda span: span.strict)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and summarize the records read back. Revisits use the referenced response's payload."""
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    records = warc.read_records(warc.locate_records(archives)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    payloads = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    return responses.unionByName(
        lookup_join(revisits, payloads, ["refers_to"], "left", spread_by=["page_id"])
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using Jaccard similarity >= 0.85 on five-word shingles."""
    return minhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), similarity=0.85
    )


def describe_pieces(chunks: DataFrame) -> DataFrame:
    """Replace the token ids of each packed chunk with their checksum, ``ids_crc32``."""
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing the corpus into 2048-token sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return describe_pieces(
        packing.pack_documents(documents, read_tokenizer(TOKENIZER_FILE))
    )
