"""Jobs that run each operator on Parquet paths. Jobs that output documents can be chained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from findspot.llm import (
    chat,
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


def drop_low_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    threshold: float = quality.THRESHOLD,
) -> DataFrame:
    """Fit rules to the ``doc_id, quality`` labels, and keep the documents that score at least the threshold."""
    corpus = spark.read.parquet(documents)
    return quality.drop_low_quality(
        corpus, quality.fit_quality_rules(corpus, spark.read.parquet(labels)), threshold
    )


def score_toxicity(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Train two language models using the ``doc_id, toxic`` labels, and score every document."""
    corpus = spark.read.parquet(documents)
    return toxicity.score_toxicity(
        corpus, toxicity.fit_toxicity_model(corpus, spark.read.parquet(labels))
    )


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    similarity: float = minhash.SIMILARITY,
    shingle_words: int = minhash.SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return minhash.drop_near_duplicates(
        spark.read.parquet(documents), similarity, shingle_words
    )


def group_embeddings(
    spark: SparkSession,
    embeddings: str,
    cosine: float = spherical_caps.COSINE_THRESHOLD,
    label: str | None = None,
) -> DataFrame:
    """Group near-duplicate ``vec_id, embedding`` rows. Given a label column, compare only rows with the same label."""
    return spherical_caps.find_similar_embeddings(
        spark.read.parquet(embeddings), cosine, label
    )


def remove_repeats(
    spark: SparkSession, documents: str, length: int = repeats.REPEAT_BYTES
) -> DataFrame:
    """Remove every substring of the given byte length that occurs more than once."""
    return repeats.remove_repeats(spark.read.parquet(documents), length)


def drop_contaminated(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    window: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Drop documents that share a window of consecutive words with any ``item_id, text`` row of the benchmark."""
    return decontamination.drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark), window
    )


def redact_personal_data(
    spark: SparkSession,
    documents: str,
    annotated: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace personal data with placeholders.

    The model is trained on the annotated ``doc_id, text, spans`` table, or on synthetic examples if none is given.
    """
    model = pii.fit_span_model(
        spark.read.parquet(annotated)
        if annotated
        else generate_synthetic_examples(spark)
    )
    return pii.redact_personal_data(spark.read.parquet(documents), model, length_column)


def write_archives(spark: SparkSession, pages: str, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` rows to ZIP-packaged web archives in a new folder, and list the packages."""
    return warc.write_archives(spark.read.parquet(pages), folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every indexed record from a folder of ZIP-packaged web archives."""
    return warc.read_records(warc.locate_records(warc.list_archives(spark, folder)))


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    sequence_tokens: int = packing.SEQUENCE_TOKENS,
    end_id: int = packing.END_OF_DOCUMENT,
) -> DataFrame:
    """Pack related documents into token sequences. ``tokenizer`` is the local path to a JSON tokenizer definition."""
    tokenizer_definition = read_tokenizer(tokenizer, folder=".")
    chunks = packing.pack_documents(
        spark.read.parquet(documents), tokenizer_definition, sequence_tokens, end_id
    )
    return packing.assemble_sequences(chunks)


def format_conversations(
    spark: SparkSession,
    conversations: str,
    budget: int = chat.MAX_WINDOW_TOKENS,
    history: int = chat.HISTORY_TOKENS,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into training windows with a loss mask."""
    return chat.format_conversations(spark.read.parquet(conversations), budget, history)


JOBS = (
    drop_low_quality,
    score_toxicity,
    drop_near_duplicates,
    group_embeddings,
    remove_repeats,
    drop_contaminated,
    redact_personal_data,
    write_archives,
    read_archives,
    pack_sequences,
    format_conversations,
)
