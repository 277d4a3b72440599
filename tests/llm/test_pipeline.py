"""End-to-end tests for the corpus pipeline stages. The low-quality text and email address are synthetic."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from findspot.llm.inputs import deduplicate_by_id
from findspot.llm.queries import TOKENIZER_FILE
from findspot.llm.tokens import read_tokenizer
from findspot.sources.local import create_small_dataframe
from findspot.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    generate_prose,
)
from tests.support import assert_rows_equal, collect_rows

CONFLICTING_COLUMNS = [
    "row",
    "score",
    "kept",
    "node",
    "count",
    "spans",
    "gaps",
    "bytes",
    "shard",
    "`a.b`",
]


def with_extra_columns(df):
    return df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS),
    )


def write_folder(
    spark, folder, texts: dict, labels: dict, benchmark_items: list
) -> str:
    with_extra_columns(documents(spark, texts)).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_dataframe(
        spark, labels.items(), "doc_id bigint, quality int"
    ).write.parquet(f"{folder}/labels.parquet")
    create_small_dataframe(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_deduplicate_by_id_drops_null_ids_and_keeps_max_text(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
        (None, "c", 5),
        (3, "d", 6),
    ]
    deduplicated_df = deduplicate_by_id(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, row int"),
        "doc_id",
        "text",
    )
    assert_rows_equal(deduplicated_df, [(1, "b", 2), (2, None, 4), (3, "d", 6)])


def test_each_stage_drops_or_redacts_only_targeted_documents(spark, tmp_path):
    question = generate_prose(14, "question")
    clean = {doc_id: generate_prose(120 + doc_id, doc_id) for doc_id in range(60)}
    low_quality = {
        doc_id: "$$$ ".join(generate_prose(3 * doc_id - 60, doc_id).upper().split())
        for doc_id in range(60, 80)
    }
    stage_cases = {
        80: clean[3],
        81: mutate_text(clean[4], 1, 0),
        82: f"{generate_prose(120, 82)} {question}",
    }
    stage_cases[83] = f"{generate_prose(150, 83)} jo@example.org"
    labels = {doc_id: int(doc_id in clean) for doc_id in range(80) if doc_id % 10}
    data_dir = write_folder(
        spark,
        tmp_path,
        clean | low_quality | stage_cases,
        labels | {83: 1},
        [(1, question)],
    )

    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, start=100))
    expected = clean | low_quality | stage_cases
    changes_by_stage = {
        "quality": (low_quality, {}),
        "near_dedup": ([80, 81], {}),
        "decontamination": ([82], {}),
    }
    changes_by_stage["pii"] = (
        [],
        {83: stage_cases[83].replace("jo@example.org", "[EMAIL]")},
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        dropped_ids, updated_texts = changes_by_stage[name]
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        result_df = materialize(
            stage(
                spark,
                docs_df.union(
                    with_extra_columns(documents(spark, edge_cases | {5: clean[5]}))
                ),
                data_dir,
            ),
            name,
        )
        actual = collect_by_id(result_df)
        assert result_df.dtypes == docs_df.dtypes
        regular_rows = {
            doc_id: row for doc_id, row in actual.items() if doc_id not in edge_cases
        }
        assert regular_rows == collect_by_id(
            with_extra_columns(documents(spark, expected))
        )
        assert (
            name == "quality"
            or {doc_id: actual[doc_id][0] for doc_id in edge_cases} == edge_cases
        )
        docs_df = result_df.filter("doc_id < 100")

    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    token_bytes = dict.fromkeys(expected, b"")
    for doc_id, _, piece in sorted(
        collect_rows(
            corpus_pipeline.pack(spark, docs_df, data_dir).select(
                "doc_id", "start", "ids"
            )
        )
    ):
        token_bytes[doc_id] += piece
    assert {
        doc_id: tokenizer.decode(np.frombuffer(data, "<u4")[:-1].tolist())
        for doc_id, data in token_bytes.items()
    } == expected


def test_pipeline_returns_no_rows_for_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, {}, {}, [])).count()
        == 0
    )
