"""End-to-end job tests, from CLI arguments to written output. All texts, turns and addresses are synthetic."""

from __future__ import annotations

import os

import pytest

from findspot import cli
from findspot.llm.jobs import JOBS
from findspot.llm.queries import TOKENIZER_FILE
from findspot.sources.local import create_small_dataframe
from tests.llm.corpus import collect_by_id, documents
from tests.support import assert_rows_equal


@pytest.fixture
def stored(tmp_path):
    def write_table(name: str, df) -> str:
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, *args: str):
        cli.main(["--output", f"{tmp_path}/{job}", job, *args], JOBS)
        return spark.read.parquet(f"{tmp_path}/{job}")

    return run_job


def test_jobs_can_be_chained(spark, tmp_path, stored, run):
    corpus = stored(
        "corpus",
        documents(
            spark,
            ["Ask jo@example.org", "ask  JO@example.org", "What is two plus two?"],
        ),
    )
    benchmark = stored(
        "benchmark",
        create_small_dataframe(
            spark, [(1, "two plus two is four")], "item_id bigint, text string"
        ),
    )
    run("drop-near-duplicates", corpus, "--similarity", "0.9")
    run(
        "drop-contaminated",
        f"{tmp_path}/drop-near-duplicates",
        benchmark,
        "--window",
        "3",
    )
    assert collect_by_id(
        run("redact-personal-data", f"{tmp_path}/drop-contaminated")
    ) == {0: "Ask [EMAIL]"}

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    sequences = run(
        "pack-sequences",
        f"{tmp_path}/redact-personal-data",
        tokenizer_path,
        "--end-id",
        "7",
    )
    assert [(row.doc_ids, row.ids[-4:]) for row in sequences.collect()] == [
        ([0], bytes([7, 0, 0, 0]))
    ]


def test_labels_and_thresholds_are_passed_to_classifiers(spark, stored, run):
    corpus = stored("corpus", documents(spark, ["one text", "another"]))
    labels = stored(
        "labels",
        create_small_dataframe(
            spark, [(0, 1, 0), (1, 1, 0)], "doc_id bigint, quality int, toxic int"
        ),
    )
    assert run("drop-low-quality", corpus, labels, "--threshold", "0.7").count() == 2
    assert collect_by_id(
        run("score-toxicity", corpus, labels).select("doc_id", "score")
    ) == pytest.approx({0: 0.25, 1: 0.25})


def test_removes_duplicate_substrings_of_given_length(spark, stored, run):
    deduplicated = run(
        "remove-repeats",
        stored("corpus", documents(spark, ["1abcd2", "3abcd4"])),
        "--length",
        "4",
    )
    assert collect_by_id(deduplicated.select("doc_id", "kept")) == {0: b"12", 1: b"34"}


def test_group_embeddings_does_not_require_label_column(spark, stored, run):
    vectors = create_small_dataframe(
        spark,
        enumerate([[1.0, 0.0], [2.0, 0.0], [0.0, 1.0]]),
        "vec_id long, embedding array<float>",
    )
    assert collect_by_id(
        run("group-embeddings", stored("vectors", vectors)).select("vec_id", "kept")
    ) == {0: 1, 1: 0, 2: 1}


def test_archived_pages_round_trip(spark, tmp_path, stored, run):
    pages = create_small_dataframe(
        spark,
        [(1, "http://example.org/", "<p>")],
        "page_id bigint, url string, html string",
    )
    run("write-archives", stored("pages", pages), f"{tmp_path}/archives")
    records = run("read-archives", f"{tmp_path}/archives")
    assert collect_by_id(records.select("url", "payload")) == {
        "http://example.org/": b"<p>"
    }


def test_formats_conversations_as_windows(spark, stored, run):
    rows = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi")]
    turns = stored(
        "turns",
        create_small_dataframe(
            spark, rows, "conv_id bigint, turn int, role string, text string"
        ),
    )
    assert_rows_equal(
        run("format-conversations", turns).select("text"),
        [("<s>[INST] Hello [/INST][REPLY] Hi </s>",)],
    )
