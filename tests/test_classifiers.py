"""Tests for features, train/test splits, class dictionaries and both Naive Bayes models."""

from __future__ import annotations

import logging
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import functions as F

from findspot.jobs import classifiers, dictionaries
from findspot.operators import features, term_bayes
from findspot.operators.term_bayes import TermModel
from findspot.operators.vector_bayes import VectorModel
from findspot.plans import classifiers as queries
from findspot.plans import sql_parts as sql
from findspot.plans.counts import COUNT_BY_WORLD_REGION_SQL
from findspot.schemas import REGION_BOX
from findspot.sources.local import create_small_dataframe
from findspot.sources.store import Store
from findspot.sources.tables import read_table, table_path
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    make_delivery_line,
    collect_rows,
    run_duckdb,
    write_parquet,
)


def test_feature_hashing_maps_equal_values_to_same_bucket_and_excludes_class(spark):
    values = {"name": "", "fall": "", "mass": 0.0, "lat": -0.0, "id": 5}
    entries = create_dataframe(
        spark, [{**values, "recclass": "A"}, {**values, "recclass": "B"}, {}]
    )
    vector_a, vector_b, empty_vector = (
        row.features
        for row in features.with_hashed_vector(entries).orderBy("entry_id").collect()
    )
    assert vector_a == vector_b and (
        vector_a.size,
        sorted(vector_a.values),
        empty_vector.numNonzeros(),
    ) == (500, [1, 2, 2], 0)
    field_frequencies = (
        features.explain_hashing(entries)
        .filter("entry_id = 1")
        .select("field", "frequency")
    )
    assert_rows_equal(
        field_frequencies,
        [("name", 2), ("fall", 2), ("mass", 2), ("lat", 2), ("id", 1)],
    )
    bucket_frequencies = (
        features.explain_hashing(entries)
        .filter("entry_id = 1")
        .select("bucket", "frequency")
    )
    assert dict(collect_rows(bucket_frequencies)) == dict(
        zip(vector_a.indices, vector_a.values, strict=True)
    )


def test_feature_hashing_covers_all_values_and_distributes_evenly(spark, medium_dir):
    hashed_rows = collect_rows(queries.hash_record_features(spark, medium_dir))
    non_null_counts = (
        read_table(spark, medium_dir, "specimens")
        .agg(*map(F.count, features.HASHED_FIELDS))
        .first()
    )
    assert Counter(field for _, field, _, _ in hashed_rows) == dict(
        zip(features.HASHED_FIELDS, non_null_counts, strict=True)
    )
    entry_bucket_counts = Counter(
        (entry_id, bucket) for entry_id, _, bucket, _ in hashed_rows
    )
    assert all(
        entry_bucket_counts[entry_id, bucket] == frequency
        for entry_id, _, bucket, frequency in hashed_rows
    )
    name_bucket_counts = Counter(
        bucket for _, field, bucket, _ in hashed_rows if field == "name"
    )
    assert (
        set(name_bucket_counts) == set(range(500))
        and max(name_bucket_counts.values()) < 0.01 * name_bucket_counts.total()
    )


def test_split_is_complete_proportional_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id DIV 2 AS id")
    train, test = (collect_rows(split_df) for split_df in features.split(df, "id", 0.6))
    assert len(train) + len(test) == 20_000 and not set(train) & set(test)
    assert len(train) / 20_000 == pytest.approx(0.6, abs=0.02)
    assert set(collect_rows(features.split(df.repartition(7), "id", 0.6)[0])) == set(
        train
    )
    assert set(collect_rows(features.split(df, "id", 0.6, seed=12)[0])) != set(train)


def test_catalog_splits_do_not_leak_specimens_between_train_and_test(spark, medium_dir):
    assignments = {
        row[1:] for row in collect_rows(queries.split_train_test(spark, medium_dir))
    }
    assert len(assignments) == len({key for key, _, _ in assignments})
    train_fractions = [
        sum(row[column] == "train" for row in assignments) / len(assignments)
        for column in (1, 2)
    ]
    assert train_fractions == pytest.approx(
        [0.6, 0.7], abs=2 / math.sqrt(len(assignments))
    )


def test_vector_model_predicts_labels_not_indices(spark):
    df = create_small_dataframe(
        spark,
        [(2, 9, 0, 0), (-5, 0, 9, 0), (80, 0, 0, 9)],
        "kind int, a int, b int, c int",
    )
    examples = features.labeled_examples(df, "kind", ["a", "b", "c"])
    predictions = VectorModel.train(examples, 3).predict(examples)
    assert_rows_equal(
        predictions.select("kind", "predicted"), [(2, 2.0), (-5, -5.0), (80, 80.0)]
    )


@pytest.mark.parametrize("by_blocks", [False, True])
def test_vector_model_predictions_match_mllib(spark, request, by_blocks):
    if by_blocks:
        request.getfixturevalue("nothing_fits_broadcast")
    feature_matrix = np.random.default_rng(0).integers(0, 4, (300, 4)) * [0.5, 1, 3, 1]
    rows = [
        (key, key % 7 // 2, *values[:3], values[3] * (key >= 100))
        for key, values in enumerate(feature_matrix.tolist())
    ]
    schema = "key int, kind int, a double, b double, c double, d double"
    examples = features.labeled_examples(
        create_small_dataframe(spark, rows, schema), "kind", ["a", "b", "c", "d"]
    )
    mllib_predictions = (
        NaiveBayes(smoothing=0.5).fit(examples.filter("key < 100")).transform(examples)
    )
    predictions = VectorModel.train(
        examples.filter("key < 100"), 4, smoothing=0.5
    ).predict(examples)
    assert_rows_equal(
        predictions.select("key", "predicted"),
        collect_rows(mllib_predictions.select("key", "prediction")),
    )


def test_label_blocks_and_row_chunks_do_not_change_predictions(
    spark, small_dir, tmp_path, request, monkeypatch
):
    examples = classifiers.build_class_examples(
        read_table(spark, small_dir, "specimens")
    )
    expected = collect_rows(
        TermModel.train(examples.filter("id % 3 = 0"), str(tmp_path)).predict(examples)
    )
    request.getfixturevalue("nothing_fits_broadcast")
    monkeypatch.setattr(term_bayes, "_LABELS_PER_BLOCK", 3)
    monkeypatch.setattr(term_bayes, "_ROWS_PER_CHUNK", 200)
    assert_rows_equal(TermModel.load(spark, str(tmp_path)).predict(examples), expected)


def test_class_classifier_scales_to_twelve_thousand_labels(spark, tmp_path):
    lines = [
        make_delivery_line(
            recclass=f"c{key}", name=key, fall=f"f{key}", nametype=f"t{key}"
        )
        for key in range(12_000)
    ]
    (tmp_path / "records.txt").write_text("\n".join(lines * 4))
    (tmp_path / "classes.txt").write_text(
        "\n".join(f"c{key},{key}" for key in range(12_000))
    )
    paths = f"{tmp_path}/records.txt", f"{tmp_path}/classes.txt"
    report = classifiers.class_classifier(
        spark, *paths, features=["name", "fall", "nametype"], train_share=0.98
    )
    assert report.labels == 12_000 and report.test_size > 500 and report.accuracy > 0.95


def test_train_test_split_is_independent_of_file_partitioning(spark, tmp_path, request):
    (tmp_path / "records.txt").write_text(
        "\n".join(make_delivery_line(id=key) for key in range(80))
    )
    (tmp_path / "classes.txt").write_text("K5,1")
    paths = f"{tmp_path}/records.txt", f"{tmp_path}/classes.txt"
    expected = collect_rows(classifiers.class_classifier(spark, *paths).details)
    request.getfixturevalue("tiny_splits")
    assert_rows_equal(classifiers.class_classifier(spark, *paths).details, expected)


def test_region_classifier_predicts_every_example_and_counts_unparseable_lines(
    spark, tmp_path
):
    catalog = write_parquet(tmp_path / "c.parquet", [{"lat": 1, "lon": 1}] * 3)
    (tmp_path / "test.txt").write_text("label,value\n1,5\n3,1e300\n1,-2\n9,0\n\n")
    report = classifiers.region_classifier(
        spark, catalog, f"{tmp_path}/test.txt", train_share=1
    )
    expected = [(1.0, 5.0, 1.0), (3.0, 1e300, 1.0), (1.0, -2.0, 1.0), (9.0, 0.0, 1.0)]
    assert_rows_equal(
        report.predictions.select("label", "feature", "predicted"), expected
    )
    assert (
        report.train_size,
        report.labels,
        report.test_size,
        report.correct,
        report.accuracy,
    ) == (8, 8, 4, 2, 0.5)
    assert classifiers.load_examples(spark, f"{tmp_path}/test.txt").unusable == 2


def test_term_model_parameters_match_mllib(spark, odd_dir, tmp_path):
    examples = classifiers.build_class_examples(read_table(spark, odd_dir, "specimens"))
    TermModel.train(examples, str(tmp_path), smoothing=0.5)
    mllib_input = examples.select(
        F.col("label").alias("name"), F.array_compact("terms").alias("terms")
    )
    indexer = StringIndexer(inputCol="name", outputCol="label").fit(mllib_input)
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(
        mllib_input
    )
    mllib_model = NaiveBayes(smoothing=0.5).fit(
        vectorizer.transform(indexer.transform(mllib_input))
    )
    expected = [
        (label, term, prior, theta)
        for label, prior, thetas in zip(
            indexer.labels, mllib_model.pi, mllib_model.theta.toArray(), strict=True
        )
        for term, theta in zip(vectorizer.vocabulary, thetas, strict=True)
    ]
    assert_rows_equal(TermModel.load(spark, str(tmp_path)).parameters(), expected)


@pytest.mark.parametrize("by_blocks", [False, True])
def test_term_model_handles_ties_unseen_terms_and_missing_terms(
    spark, request, tmp_path, by_blocks
):
    if by_blocks:
        request.getfixturevalue("nothing_fits_broadcast")
    examples = create_small_dataframe(
        spark, [("😀", ["a=1"]), ("￮", ["a=2"])], "label string, terms array<string>"
    )
    test_terms = [["a=1", "a=9"], ["a=1", "a=1"], ["a=9"], [None], []]
    test_df = create_small_dataframe(
        spark, enumerate(test_terms), "key int, terms array<string>"
    )
    expected = [
        (0, "😀", 2 / 3),
        (1, "😀", 0.8),
        (2, "￮", 0.5),
        (3, "￮", 0.5),
        (4, "￮", 0.5),
    ]
    assert_rows_equal(
        TermModel.train(examples, f"{tmp_path}/a").predict(test_df), expected
    )
    empty_model = TermModel.train(examples.filter("false"), f"{tmp_path}/b")
    assert_rows_equal(
        empty_model.predict(test_df), [(key, None, None) for key in range(5)]
    )


def test_region_classifier_always_predicts_lowest_trained_region(spark, odd_dir):
    rows = queries.region_classifier(spark, odd_dir).collect()
    label_counts = Counter(
        label
        for _, label, _ in collect_rows(
            run_duckdb(odd_dir, queries.LOAD_LABELED_POINTS_SQL)
        )
    )
    lowest_region = min(row.region for row in rows if row.trained)
    assert sorted(
        (row.region, row.n, row.predicted, row.test_rows, row.accuracy) for row in rows
    ) == [
        (
            region,
            n,
            lowest_region,
            label_counts[region],
            label_counts[lowest_region] / label_counts.total(),
        )
        for region, n, _ in sorted(
            collect_rows(run_duckdb(odd_dir, COUNT_BY_WORLD_REGION_SQL))
        )
    ]


def test_region_classifier_trains_on_at_least_one_region_and_accepts_empty_test_set(
    spark, odd_dir, tmp_path
):
    regions = write_parquet(
        tmp_path / "r.parquet",
        [{"west": 0, "east": 9, "south": 0, "north": 9}] * 3,
        REGION_BOX,
    )
    (tmp_path / "test.txt").write_text("label,value\n")
    catalog = table_path(odd_dir, "specimens")
    report = classifiers.region_classifier(
        spark, catalog, f"{tmp_path}/test.txt", regions, train_share=0
    )
    assert (
        report.labels,
        report.test_size,
        report.accuracy,
        report.details.count(),
    ) == (1, 0, None, 3)


def test_class_classifier_beats_majority_class_baseline(spark, medium_dir):
    result = queries.class_classifier(spark, medium_dir)
    expected_sql = f"""SELECT good.line_id, min(class_id)
                 FROM {sql.VALID_LINES} AS good JOIN {sql.DICTIONARY} USING (recclass) GROUP BY ALL"""
    assert_rows_equal(
        result.select("line_id", "class_id"),
        collect_rows(run_duckdb(medium_dir, expected_sql)),
    )
    train, test = (
        [row for row in result.collect() if row.part == split]
        for split in ("train", "test")
    )
    assert len(train) / result.count() == pytest.approx(
        0.7, abs=2 / math.sqrt(result.count())
    )
    assert {row.predicted for row in train} == {None} and len(test) > 1000
    [(majority_class, _)] = Counter(row.class_id for row in train).most_common(1)
    assert sum(row.predicted == row.class_id for row in test) > sum(
        row.class_id == majority_class for row in test
    )


def test_class_classifier_reads_text_files_and_rejects_label_as_feature(
    spark, tmp_path
):
    lines = [
        make_delivery_line(recclass=name, fall=fall)
        for name, fall in [("A", "Fell"), ("B", "Found"), ("C", "")] * 30
    ]
    (tmp_path / "records.txt").write_text("\n".join(lines))
    (tmp_path / "classes.txt").write_text("A,40\nB,-7\n")
    paths = f"{tmp_path}/records.txt", f"{tmp_path}/classes.txt"
    report = classifiers.class_classifier(spark, *paths, features=["fall"])
    assert (report.train_size + report.test_size, report.labels, report.accuracy) == (
        60,
        2,
        1.0,
    )
    with pytest.raises(ValueError):
        classifiers.class_classifier(spark, *paths, features=["fall", "recclass"])


def test_vector_classifiers_accept_empty_tables(spark, empty_dir):
    assert queries.class_classifier(spark, empty_dir).count() == 0
    assert_rows_equal(
        queries.region_classifier(spark, empty_dir).select(
            "n", "test_rows", "accuracy"
        ),
        [(0, 0, None)] * 8,
    )


def test_choose_smoothing_logs_best_value(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "findspot"):
        classifiers.choose_smoothing(
            spark, table_path(small_dir, "specimens"), [0.1, 1e6], folds=2
        )
    assert "Smoothing 0.1 is best" in caplog.text


def test_extend_dictionary_is_idempotent(spark, tmp_path):
    (tmp_path / "classes.txt").write_text("B,3\nB,9\ntype,id\n")
    catalog = write_parquet(
        tmp_path / "c.parquet",
        [{"recclass": name} for name in ["b", "B", "A", "", None]],
    )
    target = str(tmp_path / "dictionary")
    dictionaries.import_dictionary(spark, f"{tmp_path}/classes.txt", target)
    assert_rows_equal(
        Store(spark, target).read("skipped_lines").select("line"), [("type,id",)]
    )
    for _ in range(2):
        extended = dictionaries.extend_dictionary(spark, catalog, target)
        assert_rows_equal(extended, [("B", 3, False), ("A", 10, True), ("b", 11, True)])
