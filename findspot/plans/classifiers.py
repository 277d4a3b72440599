"""Queries that prepare features and train, apply and evaluate Naive Bayes models."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.functions.geo import WORLD_REGIONS, has_valid_point, world_region
from findspot.jobs import classifiers
from findspot.operators import evaluation, features
from findspot.operators.counts import count_by_world_region
from findspot.operators.quality import location_points
from findspot.operators.term_bayes import TermModel
from findspot.plans import sql_parts as sql
from findspot.sources.local import create_small_dataframe
from findspot.sources.scratch import scratch_path
from findspot.sources.tables import read_table, table_path

_CLASS_TERMS = sql.terms("nametype", "fall", "year", "cell")
_CLASSIFIED = f"SELECT id, recclass AS label, {_CLASS_TERMS} AS terms FROM specimens WHERE {sql.HAS_CLASS}"
_PLACED = f"""
    SELECT id, {sql.HOME_REGION} AS label, {sql.terms("recclass", "fall", "year")} AS terms
    FROM specimens WHERE {sql.HAS_POINT}
"""


def _holdout_sql(
    examples_sql: str, train_predicate: str, smoothing: float = 1.0
) -> str:
    return sql.bayes_predictions(
        f"{examples_sql} AND {train_predicate}",
        f"{examples_sql} AND NOT {train_predicate}",
        smoothing,
    )


_CLASS_HOLDOUT = _holdout_sql(_CLASSIFIED, "(id % 10 + 10) % 10 < 7")


def _trained_model(spark: SparkSession, data_dir: str) -> str:
    model_path = scratch_path(spark, "model")
    classifiers.train_class_model(spark, table_path(data_dir, "specimens"), model_path)
    return model_path


def _predict_class_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = classifiers.build_class_examples(
        read_table(spark, data_dir, "specimens")
    )
    return evaluation.predict_holdout(examples, train_tenths=7)


def load_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid ``label,value`` lines into labelled examples with one feature."""
    return classifiers.load_examples(
        spark, table_path(data_dir, "labeled_lines")
    ).examples


LOAD_LABELED_POINTS_SQL = f"""
    SELECT line_id, {sql.parse_decimal("split_part(line, ',', 1)")} AS label,
           {sql.parse_decimal("split_part(line, ',', 2)")} AS feature
    FROM labeled_lines WHERE label IS NOT NULL AND feature IS NOT NULL
"""


def features_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble an MLlib vector ``[lat, lon]`` from each valid location string and explode it by ``position``."""
    vectors = features.with_vector(
        location_points(read_table(spark, data_dir, "specimens")), ["lat", "lon"]
    )
    return vectors.select(
        "entry_id", F.posexplode(vector_to_array("features")).alias("position", "value")
    )


FEATURES_ASSEMBLE_SQL = f"""
    SELECT entry_id, unnest([0, 1]) AS position, unnest([p.lat, p.lon]) AS value
    FROM (SELECT entry_id, {sql.parse_point("location")} AS p FROM specimens) WHERE p IS NOT NULL
"""


def features_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build region classifier examples, with the world region as the label and its entry count as the feature."""
    region_counts = count_by_world_region(read_table(spark, data_dir, "specimens"))
    examples = features.labeled_examples(region_counts, "region", ["n_shared"])
    return examples.select("label", vector_to_array("features")[0].alias("feature"))


FEATURES_LABELED_SQL = f"""
    SELECT region::DOUBLE AS label, count(id)::DOUBLE AS feature
    FROM {sql.WORLD_REGIONS} LEFT JOIN specimens ON {sql.IN_WORLD_REGION} GROUP BY region
"""


def hash_record_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each entry's field values into a count vector of size 500 and return the bucket of each field."""
    return features.explain_hashing(read_table(spark, data_dir, "specimens"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic 60/40 and 70/30 train/test splits, keeping each specimen's entries together."""
    split_columns = (
        features.assign_split("id", percent / 100).alias(f"part_{percent}")
        for percent in (60, 70)
    )
    return read_table(spark, data_dir, "specimens").select(
        "entry_id", "id", *split_columns
    )


def region_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the entry counts of a subset of world regions and evaluate on the labelled lines."""
    catalog_path = table_path(data_dir, "specimens")
    test_path = table_path(data_dir, "labeled_lines")
    report = classifiers.region_classifier(spark, catalog_path, test_path)
    int_columns = {name: F.col(name).cast("int") for name in ("region", "predicted")}
    return report.details.withColumns(
        {**int_columns, "accuracy": F.lit(report.accuracy).cast("double")}
    )


def region_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region model's prediction and the true label for each labelled line."""
    catalog_path = table_path(data_dir, "specimens")
    test_path = table_path(data_dir, "labeled_lines")
    predictions = classifiers.region_classifier(
        spark, catalog_path, test_path
    ).predictions
    predicted = F.col("predicted")
    return predictions.withColumns(
        {"predicted": predicted.cast("int"), "correct": F.col("label") == predicted}
    )


def class_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the hashed fields of 70% of the input lines and predict class ids for the rest."""
    source_path = table_path(data_dir, "specimen_lines")
    dictionary_path = table_path(data_dir, "class_lines")
    return classifiers.class_classifier(spark, source_path, dictionary_path).details


def nb_train_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class model on the whole catalogue, save it and return its parameters."""
    return (
        TermModel.load(spark, _trained_model(spark, data_dir))
        .parameters()
        .withColumnRenamed("label", "recclass")
    )


NB_TRAIN_PARAMETERS_SQL = f"""
    SELECT label AS recclass, term, log_prior, log_theta FROM {sql.bayes_parameters(_CLASSIFIED)} WHERE term IS NOT NULL
"""


def nb_classify_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for each unclassified entry using a model trained on the classified entries."""
    return classifiers.classify_unclassified(
        spark, table_path(data_dir, "specimens"), _trained_model(spark, data_dir)
    )


_UNCLASSIFIED = f"SELECT entry_id, {_CLASS_TERMS} AS terms FROM specimens WHERE coalesce(recclass, '') = ''"
NB_CLASSIFY_UNCLASSIFIED_SQL = f"""
    SELECT entry_id, predicted, probability FROM {sql.bayes_predictions(_CLASSIFIED, _UNCLASSIFIED)}
"""


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class model's accuracy on a 30% holdout."""
    return evaluation.accuracy(_predict_class_holdout(spark, data_dir), weight="n")


_ACCURACY = "count(*) AS total, count(*) FILTER (label = predicted) AS correct, correct / nullif(total, 0) AS accuracy"
CLASSIFIER_ACCURACY_SQL = f"SELECT {_ACCURACY} FROM {_CLASS_HOLDOUT}"


def nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class model's confusion matrix on a 30% holdout."""
    predictions = _predict_class_holdout(spark, data_dir).filter(
        F.col("predicted").isNotNull()
    )
    return evaluation.confusion_matrix(predictions, weight="n").withColumnRenamed(
        "label", "recclass"
    )


NB_CONFUSION_MATRIX_SQL = f"""
    SELECT *, sum(n * (recclass = predicted)::INT) OVER () / sum(n) OVER () AS accuracy
    FROM (SELECT label AS recclass, predicted, count(*) AS n FROM {_CLASS_HOLDOUT} GROUP BY ALL)
    WHERE predicted IS NOT NULL
"""


def nb_cross_validate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the smoothing values 0.1, 1 and 10 for the class model by five-fold cross-validation."""
    return classifiers.choose_smoothing(spark, table_path(data_dir, "specimens"))


NB_CROSS_VALIDATE_SMOOTHING_SQL = " UNION ALL ".join(
    f"""SELECT {smoothing}::DOUBLE AS smoothing, {fold} AS fold, {_ACCURACY}
        FROM {_holdout_sql(_CLASSIFIED, f"(id % 5 + 5) % 5 <> {fold}", smoothing)}"""
    for smoothing in (0.1, 1.0, 10.0)
    for fold in range(5)
)


def nb_region_from_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict world region from class, fall and year, and return per-region precision and recall on a 40% holdout."""
    region_label = world_region(F.col("lat"), F.col("lon")).alias("label")
    geolocated_entries = read_table(spark, data_dir, "specimens").filter(
        has_valid_point()
    )
    examples = geolocated_entries.select(
        "id", region_label, features.terms(["recclass", "fall", "year"])
    )
    regions = create_small_dataframe(
        spark, [(region_id,) for region_id in WORLD_REGIONS], "label int"
    )
    metrics = evaluation.precision_and_recall(
        evaluation.predict_holdout(examples, train_tenths=6), regions, weight="n"
    )
    return metrics.withColumnRenamed("label", "region")


NB_REGION_FROM_ATTRIBUTES_SQL = f"""
    SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(actual, 0) AS recall
    FROM (
        SELECT region, count(*) FILTER (label = region) AS actual, count(*) FILTER (t.predicted = region) AS predicted,
               count(*) FILTER (label = t.predicted) AS correct
        FROM {sql.WORLD_REGIONS}
        LEFT JOIN {_holdout_sql(_PLACED, "(id % 10 + 10) % 10 < 6")} AS t ON region IN (label, t.predicted)
        GROUP BY region
    )
"""
