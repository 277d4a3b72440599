"""Feature engineering and deterministic train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions.geo import has_valid_point
from findspot.schemas import RECORD_FIELDS

SEED = 11
HASH_BUCKETS = 500

# Exclude recclass because it is the classifiers' target.
HASHED_FIELDS = tuple(name for name in RECORD_FIELDS if name != "recclass")

_CELL_DEGREES = 10


def with_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble numeric columns into an MLlib ``features`` vector, dropping rows where any is null or NaN."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features", handleInvalid="skip"
    ).transform(df)


def labeled_examples(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Add the numeric ``label`` and the ``features`` vector that MLlib classifiers expect."""
    return with_vector(
        df.withColumn("label", F.col(label_col).cast("double")), feature_cols
    )


def _hash_field(field: str) -> Column:
    """Hash a value of any type to a bigint, avoiding a cast to string. Nulls stay null."""
    return F.when(F.col(field).isNotNull(), F.xxhash64(field))


def with_hashed_vector(
    df: DataFrame, fields: Sequence[str] = HASHED_FIELDS, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Add ``features``, a sparse vector that counts the row's non-null values per hash bucket."""
    hashed_df = df.withColumn(
        "_values", F.array_compact(F.array(*map(_hash_field, fields)))
    )
    return (
        HashingTF(inputCol="_values", outputCol="features", numFeatures=buckets)
        .transform(hashed_df)
        .drop("_values")
    )


def explain_hashing(
    entries: DataFrame,
    fields: Sequence[str] = HASHED_FIELDS,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Return the hash ``bucket`` of each entry's non-null fields and its ``frequency`` in the entry's vector."""

    def hash_to_bucket(field: str) -> Column:
        # HashingTF and Spark SQL apply the same Murmur3 hash to a bigint.
        return F.when(
            F.col(field).isNotNull(), F.pmod(F.hash(_hash_field(field)), buckets)
        ).alias(field)

    def build_struct_sql(field: str) -> str:
        """Build the SQL for a field's output struct. Counting fields in the same bucket avoids building a vector."""
        frequency_sql = " + ".join(f"int(`{field}` <=> `{other}`)" for other in fields)
        return f"struct('{field}' AS field, `{field}` AS bucket, {frequency_sql} AS frequency)"

    hashed_df = entries.select("entry_id", *map(hash_to_bucket, fields))
    exploded_df = hashed_df.selectExpr(
        "entry_id", f"inline(array({', '.join(map(build_struct_sql, fields))}))"
    )
    return exploded_df.filter(F.col("bucket").isNotNull())


def terms(names: Sequence[str]) -> Column:
    """Build a ``terms`` array of tokens such as ``fall=Fell`` and ``year=1990``, with null for missing values.

    Each name is a column name, or ``cell`` for the point's ten-degree grid cell, as in ``cell=-8:14``.
    """
    lat_index, lon_index = (
        F.floor(F.col(axis) / _CELL_DEGREES) for axis in ("lat", "lon")
    )
    cell = F.when(has_valid_point(), F.concat_ws(":", lat_index, lon_index))
    values = {
        name: cell if name == "cell" else F.col(name).cast("string") for name in names
    }
    return F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in values.items())
    ).alias("terms")


def deterministic_random(key: Column | str, seed: int = SEED) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the seed and the key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def assign_split(key: str, train_share: float, seed: int = SEED) -> Column:
    """Assign each row to ``train`` or ``test``. Rows with the same key get the same split.

    Unlike ``randomSplit``, the assignment is independent of row order, partitioning and task retries.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie in 0..1, not {train_share}")
    return F.when(deterministic_random(key, seed) < train_share, "train").otherwise(
        "test"
    )


def split(
    df: DataFrame, key: str, train_share: float, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test sets, with each row in exactly one of them."""
    split_col = assign_split(key, train_share, seed)
    return df.filter(split_col == "train"), df.filter(split_col == "test")
