"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from findspot.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.findspot.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20

ROWS_PER_SALT = 500_000
_KEY_HASH_BUCKETS = 1 << 22


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def _bytes_in_memory(value: Column, data_type: DataType) -> Column:
    word_size = F.lit(8).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(word_size + F.octet_length(value), word_size)
    if isinstance(data_type, StructType):
        return reduce(
            add,
            (
                _bytes_in_memory(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            word_size,
            lambda acc, item: acc + _bytes_in_memory(item, data_type.elementType),
        )
        return F.coalesce(total, word_size)
    if isinstance(data_type, MapType | VariantType | UserDefinedType):
        return _bytes_in_memory(value.cast("string"), StringType())
    return word_size


def measure_size_bytes(table: DataFrame) -> int:
    """Measure a table's data size in bytes. The optimiser's estimate ignores compression and exploded rows."""
    return (
        table.agg(F.sum(_bytes_in_memory(F.struct("*"), table.schema))).first()[0] or 0
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's measured size is within the broadcast limit."""
    return measure_size_bytes(table) <= broadcast_limit(table.sparkSession)


class Lookup:
    """A lookup ``table`` with few rows per key, for joining to DataFrames with skewed keys.

    The table is scanned once to measure its size, so it should be cheap to read. Small tables are broadcast and
    larger ones use :func:`salted_join`. The scan is skipped if ``no_larger_than`` is a small lookup.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], no_larger_than: Lookup | None = None
    ):
        self.table, self.on = table, list(on)
        self.is_small = (
            no_larger_than is not None and no_larger_than.is_small
        ) or fits_broadcast(table)

    def join(
        self, df: DataFrame, how: str = "inner", *, spread_by: Sequence[str]
    ) -> DataFrame:
        """Join ``df`` to the lookup table. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.on, how)
        return salted_join(df, self.table, self.on, how, spread_by=spread_by)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use :class:`Lookup`."""
    return Lookup(table, on).join(df, how, spread_by=spread_by)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df`` in proportion to its row count.

    ``spread_by`` names columns that vary within a key. Hashing them gives a salt that is
    deterministic across task retries. Rows of ``table`` are replicated only for hot keys.

    Keys are counted in a fixed number of hash buckets. This bounds the size of the hot-key broadcast
    without missing any hot key: a rare key that collides with one is simply salted too.
    """
    keys = list(on)
    bucket = F.pmod(
        F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys)),
        F.lit(_KEY_HASH_BUCKETS),
    )
    hot_buckets = df.groupBy(bucket.alias("_slot")).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_buckets = F.broadcast(
        materialize(hot_buckets.filter("_salts > 1"), "frequent-keys")
    )
    if hot_buckets.isEmpty():
        return df.join(table.hint("merge"), keys, how)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side_df.withColumn("_slot", bucket).join(
            hot_buckets, "_slot", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_slot", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
