"""Helpers to read corpus tables, materialize intermediate results and pass input columns through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from wagewheel.session import save

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and let Spark clean up its upstream shuffle files.

    The result survives executor loss, so an operator only needs disk space for one step at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return save(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def materialize_with_row_id(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a stable ``row_id`` that is unique even across duplicate rows."""
    return materialize(df.withColumn("row_id", monotonically_increasing_id()))


def nest_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_cols`` without name collisions."""
    return df.select(
        struct("*").alias("row"), *(v.alias(k) for k, v in extra_cols.items())
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)
