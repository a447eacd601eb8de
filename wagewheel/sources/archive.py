"""Append-only JSON archive of all raw API responses, including failed ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wagewheel.schema import API_RESPONSES
from wagewheel.session import new_scratch_folder
from wagewheel.sources.files import Folder
from wagewheel.sources.warehouse import open_tables

# JSON can't hold invalid UTF-8, so a body truncated mid-character is stored as binary.
ARCHIVE_SCHEMA = (
    f"{API_RESPONSES.schema}, raw_body binary, feed_name string, run_date date"
)
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
    "maxStringLen": 2**31 - 1,
}


def read_archive(
    spark: SparkSession, folder: str, days: list[date] | None = None
) -> DataFrame:
    """Read archived responses with the landing schema, optionally filtered by run date."""
    archive_df = spark.read.options(**JSON_OPTIONS).json(folder, ARCHIVE_SCHEMA)
    if days is not None:
        archive_df = archive_df.filter(col("run_date").isin(days))
    body_expr = "coalesce(body, CAST(raw_body AS string)) AS body"
    return archive_df.selectExpr(
        "response_id", "feed", "run_ts", "http_status", body_expr
    )


def archive_responses(df: DataFrame, folder: str) -> None:
    """Append responses that are not yet archived, partitioned by feed and run date.

    Only partitions for the incoming run dates are checked for duplicates. The feed is also stored
    as a data column, because partition paths can't represent every string exactly.
    """
    spark = df.sparkSession
    if Folder(spark, folder).exists():
        run_dates = df.selectExpr("collect_set(CAST(run_ts AS date))").first()[0]
        df = df.join(read_archive(spark, folder, run_dates), "response_id", "left_anti")
    out_df = df.selectExpr(
        "* EXCEPT (body)",
        "IF(is_valid_utf8(body), body, NULL) AS body",
        "IF(is_valid_utf8(body), NULL, CAST(body AS binary)) AS raw_body",
        "feed AS feed_name",
        "CAST(run_ts AS date) AS run_date",
    )
    out_df.write.options(**JSON_OPTIONS).partitionBy("feed_name", "run_date").json(
        folder, "append"
    )


def raw_history_archive(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Archive all responses and return each archived body's size and SHA-256 for verification."""
    folder = root or new_scratch_folder(spark, "archive")
    archive_responses(open_tables(spark, source).read(API_RESPONSES), folder)
    return read_archive(spark, folder).selectExpr(
        "* EXCEPT (body)",
        "CAST(octet_length(body) AS bigint) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )
