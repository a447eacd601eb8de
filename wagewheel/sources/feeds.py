"""Decode landed restaurant, courier and delivery feed responses into typed records.

A response is *good* if its status is 200 and its body is a well-formed JSON array. Each element is
a record. A record is *valid* if it is an object whose fields, matched by exact name, all have the
declared type. Extra fields are ignored, and duplicate keys resolve to the last value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    map_concat,
    map_contains_key,
    when,
)

from wagewheel.functions import json_values
from wagewheel.operators.grouping import union_by_name, summarize
from wagewheel.schema import DELIVERY_FIELDS, LISTING_FIELDS, MONEY, TEXT, TIME
from wagewheel.session import ship_package
from wagewheel.sources.files import estimate_size_bytes
from wagewheel.sources.hard_pages import split_page

FEEDS = {
    "restaurants": LISTING_FIELDS,
    "couriers": LISTING_FIELDS,
    "deliveries": DELIVERY_FIELDS,
}
# Feeds that send a full snapshot in one response. Their records are rebalanced across tasks.
UNPAGINATED_FEEDS = ("restaurants",)
BYTES_PER_READER = 16 << 20
FIELD_PARSERS = {
    TEXT: json_values.as_text,
    TIME: json_values.as_time,
    MONEY: json_values.as_money,
    "int": json_values.as_integer,
}
# Amounts default to zero when missing but must not be null; the rating may be missing or null.
ZERO_DEFAULT_FIELDS = ("sum", "tip_sum")
NULLABLE_FIELDS = ("rate",)

IS_VALID = "record_pos >= 0 AND reason IS NULL"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses from bodies saved as ``FEED/yyyyMMddTHHmmss/ANY_NAME`` under ``folder``.

    This supports fetchers that write files rather than a response table. Each file is assigned
    HTTP status 200, so a failed request is recorded by saving its error page or message.
    The file must not be empty, because Spark skips empty files.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    pages_df = files_df.selectExpr("slice(split(path, '/'), -3, 3) AS place", "content")
    return pages_df.selectExpr(
        "xxhash64(place) AS response_id",
        "place[0] AS feed",
        r"to_timestamp_ntz(place[1], 'yyyyMMdd\'T\'HHmmss') AS run_ts",
        "200 AS http_status",
        "CAST(content AS string) AS body",
    )


def split_records(responses_df: DataFrame, *feeds: str) -> DataFrame:
    """Explode the given feeds into one row per record, with a ``fields`` map for JSON objects.

    A response without records still yields one row: a failed response has ``record_pos`` -1 and a
    ``failure``, and an empty page has a null ``record_pos``. The original payload is in the string
    column ``raw``, or otherwise in the variant column ``record``.
    """
    spark = responses_df.sparkSession
    ship_package(spark)
    # Without this, a duplicate key fails the whole page. There is no equivalent parser option.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cores = spark.sparkContext.defaultParallelism
    # Parsing costs far more than reading, so repartition input too small to occupy all cores.
    is_small = estimate_size_bytes(responses_df) < cores * BYTES_PER_READER

    def parse_feeds(feed_names: list[str]) -> DataFrame:
        pages_df = responses_df.filter(col("feed").isin(feed_names))
        return _parse_records(
            pages_df.repartition(cores, "response_id") if is_small else pages_df
        )

    record_dfs = []
    if paginated := [feed for feed in feeds if feed not in UNPAGINATED_FEEDS]:
        record_dfs.append(parse_feeds(paginated))
    if unpaginated := [feed for feed in feeds if feed in UNPAGINATED_FEEDS]:
        record_dfs.append(
            parse_feeds(unpaginated).hint("rebalance", "response_id", "record_pos")
        )
    fallback_expr = f"map_from_arrays(names, {json_values.parse_json_array('flat')})"
    fields_expr = f"IF(names IS NULL, {json_values.extract_object_fields('record')}, {fallback_expr}) AS fields"
    return union_by_name(*record_dfs).selectExpr("* EXCEPT (names, flat)", fields_expr)


def decode(
    responses_df: DataFrame, *feeds: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse and validate the ``split_records`` output for the given feeds (all by default).

    A failed response or invalid record has a ``reason``, its first invalid ``field`` if that is
    the cause, and the rejected ``content``. ``renames`` maps aliases to canonical field names; an
    alias is used only when the record lacks the canonical field.
    """
    feeds = feeds or tuple(FEEDS)
    field_types = {
        name: data_type for feed in feeds for name, data_type in FEEDS[feed].items()
    }
    feed_cases = " ".join(
        f"WHEN '{feed}' THEN {_first_invalid_field_expr(feed)}" for feed in feeds
    )
    reason_expr = """CASE WHEN record_pos IS NULL OR record_pos < 0 THEN failure
        WHEN fields IS NULL THEN 'not_object'
        WHEN field IS NULL THEN NULL
        WHEN fields[field] IS NULL THEN 'missing_field'
        WHEN is_variant_null(fields[field]) THEN 'null_field'
        ELSE 'bad_value' END"""
    content_expr = """CASE WHEN failure IS NOT NULL THEN raw
        WHEN reason IS NOT NULL THEN coalesce(raw, to_json(record), 'null') END"""
    raw_exprs = {name: f"fields['{name}']" for name in field_types}
    text_exprs = (
        f"CAST({expr} AS string) AS text_{name}" for name, expr in raw_exprs.items()
    )
    quoted_exprs = (
        f"{json_values.is_quoted(expr)} AS quoted_{name}"
        for name, expr in raw_exprs.items()
    )
    # inline() blocks predicate pushdown, which would otherwise decode each record several times.
    result_expr = f"inline(array(struct(reason, field, {content_expr} AS content, {', '.join(field_types)})))"
    df = split_records(responses_df, *feeds)
    for old, new in (renames or {}).items():
        needs_rename = map_contains_key("fields", old) & ~map_contains_key(
            "fields", new
        )
        renamed = map_concat("fields", create_map(lit(new), col("fields")[old]))
        df = df.withColumn(
            "fields", when(needs_rename, renamed).otherwise(col("fields"))
        )
    return (
        df.selectExpr("*", *text_exprs, *quoted_exprs)
        .selectExpr(
            "*",
            *(
                f"{_parse_field_expr(name, data_type)} AS {name}"
                for name, data_type in field_types.items()
            ),
        )
        .selectExpr(
            "*", f"IF(fields IS NULL, NULL, CASE feed {feed_cases} END) AS field"
        )
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr("response_id", "record_pos", "feed", "run_ts", result_expr)
    )


def select_valid_records(decoded_df: DataFrame, feed: str) -> DataFrame:
    valid_df = decoded_df.filter(f"feed = '{feed}' AND {IS_VALID}")
    return valid_df.selectExpr("response_id", "record_pos", "run_ts", *FEEDS[feed])


def summarize_run_health(decoded_df: DataFrame) -> DataFrame:
    """Return counts and a ``status`` for each feed and run. Only a ``usable`` run is complete."""
    counts_df = summarize(
        decoded_df,
        ["feed", "run_ts"],
        "count_if(coalesce(record_pos, 0) <= 0) AS response_count",
        "count_if(coalesce(record_pos, 0) = 0) AS good_count",
        "count_if(record_pos >= 0) AS record_count",
        f"count_if({IS_VALID}) AS valid_count",
    )
    status_expr = """CASE WHEN good_count = 0 THEN 'down'
        WHEN good_count < response_count THEN 'partial'
        WHEN record_count = 0 THEN 'empty'
        WHEN valid_count = 0 THEN 'unreadable'
        ELSE 'usable' END"""
    return counts_df.selectExpr("*", f"{status_expr} AS status")


def _parse_records(responses_df: DataFrame) -> DataFrame:
    """Parse pages with Spark, falling back to Python where it fails or would lose precision."""
    needs_fallback = f"records IS NULL OR body RLIKE r'{json_values.INEXACT_NUMBER}'"
    failure_expr = """CASE WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status != 200 THEN 'http_error'
        WHEN records IS NULL AND elements IS NULL THEN 'not_array' END"""
    zip_expr = """arrays_zip(IF(elements IS NULL, records, array()), coalesce(elements, array()))"""
    metadata_columns = ("response_id", "feed", "run_ts", "failure")
    return (
        responses_df.selectExpr(
            "*",
            f"IF(http_status = 200, {json_values.parse_with_checksum('body')}, NULL) AS parsed",
        )
        .selectExpr(
            "*", f"{json_values.extract_verified_array('parsed', 'body')} AS records"
        )
        .withColumn("elements", split_page(F.expr(f"IF({needs_fallback}, body, NULL)")))
        .selectExpr("*", f"{failure_expr} AS failure")
        .selectExpr("*", "IF(failure IS NULL, NULL, body) AS failed_body")
        .selectExpr(
            *metadata_columns,
            "failed_body",
            f"posexplode_outer(IF(failure IS NULL, {zip_expr}, NULL)) AS (at, sent)",
        )
        .selectExpr(
            *metadata_columns,
            "IF(failure IS NULL, at, -1) AS record_pos",
            "coalesce(failed_body, sent.`1`.content) AS raw",
            "sent.`0` AS record",
            "sent.`1`.names",
            "sent.`1`.flat",
        )
    )


def _parse_field_expr(name: str, data_type: str) -> str:
    expr = FIELD_PARSERS[data_type](f"text_{name}", f"quoted_{name}")
    return (
        f"IF(quoted_{name} IS NULL, 0, {expr})" if name in ZERO_DEFAULT_FIELDS else expr
    )


def _first_invalid_field_expr(feed: str) -> str:
    def is_invalid_expr(name: str) -> str:
        value_expected = (
            f"text_{name} IS NOT NULL" if name in NULLABLE_FIELDS else "true"
        )
        return f"{name} IS NULL AND {value_expected}"

    cases = " ".join(
        f"WHEN {is_invalid_expr(name)} THEN '{name}'" for name in FEEDS[feed]
    )
    return f"CASE {cases} END"
