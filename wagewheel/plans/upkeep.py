"""Warehouse initialization and orphan file detection."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from wagewheel.operators.grouping import union_by_name
from wagewheel.schema import WAREHOUSE_TABLES, Table
from wagewheel.session import new_scratch_folder, run_concurrently
from wagewheel.sources.warehouse import Tables, Warehouse, open_tables


class SchemaMismatch(ValueError):
    """Raised when a table's files don't match its declared schema."""


def check_schema(tables: Tables, table: Table) -> None:
    paths = tables.addresses([table])[table.name]
    actual_schema = (
        dict(tables.spark.read.parquet(*paths).dtypes) if paths else table.columns
    )
    if actual_schema != table.columns:
        raise SchemaMismatch(
            f"{table.name} has {actual_schema}, but is declared as {table.columns}"
        )


def bootstrap_warehouse(
    source_tables: Tables, warehouse: Warehouse, reset: bool = False
) -> None:
    """Create the warehouse and copy the source tables into it, preserving rows and ids.

    Nothing is created unless all schemas match, and the tables are published atomically.
    """
    spark = warehouse.spark
    run_concurrently(
        spark,
        *(partial(check_schema, source_tables, table) for table in WAREHOUSE_TABLES),
    )
    with warehouse.create(reset=reset).run("take over") as run:
        copy_tasks = (
            partial(run.append, table, source_tables.read(table))
            for table in WAREHOUSE_TABLES
        )
        run_concurrently(spark, *copy_tasks)


def describe_tables(tables: Tables) -> DataFrame:
    """Return each table's layer, columns, row count and maximum surrogate key."""
    return union_by_name(
        *(
            tables.read(table).selectExpr(
                f"'{table.name}' AS table_name",
                f"'{table.layer}' AS layer",
                f"'{','.join(table.columns)}' AS column_names",
                "count(*) AS row_count",
                f"CAST({'max(id)' if 'id' in table.columns else 'NULL'} AS bigint) AS max_id",
            )
            for table in WAREHOUSE_TABLES
        )
    )


def find_unused_folders(tables: Tables) -> list[str]:
    """List partition folders that were superseded or left behind by an interrupted run.

    The library never deletes them. They are safe to delete manually once no run is writing and no
    reader or copy of the warehouse still references an older publication.
    """
    referenced_paths = {
        *tables.state.quarantine,
        *chain.from_iterable(tables.state.tables.values()),
    }
    paths = sorted({table.layer for table in WAREHOUSE_TABLES})
    for _ in ("table", "write", "part"):
        paths = [
            f"{path}/{child}" for path in paths for child in tables.folder.names(path)
        ]
    return [
        tables.folder.url(path)
        for path in paths
        if "/part=" in path and path not in referenced_paths
    ]


def warehouse_init(
    spark: SparkSession, source: str, root: str | None = None, reset: bool = False
) -> DataFrame:
    """Create the three-layer warehouse, import the existing tables and return their summary."""
    warehouse = Warehouse(spark, root or new_scratch_folder(spark, "warehouse"))
    bootstrap_warehouse(open_tables(spark, source), warehouse, reset)
    return describe_tables(warehouse.published())
