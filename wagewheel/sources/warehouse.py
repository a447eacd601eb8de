"""Read and write the warehouse's Parquet tables.

Readers see the latest publication. A run writes new folders alongside the existing ones and
publishes them together, so table updates are atomic. Stored files are never modified or deleted.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wagewheel.operators.grouping import union_by_name, summarize
from wagewheel.operators.ordering import add_sequential_ids
from wagewheel.operators.screening import REJECTION_COLUMN, ConstraintViolation
from wagewheel.schema import LANDED_TABLES, SINGLE_PARTITION, WAREHOUSE_TABLES, Table
from wagewheel.session import new_scratch_folder, run_concurrently
from wagewheel.sources.files import Folder
from wagewheel.sources.publications import (
    PUBLISHED_FOLDER,
    Publication,
    WarehouseBusy,
    heartbeat,
    is_writer_alive,
    get_latest_publication,
    publish_next,
    unique_name,
)

log = logging.getLogger(__name__)

SMALL_FOLDER_BYTES = 128 << 20
# Most of the data is random IDs, which Spark's default codec does not compress.
CODEC = "zstd"
QUARANTINE = "quarantine"
REJECTED_ROW_TYPE = (
    "struct<run: string, table_name: string, reason: string, content: string>"
)
QUARANTINE_SCHEMA = f"{REJECTION_COLUMN} {REJECTED_ROW_TYPE}"
LOAD_LOG_TYPE = (
    "struct<run: string, table_name: string, row_count: bigint, rejected_count: bigint>"
)


class Tables:
    """A point-in-time snapshot of the tables."""

    def __init__(self, spark: SparkSession, folder: Folder, state: Publication):
        self.spark = spark
        self.folder = folder
        self.state = state

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders, or an empty list if no job has written it yet."""
        if table in LANDED_TABLES and table.name not in self.state.tables:
            raise FileNotFoundError(
                f"{table.name} is an input and isn't kept in a warehouse"
            )
        return self.state.tables.get(table.name, [])

    def addresses(self, tables: Collection[Table]) -> dict[str, list[str]]:
        return {
            table.name: list(map(self.folder.url, self.folders(table)))
            for table in tables
        }

    def parts(self, table: Table) -> list[str] | None:
        """Return the sorted partition values, or ``None`` if any external data is unpartitioned."""
        partitions = {_parse_partition_value(path) for path in self.folders(table)}
        return None if None in partitions else sorted(partitions)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if partitions is None:
            return self.read_folders(table.schema, self.folders(table))
        paths = [
            path
            for path in self.folders(table)
            if _parse_partition_value(path) in (None, *partitions)
        ]
        df = self.read_folders(table.schema, paths)
        return (
            df.filter(_partition_filter(table, partitions))
            if self.parts(table) is None
            else df
        )

    def read_folders(self, schema: str, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        return self.spark.read.schema(schema).parquet(*map(self.folder.url, paths))

    def quarantine(self, since: Tables | None = None) -> DataFrame:
        """Return the quarantined rows, each with its run, table, reason and JSON content."""
        folders = set(self.state.quarantine).difference(
            since.state.quarantine if since else ()
        )
        rejected_df = self.read_folders(QUARANTINE_SCHEMA, folders)
        return rejected_df.select(f"{REJECTION_COLUMN}.*").distinct()

    def rejected(self, folders: Collection[str], schema: str) -> DataFrame:
        """Parse the columns in ``schema`` from the rows in the given quarantine folders."""
        rejected_df = self.read_folders(QUARANTINE_SCHEMA, folders)
        return rejected_df.selectExpr(
            f"inline(array(from_json({REJECTION_COLUMN}.content, '{schema}')))"
        )

    def preferring(self, table: Table, name: str) -> Tables:
        """Return a snapshot in which ``NAME.parquet``, if it exists, overrides ``table``."""
        if not self.folder.exists(override_path := f"{name}.parquet"):
            return self
        table_paths = self.state.tables | {table.name: [self.folder.url(override_path)]}
        return Tables(self.spark, self.folder, replace(self.state, tables=table_paths))

    def export_path(self, name: str) -> str:
        return self.folder.url(self.state.exports[name])


@dataclass(frozen=True)
class LoadResult:
    """The output folders and row counts of a single write."""

    run: Run
    table: Table
    folders: list[str]
    quarantine: list[str]
    row_count: int
    rejected_count: int

    @property
    def parts(self) -> list[str]:
        return [_parse_partition_value(path) for path in self.folders]

    def read(self) -> DataFrame:
        return self.run.read_folders(self.table.schema, self.folders)


class Run(Tables):
    """The warehouse's single writer. It reads its own writes; others see them after ``publish``.

    Different tables may be written from different threads.
    """

    def __init__(self, tables: Tables, label: str, strict: bool):
        super().__init__(tables.spark, tables.folder, tables.state)
        self.label = label
        self.strict = strict
        self._offences: Counter[str] | None = None
        self._published = repr(self.state)

    def last_id(self, table: Table) -> int:
        """Return the highest surrogate key the table has ever had, or 0."""
        if table.name not in self.state.last_ids:
            max_id = (
                self.folders(table) and self.read(table).agg(F.max("id")).first()[0]
            )
            self.state.last_ids[table.name] = max(max_id or 0, 0)
        return self.state.last_ids[table.name]

    def numbered(self, table: Table, df: DataFrame) -> DataFrame:
        """Assign surrogate keys to rows without an ``id``. Each row consumes at most one key."""
        new_id_expr = f"{self.last_id(table)}L + _number"
        id_expr = f"coalesce(id, {new_id_expr})" if "id" in df.columns else new_id_expr
        return (
            add_sequential_ids(df, "_number")
            .withColumn("id", F.expr(id_expr))
            .drop("_number")
        )

    def offended(self, table: Table, violation_counts: Mapping[str, int]) -> None:
        """Raise on any rule violations, or record their counts inside ``gathering_offences``."""
        if violation_counts and self._offences is None:
            raise ConstraintViolation.of(table.name, violation_counts)
        if violation_counts:
            self._offences.update(violation_counts)

    @contextmanager
    def gathering_offences(self) -> Iterator[Counter[str]]:
        """Within this context, a strict run quarantines and counts violations without raising."""
        self._offences = Counter()
        try:
            yield self._offences
        finally:
            self._offences = None

    def append(self, table: Table, df: DataFrame) -> LoadResult:
        load = self._write(table, df)
        self.state.tables[table.name] = self.folders(table) + load.folders
        return load

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> LoadResult:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        retained_paths = []
        if partitions is not None:
            retained_paths = [
                path
                for path in self.folders(table)
                if _parse_partition_value(path) not in (None, *partitions)
            ]
            if unpartitioned_paths := [
                path
                for path in self.folders(table)
                if _parse_partition_value(path) is None
            ]:
                retained_df = self.read_folders(
                    table.schema, unpartitioned_paths
                ).filter(~_partition_filter(table, partitions))
                df = union_by_name(df, retained_df)
        load = self._write(table, df)
        self.state.tables[table.name] = retained_paths + load.folders
        return load

    def compact(self, table: Table, threshold_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact the small folders left by appends, in partitions that have more than one.

        Only folders that every incremental reader has processed are compacted, and the output is
        marked as processed, so no reader needs a full refresh.
        """
        bookmarks = self.state.bookmarks.get(table.name, {}).values()
        processed_per_reader = [
            bookmark["folders"] for bookmark in bookmarks if bookmark
        ]
        eligible_paths = set(self.folders(table)).intersection(*processed_per_reader)
        small_paths = [
            path
            for path in filter(_parse_partition_value, eligible_paths)
            if self.folder.size(path) < threshold_bytes
        ]
        count_by_partition = Counter(map(_parse_partition_value, small_paths))
        if paths_to_compact := {
            path
            for path in small_paths
            if count_by_partition[_parse_partition_value(path)] > 1
        }:
            load = self._write(
                table,
                self.read_folders(table.schema, paths_to_compact).hint("rebalance"),
            )
            for folders in (self.folders(table), *processed_per_reader):
                folders[:] = [
                    path for path in folders if path not in paths_to_compact
                ] + load.folders

    def compact_quarantine(
        self, table: Table, threshold_bytes: int = SMALL_FOLDER_BYTES
    ) -> None:
        """Compact the small quarantine folders that micro-batches leave for ``table``."""
        table_prefix = f"{table.layer}/{table.name}/"
        quarantine_paths = [
            path for path in self.state.quarantine if path.startswith(table_prefix)
        ]
        small_paths = {
            path
            for path in quarantine_paths
            if self.folder.size(path) < threshold_bytes
        }
        if len(small_paths) > 1:
            target = f"{table_prefix}{unique_name()}/part={QUARANTINE}"
            rejected_df = self.read_folders(QUARANTINE_SCHEMA, small_paths)
            rejected_df.hint("rebalance").write.parquet(
                self.folder.url(target), compression=CODEC
            )
            self.state.quarantine = [
                path for path in self.state.quarantine if path not in small_paths
            ]
            self.state.quarantine.append(target)

    def export(self, name: str, writer: DataFrameWriter) -> str:
        """Write an export in any format, superseding the previous one, and return its URL."""
        target = f"exports/{name}/{unique_name()}"
        writer.save(self.folder.url(target))
        self.state.exports[name] = target
        log.info("%s: exported %s", self.label, self.export_path(name))
        return self.export_path(name)

    def report(self, name: str, metrics: dict[str, float | None]) -> None:
        """Log run metrics and record them for publication with the run's tables."""
        log.info("%s: %s %s", self.label, name, metrics)
        self.state.reports[name] = metrics

    def publish(self) -> None:
        if repr(self.state) != self._published:
            publish_next(self.folder, self.state)
            self._published = repr(self.state)

    def _write(self, table: Table, df: DataFrame) -> LoadResult:
        """Write valid rows, quarantine rejected rows and count both in a single pass."""
        has_id = "id" in table.columns
        observation = Observation()
        output_df = self._filed(table, df)
        if table.part != SINGLE_PARTITION:
            # Rebalance so that each task doesn't write a small file to every monthly partition.
            output_df = output_df.hint("rebalance", "part")
        output_df = output_df.observe(
            observation,
            F.expr(f"count_if(part != '{QUARANTINE}') AS row_count"),
            F.expr(f"count_if(part = '{QUARANTINE}') AS rejected_count"),
            F.expr(f"max({'id' if has_id else 0}) AS last_id"),
        )
        target = f"{table.layer}/{table.name}/{unique_name()}"
        output_df.write.partitionBy("part").parquet(
            self.folder.url(target), compression=CODEC
        )
        counts = dict(observation.get)
        last_id = counts.pop("last_id") or 0

        written_paths = [f"{target}/{name}" for name in self.folder.names(target)]
        data_paths = [
            path
            for path in written_paths
            if _parse_partition_value(path) not in (None, QUARANTINE)
        ]
        quarantine_paths = [
            path for path in written_paths if _parse_partition_value(path) == QUARANTINE
        ]
        if quarantine_paths and self.strict:
            log.info(
                "%s: the offenders are in %s",
                self.label,
                self.folder.url(quarantine_paths[0]),
            )
            rejected_df = self.read_folders(QUARANTINE_SCHEMA, quarantine_paths)
            violation_counts_df = summarize(
                rejected_df, [f"{REJECTION_COLUMN}.reason"], "count(*)"
            )
            self.offended(table, dict(violation_counts_df.collect()))
        self.state.quarantine.extend(quarantine_paths)
        self.state.declare(table)
        if has_id:
            self.state.last_ids[table.name] = max(self.last_id(table), last_id)
        self.state.loads.append({"run": self.label, "table_name": table.name, **counts})
        log.info("%s: wrote %s %s", self.label, table.name, counts)
        return LoadResult(self, table, data_paths, quarantine_paths, **counts)

    def _filed(self, table: Table, df: DataFrame) -> DataFrame:
        cast_exprs = {
            name: f"CAST({name} AS {data_type})"
            for name, data_type in table.columns.items()
        }
        if REJECTION_COLUMN not in df.columns:
            columns = (f"{expr} AS {name}" for name, expr in cast_exprs.items())
            return df.selectExpr(*columns, f"{table.part} AS part")
        is_valid = f"{REJECTION_COLUMN} IS NULL"
        rejection_struct = f"struct(_run, '{table.name}', {REJECTION_COLUMN}.reason, {REJECTION_COLUMN}.content)"
        return df.withColumn("_run", lit(self.label)).selectExpr(
            *(
                f"IF({is_valid}, {expr}, NULL) AS {name}"
                for name, expr in cast_exprs.items()
            ),
            f"IF({is_valid}, NULL, CAST({rejection_struct} AS {REJECTED_ROW_TYPE})) AS {REJECTION_COLUMN}",
            f"IF({is_valid}, {table.part}, '{QUARANTINE}') AS part",
        )


class Increment:
    """The rows appended to a table since ``reader`` last acknowledged it.

    Falls back to the full table on the first read, after the table is rewritten, and when the
    reader's ``settings`` change.
    """

    def __init__(
        self,
        run: Run,
        table: Table,
        reader: str,
        settings: object,
        afresh: bool = False,
    ):
        self._run = run
        self._table = table
        self._settings = repr(settings)
        self._bookmark = run.state.bookmarks.setdefault(table.name, {}).setdefault(
            reader, {}
        )
        same_settings = self._bookmark.get("settings") == self._settings
        processed_paths = set(self._bookmark["folders"] if same_settings else ())
        self.is_whole = (
            afresh
            or not processed_paths
            or not processed_paths.issubset(run.folders(table))
        )
        pending_paths = [
            path
            for path in run.folders(table)
            if self.is_whole or path not in processed_paths
        ]
        self.is_empty = not pending_paths
        self.rows = run.read_folders(table.schema, pending_paths)
        self._seen = () if self.is_whole else processed_paths

    def earlier_rows(self) -> DataFrame:
        """Return the table's rows that are not part of this increment."""
        return self._run.read_folders(self._table.schema, self._seen)

    def acknowledge(self) -> None:
        """Mark the table as processed, including any rows the reader has since appended itself."""
        self._bookmark.update(
            folders=list(self._run.folders(self._table)), settings=self._settings
        )


class Warehouse:
    """A warehouse under one root folder, on a file system with atomic rename."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def exists(self) -> bool:
        return get_latest_publication(self.folder) is not None

    def create(
        self, external_paths: dict[str, list[str]] | None = None, reset: bool = False
    ) -> Warehouse:
        """Declare the tables of all three layers, empty except for files in ``external_paths``."""
        state = Publication(tables=dict(external_paths or {}))
        for table in WAREHOUSE_TABLES:
            state.declare(table)
        if not self.exists():
            publish_next(self.folder, state)
        elif reset:
            with self.run("reset") as run:
                run.state = replace(
                    state, number=run.state.number, writer=run.state.writer
                )
        else:
            raise FileExistsError(
                f"{self.folder.root} holds a warehouse; reset it to start anew"
            )
        return self

    def create_as_copy(
        self, source_tables: Tables, only: Collection[Table]
    ) -> Warehouse:
        """Atomically create the warehouse with a deep copy of the tables listed in ``only``."""
        run = Run(
            Tables(self.spark, self.folder, Publication()), "take over", strict=False
        )
        for table in WAREHOUSE_TABLES:
            run.state.declare(table)
        run_concurrently(
            self.spark,
            *(partial(run.append, table, source_tables.read(table)) for table in only),
        )
        run.publish()
        return self

    def published(self) -> Tables:
        state = get_latest_publication(self.folder)
        if state is None:
            raise FileNotFoundError(f"{self.folder.root} holds no warehouse")
        return Tables(self.spark, self.folder, state)

    @contextmanager
    def run(
        self, label: str, strict: bool = False, wait: bool = False
    ) -> Iterator[Run]:
        """Acquire exclusive write access and yield a run, publishing it if the block succeeds.

        Raises ``WarehouseBusy`` if another run is writing, unless ``wait`` is set. A ``strict``
        run raises ``ConstraintViolation`` instead of quarantining invalid rows.
        """
        while True:
            tables = self.published()
            if is_writer_alive(self.folder, tables.state.writer):
                if not wait:
                    raise WarehouseBusy(f"another run is writing to {self.folder.root}")
            elif self.published().state.number == tables.state.number:
                break
        with heartbeat(self.folder) as writer:
            tables.state.writer, tables.state.loads = writer, []
            publish_next(self.folder, tables.state)
            run = Run(tables, label, strict)
            yield run
            run.publish()

    def load_log(self) -> DataFrame:
        """Return every published write with its run, table, counts and watermark at the time."""
        generation = self.published().state.generation
        schema = f"number bigint, generation string, watermark string, loads array<{LOAD_LOG_TYPE}>"
        publications_df = self.spark.read.json(
            self.folder.url(PUBLISHED_FOLDER), schema, recursiveFileLookup=True
        )
        return publications_df.filter(f"generation = '{generation}'").selectExpr(
            "number AS publication", "inline(loads)", "CAST(watermark AS timestamp_ntz)"
        )


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open a warehouse's latest published snapshot, or a folder of ``NAME.parquet`` tables."""
    folder = Folder(spark, location).existing()
    state = get_latest_publication(folder)
    if state is None:
        names = (table.name for table in (*LANDED_TABLES, *WAREHOUSE_TABLES))
        state = Publication(
            tables={name: [folder.url(f"{name}.parquet")] for name in names}
        )
    return Tables(spark, folder, state)


def output_warehouse(
    spark: SparkSession,
    root: str | None = None,
    copy_of: str | Tables | None = None,
    only: Collection[Table] = WAREHOUSE_TABLES,
) -> Warehouse:
    """Return a job's output warehouse: the one at ``root``, or a new one in scratch space.

    A new warehouse starts empty, or with the tables in ``only`` copied from ``copy_of``.
    In scratch space the copy is shallow: it references the source files and cannot modify them.
    """
    warehouse = Warehouse(spark, root or new_scratch_folder(spark, "warehouse"))
    if warehouse.exists():
        return warehouse
    if copy_of is None:
        return warehouse.create()
    source_tables = (
        copy_of if isinstance(copy_of, Tables) else open_tables(spark, copy_of)
    )
    if root:
        return warehouse.create_as_copy(source_tables, only)
    return warehouse.create(source_tables.addresses(only))


def _parse_partition_value(folder: str) -> str | None:
    name = folder.rpartition("/")[2]
    return name.removeprefix("part=") if name.startswith("part=") else None


def _partition_filter(table: Table, partitions: Collection[str]) -> Column:
    return F.expr(table.part).isin(list(partitions))
