"""Read landed files as a stream and apply each micro-batch to the warehouse exactly once."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from wagewheel.operators.grouping import summarize
from wagewheel.schema import Table
from wagewheel.sources.files import count_files
from wagewheel.sources.publications import WarehouseBusy, unique_name
from wagewheel.sources.warehouse import CODEC, Run, Warehouse, open_tables

REPLAY_BATCHES = 3
PROCESSED_MANIFEST = "_taken.json"
FILE_FINGERPRINT_EXPR = """concat_ws(' ', _metadata.file_path, _metadata.file_size,
    unix_micros(_metadata.file_modification_time))"""


def read_landing_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the table's schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def replay(
    source: str, table: Table, warehouse: Warehouse, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a stored table, splitting rows added since the last call into ``batches`` batches.

    Each call copies new source data to a numbered landing folder in ``warehouse``, with a manifest
    of the files processed so far, so an interrupted replay resumes with the same files. If a
    processed file has since been rewritten, new rows are found by diffing against the landed data.
    """
    spark = warehouse.spark
    tables = open_tables(warehouse.spark, source)
    df = tables.read(table)
    file_row_counts = (
        dict(summarize(df, [FILE_FINGERPRINT_EXPR], "count(*)").collect())
        if tables.folders(table)
        else {}
    )
    with warehouse.run(f"land {table.name}", wait=True) as run:
        folder = run.folder
        landing_path = f"streams/{run.state.generation}/landed_{table.name}"
        load_dirs = [name for name in folder.names(landing_path) if name.isdigit()]
        processed_files = set(
            json.loads(
                folder.read(f"{landing_path}/{load_dirs[-1]}/{PROCESSED_MANIFEST}")
            )
            if load_dirs
            else ()
        )
        landing_glob = folder.url(f"{landing_path}/[0-9]*")
        if processed_files != file_row_counts.keys() or not load_dirs:
            if processed_files - file_row_counts.keys():
                df = df.exceptAll(run.read_folders(table.schema, [landing_glob]))
            elif processed_files:
                df = df.filter(~expr(FILE_FINGERPRINT_EXPR).isin(processed_files))
            rows_per_batch = math.ceil(
                sum(
                    file_row_counts[file]
                    for file in file_row_counts.keys() - processed_files
                )
                / batches
            )
            temp_path = f"{landing_path}/draft-{unique_name()}"
            writer = df.write.option("maxRecordsPerFile", rows_per_batch)
            writer.parquet(folder.url(temp_path), compression=CODEC)
            folder.write(
                f"{temp_path}/{PROCESSED_MANIFEST}", json.dumps(sorted(file_row_counts))
            )
            load_dirs.append(f"{len(load_dirs):08d}")
            if not folder.rename(temp_path, f"{landing_path}/{load_dirs[-1]}"):
                raise WarehouseBusy(
                    f"another replay has landed files in {folder.url(landing_path)}"
                )
    latest_load_df = run.read_folders(table.schema, [f"{landing_path}/{load_dirs[-1]}"])
    return read_landing_stream(
        spark, table, landing_glob, math.ceil(count_files(latest_load_df) / batches)
    )


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Run, DataFrame], object],
) -> DataStreamWriter:
    """Build an unstarted writer that calls ``process_batch`` for each batch in a separate run.

    A batch's writes and its ID are published atomically, so readers never see a partial batch and
    a published batch that Spark retries is skipped. The stream waits while another run is writing.
    """
    progress_key = f"stream {name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        with warehouse.run(f"{name} batch {batch_id}", wait=True) as run:
            if run.state.progress.get(progress_key, -1) < batch_id:
                process_batch(run, batch)
                run.state.progress[progress_key] = batch_id

    checkpoint_path = warehouse.folder.url(
        f"streams/{warehouse.published().state.generation}/{name}"
    )
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch_once)


def process_available(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
