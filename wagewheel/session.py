"""Spark session setup, shared scratch storage, and concurrent execution of independent steps."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from wagewheel.sources.files import Folder

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Backfills and streams repeat a few hundred small plans. These three settings let Spark
    # compile each plan once and build it without recording Python call sites.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("wagewheel").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        current_dir = context.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            Folder(spark, configured_dir).root
        ):
            context.setCheckpointDir(configured_dir)
        elif not current_dir:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="wagewheel-"))
        return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    package_dir = Path(__file__).parent
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, new_scratch_folder(spark, "code"))
        folder.write("wagewheel-package.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(folder.url("wagewheel-package.zip"))
        _contexts_with_package.add(spark.sparkContext)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder, for lookup tables and iteration state.

    Spark knows a Parquet table's actual size when it plans a join. A checkpoint inherits an
    estimate instead, which joins in a loop multiply on every iteration until planning stalls.
    """
    folder = new_scratch_folder(rows.sparkSession, "state")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint_with_metrics(
    rows: DataFrame,
    *aggregates: str,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``keep`` and compute the aliased SQL ``aggregates`` in one pass."""
    observation = Observation()
    materialized_df = keep(rows.observe(observation, *map(expr, aggregates)))
    return materialized_df, observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
