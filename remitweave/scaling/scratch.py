"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without the setting. It gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="remitweave-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/remitweave-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate the DataFrame eagerly and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame by writing it to Parquet and reading it back.

    This costs slightly more than `materialize`, but enables column pruning and gives Spark the
    table size up front, so it can broadcast a small table instead of shuffling the other side.
    """
    return ScratchWorkspace(rows.sparkSession).stage("rows", rows)


def stage_with_metrics(
    rows: DataFrame, *metrics: Column, store: Callable[[DataFrame], Result] = stage
) -> tuple[Result, list]:
    """Stage the rows and return them with aggregate metrics observed during the same write."""
    observation = Observation()
    names = [f"figure_{i}" for i in range(len(metrics))]
    aliased = (metric.alias(name) for metric, name in zip(metrics, names))
    stored = store(rows.observe(observation, *aliased))
    observed = observation.get
    return stored, [observed[name] for name in names]


class ScratchWorkspace:
    """A dedicated scratch directory for a job that stages the same tables in every batch."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage rows under `name`, overwriting any table of that name in this workspace."""
        rows.write.parquet(f"{self._folder}/{name}", mode="overwrite")
        return self._spark.read.schema(rows.schema).parquet(f"{self._folder}/{name}")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
