"""Spark runtime utilities: shared scratch space, checkpointing and parallelism."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from queue import Empty, SimpleQueue
from threading import Thread

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

# Starting a task costs about as much as processing this many rows.
_MIN_ROWS_PER_TASK = 10_000
ROWS_PER_TASK = 2_000_000
_EVENT_SECONDS = 20
# Up to this size, sorting or grouping in a single task is faster than setting up a shuffle.
SMALL_INPUT_BYTES = 256 << 10


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach and none takes down with it.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="loopwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/loopwatch-{purpose}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that, unlike one built from a Python list, runs no tasks."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(inline(lit(None).cast(ArrayType(row_type)))).limit(0)


def is_small_input(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `df` is small enough for a single task."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_INPUT_BYTES
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so that grouping and sorting need no shuffle."""
    return df.coalesce(1) if is_small_input(df) else df


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss and input changes."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Materialize `df` and collect aggregate `metrics` in the same pass, avoiding a separate job.

    Observed metrics arrive as a listener event, which a busy cluster may drop. On timeout, fall back to a separate job.
    """
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(df.observe(observation, *aggregates))
    metrics_queue: SimpleQueue[dict] = SimpleQueue()
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return materialized, Row(**metrics_queue.get(timeout=_EVENT_SECONDS))
    except Empty:
        return materialized, materialized.agg(*aggregates).first()


def compute_task_count(
    spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the task count for a compute-heavy stage, aiming to use all cores in full waves.

    Adaptive query execution sizes stages by shuffle bytes, which would leave most cores idle here.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(rows / _MIN_ROWS_PER_TASK),
            cores * math.ceil(rows / (cores * rows_per_task)),
        ),
    )


@contextmanager
def meanwhile(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run independent Spark actions concurrently with the `with` block, so small writes do not stall the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
        for future in futures:
            future.result()
