"""Parallelism and partition sizing helpers for making full use of the cluster."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64


def repartition_across_cores(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition across all cores. Spark would run a small but expensive input as one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """A task per core, or more if that would give one over `spark.sql.files.maxPartitionBytes`.

    A lost executor then costs a few small tasks, and not its whole share of a large job.
    """
    bytes_per_task = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / bytes_per_task)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark takes the frame to be within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(df: DataFrame, *columns: str | Column) -> Column:
    """Return a salt column: the hash of `columns` modulo the number of shuffle partitions.

    An aggregate that collects the salts of each key can be exploded by them and joined back on
    key and salt. That spreads a skewed key over all tasks without replicating the rare keys.
    """
    return pmod(xxhash64(*columns), lit(get_shuffle_partitions(df))).cast("int")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently. An error is raised only after all jobs have finished."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
