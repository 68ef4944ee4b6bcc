"""Session helpers: recommended settings, lineage cuts and the tables that a job leaves behind."""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on or benefit from. UTC keeps displayed timestamps
# equal to the stored instants; AQE re-plans joins and coalesces shuffles at
# run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "walletscore", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``; UI off."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def output_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """``output_dir``, or a new folder for this run.

    The new folder goes under the session's checkpoint directory, or under its
    warehouse directory when no checkpoint directory is configured; both are
    the cluster's shared storage.
    """
    if output_dir:
        return output_dir
    root = checkpoint_dir(spark) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "walletscore")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex}")


# What materialize() made since the innermost intermediate_tables() block began: paths and cached frames.
_made: ContextVar[list[str | DataFrame] | None] = ContextVar("made", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table in a new folder under the
    cluster's ``spark.checkpoint.dir`` and read back, so later readers (and
    retried tasks after a lost executor) see exactly these rows, get column
    pruning and real size statistics for join planning. Without a checkpoint
    folder the rows are cached on memory and disk instead, which Spark
    recomputes from lineage on loss. Inside ``intermediate_tables`` the table
    lasts until the block ends.
    """
    spark = df.sparkSession
    made = _made.get()
    root = checkpoint_dir(spark)
    if root:
        path = f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"
        if made is not None:
            made.append(path)
        # Hashes and wallet ids are hexadecimal, which zstd halves and snappy leaves as it is.
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    if made is not None:
        made.append(cached)
    return cached


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[list[str | DataFrame]]:
    """Drops, when the block ends, what ``materialize`` made inside it; nothing else is touched."""
    made: list[str | DataFrame] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)
        for item in made:
            if isinstance(item, DataFrame):
                item.unpersist()
            else:
                delete_folder(spark, item)


def delete_folder(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    at = sc._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(sc._jsc.hadoopConfiguration()).delete(at, True)


def reads_any(df: DataFrame, made: list[str | DataFrame]) -> bool:
    """Whether ``df`` still needs one of these tables."""
    if any(isinstance(item, DataFrame) for item in made):
        return True
    names = [item.rsplit("/", 1)[1] for item in made]  # unique; the paths before them may be spelled in several ways
    return any(name in file for file in df.inputFiles() for name in names)


def job(run: Callable[..., DataFrame] | None = None, *, order: tuple[str, ...] = ()) -> Callable[..., DataFrame]:
    """Marks a function (spark, ...) -> DataFrame as a job that owns its intermediate tables.

    They are deleted when it returns. A result that is still to be computed
    from them is written as a table first; ``order`` names the columns it is
    sorted by, ascending.
    """
    if run is None:
        return functools.partial(job, order=order)

    @functools.wraps(run)
    def owned(spark: SparkSession, *args, **kwargs) -> DataFrame:
        outer = _made.get()
        with intermediate_tables(spark) as made:
            result = run(spark, *args, **kwargs)
            if made and reads_any(result, made):
                token = _made.set(outer)
                try:
                    result = materialize(result)
                finally:
                    _made.reset(token)
        return result.orderBy(*order) if order else result

    return owned


def path_status(spark: SparkSession, path: str) -> str | None:
    """'file', 'folder' or None if nothing is there, in whatever store ``path`` names. Errors of the store are raised."""
    sc = spark.sparkContext
    at = sc._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(sc._jsc.hadoopConfiguration())
    if not store.exists(at):
        return None
    return "file" if store.getFileStatus(at).isFile() else "folder"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small input over all cores before CPU-heavy parsing.

    Only when the scan yields fewer partitions than the cluster has cores,
    e.g. one small file of one row group; a large input is left untouched, so
    this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
