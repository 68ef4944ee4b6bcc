"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.session import checkpoint_dir, materialize

#: Rows per Arrow batch sent to Python; whole texts can be long, so batches are kept small.
TEXTS_PER_BATCH = 200


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ensure_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a new local one where a session on a single machine names none."""
    if not checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="walletscore-text-"))
    return checkpoint_dir(spark)


def new_path(spark: SparkSession, name: str) -> str:
    """A path for a table of this run under the shared folder; nothing exists there yet."""
    return f"{ensure_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, safe from lost executors."""
    ensure_shared_folder(df.sparkSession)
    return materialize(df)


@cache
def ship_package(application: str) -> None:
    """Send this package to the Python workers of the running application, which may not have it installed."""
    package = Path(__file__).resolve().parents[1]
    built = shutil.make_archive(os.path.join(tempfile.mkdtemp(), package.name), "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(built)


def python_workers(spark: SparkSession) -> None:
    """Get the session ready for Python functions over whole texts: code in place, Arrow batches small."""
    ship_package(spark.sparkContext.applicationId)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > TEXTS_PER_BATCH:
        spark.conf.set(key, str(TEXTS_PER_BATCH))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside other lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in lower case: its runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_shingles(text: Column, k: int = 5) -> Column:
    """Distinct 64-bit hashes of all runs of ``k`` words; letters and digits count, case doesn't.

    A shorter text is one run of all its words; a text without words has none.
    """
    runs = let(
        words_of(text),
        lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - k + 1, F.lit(1))), lambda i: F.when(F.size(w) > 0, F.xxhash64(F.slice(w, i, k)))),
    )
    return F.coalesce(F.array_distinct(F.array_compact(runs)), F.array().cast("array<bigint>"))
