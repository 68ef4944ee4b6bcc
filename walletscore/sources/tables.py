"""Readers for the workload's tables, each with an explicit schema.

Schemas are declared rather than inferred so a malformed or evolving file
fails loudly and Spark never scans data just to guess types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DUMP_FILES_SCHEMA = "file_name string, body string, landing_id bigint, landed_at timestamp"
TX_RECORDS_SCHEMA = (
    "file_name string, key_pos int, action_key string, record_pos int, record string, "
    "landing_id bigint, landed_at timestamp"
)
WEIGHT_SETS_SCHEMA = "scenario string, health double, trust double, risk double"
STORED_KNOTS_SCHEMA = "scaler_name string, feature string, knots array<double>, fitted_at timestamp"


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Small dump files as delivered: one row per file with its whole text."""
    return spark.read.schema(DUMP_FILES_SCHEMA).parquet(path)


def read_tx_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of large chunk files, landed as one row per record."""
    return spark.read.schema(TX_RECORDS_SCHEMA).parquet(path)


def read_weight_sets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WEIGHT_SETS_SCHEMA).parquet(path)


def read_stored_knots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_KNOTS_SCHEMA).parquet(path)


@dataclass(frozen=True)
class DumpDirectory:
    """One dump directory, delivered in two shapes.

    ``files`` holds small files whole (file_name, body, landing_id,
    landed_at); ``records`` holds large files split into one row per record
    (file_name, key_pos, action_key, record_pos, record, landing_id,
    landed_at). Together they are the set of files the scoring jobs read.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, dump_files_path: str, tx_records_path: str) -> "DumpDirectory":
        return cls(read_dump_files(spark, dump_files_path), read_tx_records(spark, tx_records_path))

    def where(self, condition: Column) -> "DumpDirectory":
        """Keep the files whose delivery columns (landing_id, landed_at, file_name) match."""
        return DumpDirectory(self.files.where(condition), self.records.where(condition))

    def landings(self) -> DataFrame:
        """One row per delivered file: file_name, landing_id, landed_at."""
        cols = ["file_name", "landing_id", "landed_at"]
        return self.files.select(*cols).unionByName(self.records.select(*cols).distinct())


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_dump_directory(spark: SparkSession, base_dir: str) -> DumpDirectory:
    """The dump directory from ``dump_files`` and ``tx_records`` tables under ``base_dir``."""
    return DumpDirectory.read(spark, table_path(base_dir, "dump_files"), table_path(base_dir, "tx_records"))
