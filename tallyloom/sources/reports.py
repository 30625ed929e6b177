"""Publish reports as sets of named tables in a single directory."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sources.files import read_csv, write_csv
from tallyloom.workspace import new_folder, run_concurrently

log = logging.getLogger(__name__)


class Report:
    """Named Parquet or CSV tables under ``folder``, which defaults to a new path in the shared directory.

    Tables are write-once: publishing to an existing table fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str = "parquet",
    ):
        if file_format not in ("parquet", "csv"):
            raise ValueError(f"Unknown report format {file_format!r}")
        self.spark = spark
        self.folder = folder or new_folder(spark, "report")
        self.file_format = file_format

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it."""
        if df.isLocal():
            df = df.coalesce(1)
        if self.file_format == "csv":
            write_csv(df, self.path(name))
        else:
            df.write.parquet(self.path(name))
        log.info("Published %s", self.path(name))
        return self.read(name, df.schema)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        jobs = [partial(self.publish, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *jobs)))

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a published table. For Parquet, only the columns in ``schema`` are read."""
        if self.file_format == "csv":
            return read_csv(self.spark, self.path(name), schema)
        return self.spark.read.schema(schema).parquet(self.path(name))
