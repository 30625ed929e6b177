"""A bucketed table of sparse rows that supports partial upserts without shuffling existing data."""

import math
import re
import urllib.parse
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from tallyloom.operators.patches import merge_patches
from tallyloom.sources.stores import Commit, UpsertTable
from tallyloom.workspace import input_bytes, qualified_path

BUCKET_BYTES = 128 << 20


class PartialUpsertTable(UpsertTable):
    """An ``UpsertTable`` with a non-null ``key``, where each upsert overwrites only the fields it provides.

    The base (oldest) commit holds most rows and is written as a bucketed table. On read, later patches are
    repartitioned to match its buckets and joined without shuffling the base. If ``buckets`` is not set, it is derived
    from the table size each time the base is rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int | None = None,
        max_changes: int = 16,
    ):
        super().__init__(
            spark,
            path,
            schema,
            partial(merge_patches, keys=[key], order="commit_no"),
            max_changes,
        )
        self.key = key
        self.buckets = buckets

    def new_keys(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys in ``df`` that are not in the table at the time of the call."""
        keys = df.select(self.key).distinct()
        for commit in self.live_commits()[::-1]:
            keys = self._absent(self._alongside(commit, keys), self._scan(commit))
        return keys

    def _write(self, df: DataFrame, folder: str, is_oldest: bool) -> str:
        if not is_oldest:
            return super()._write(df, folder, is_oldest)
        cores = self.spark.sparkContext.defaultParallelism
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = self.buckets or max(
            cores, min(shuffle_partitions, math.ceil(input_bytes(df) / BUCKET_BYTES))
        )
        folder = f"{folder}_in_{num_buckets}_buckets"
        with self._catalog_entry() as name:
            writer = (
                df.repartition(num_buckets, self.key)
                .write.bucketBy(num_buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(name, "parquet", path=self._location(folder))
        return folder

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits or not _bucket_count(commits[0]):
            return super()._merged(commits)
        base_commit, *patch_commits = commits
        base_df = self._scan(base_commit)
        if not patch_commits:
            return base_df
        patches = self._alongside(base_commit, super()._merged(patch_commits))
        # Unlike a full outer join, a left join unioned with the new rows preserves key partitioning downstream.
        patched = base_df.join(
            patches.select(self.key, struct("*").alias("_patch")), self.key, "left"
        )
        fields = {
            name: coalesce(col("_patch")[name], name)
            for name in self.schema.names
            if name != self.key
        }
        return (
            patched.withColumns(fields)
            .select(self.schema.names)
            .unionByName(self._absent(patches, base_df))
        )

    def _absent(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        # Use a left join and filter: Spark would push an anti join below the repartition and shuffle the existing keys.
        existing_keys = existing_df.select(self.key, lit(True).alias("_stored"))
        return (
            df.join(existing_keys, self.key, "left")
            .filter(isnull("_stored"))
            .drop("_stored")
        )

    def _alongside(self, commit: Commit, df: DataFrame) -> DataFrame:
        return (
            df.repartition(num_buckets, self.key)
            if (num_buckets := _bucket_count(commit))
            else df
        )

    def _scan(self, commit: Commit) -> DataFrame:
        if not (num_buckets := _bucket_count(commit)):
            return super()._merged([commit])
        layout = f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {num_buckets} BUCKETS"
        location = re.sub(r"['\\]", r"\\\g<0>", self._location(commit.path))
        with self._catalog_entry() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet {layout} LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _location(self, folder: str) -> str:
        return urllib.parse.unquote(qualified_path(self.spark, folder))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        """
        name = f"tallyloom_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _bucket_count(commit: Commit) -> int | None:
    match = re.search(r"_in_(\d+)_buckets$", commit.path)
    return match and int(match[1])
