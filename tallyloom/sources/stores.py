"""Tables whose writes can be retried after an interruption without duplicating or losing rows.

Each table assumes a single writer at a time. Existing files are never modified or deleted.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyloom.operators.joins import lookup_join, stack
from tallyloom.sources.files import append_writer, read_csv, write_csv
from tallyloom.workspace import (
    literal_table,
    glob_paths,
    path_exists,
    rename,
    stored_bytes,
)


class AppendTable:
    """An append-only table with one row per key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def read(self, schema: str | StructType) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist yet."""
        if not path_exists(self.spark, self.path):
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def append_missing(self, df: DataFrame) -> None:
        """Append rows whose keys are not already in the table. Keys in ``df`` must be unique and non-null."""
        if path_exists(self.spark, self.path):
            existing_keys_df = self.read(df.select(self.keys).schema)
            df = lookup_join(df, existing_keys_df, self.keys, "anti").select(df.columns)
        append_writer(df).parquet(self.path)


class Commit(NamedTuple):
    """A directory containing the rows from upserts ``first`` through ``number``."""

    number: int
    first: int
    path: str


class UpsertTable:
    """A merge-on-read Parquet table whose upsert cost scales with the size of the change.

    Each upsert writes a numbered commit directory, which becomes visible once Spark writes its ``_SUCCESS`` marker.
    Reads tag the rows with ``commit_no`` and pass them to ``merge``, which returns one row per key. When there are more
    than ``max_changes`` active commits, the latest are compacted into one, leaving much larger commits untouched.
    """

    _COMPLETE = re.compile(r"(.*/(\d+)-(?:snapshot|(changes)|since(\d+))-\w+)/_SUCCESS")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_changes: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.merge = merge
        self.max_changes = max_changes
        # With a single writer, active commits can be cached to avoid listing the directory for every batch.
        self._written: list[Commit] | None = None

    def is_new(self) -> bool:
        return not self._commits()

    def superseded_folders(self) -> list[str]:
        """List directories superseded by compaction. They can be deleted once no reader is using them."""
        commits = self._commits()
        return sorted(
            commit.path for commit in set(commits) - set(_active_commits(commits))
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts."""
        return self._merged(self.live_commits())

    def live_commits(self) -> list[Commit]:
        return _active_commits(self._commits())

    def upsert(self, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df`` and return its rows as stored. It must have one row per key and may omit columns."""
        active_commits, self._written = self._written or self.live_commits(), None
        commit_no = active_commits[-1].number + 1 if active_commits else 0
        new_commit = self._commit(changes_df.to(self.schema), commit_no, commit_no)
        active_commits.append(new_commit)
        if len(active_commits) > self.max_changes:
            start = _find_compaction_start(
                [stored_bytes(self.spark, commit.path) for commit in active_commits]
            )
            active_commits[start:] = [
                self._commit(
                    self._merged(active_commits[start:]),
                    commit_no + 1,
                    active_commits[start].first,
                )
            ]
        self._written = active_commits
        return self._merged([new_commit])

    def _commit(self, df: DataFrame, commit_no: int, first_commit_no: int) -> Commit:
        folder = f"{self.path}/{commit_no:010d}-{'changes' if first_commit_no == commit_no else f'since{first_commit_no}'}-{uuid.uuid4().hex}"
        folder = self._write(df, folder, is_oldest=first_commit_no == 0)
        if not path_exists(self.spark, f"{folder}/_SUCCESS"):
            raise RuntimeError(
                f"No _SUCCESS marker was found in {folder}, so readers would not see its rows"
            )
        return Commit(commit_no, first_commit_no, folder)

    def _write(self, df: DataFrame, folder: str, is_oldest: bool) -> str:
        """Write a commit and return its directory. Subclasses may add a suffix that describes the data layout."""
        df.write.parquet(folder)
        return folder

    def _commits(self) -> list[Commit]:
        matches = map(
            self._COMPLETE.fullmatch, glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        )
        groups = (match.groups() for match in matches if match)
        return [
            Commit(int(last), int(last if changes_tag else since or 0), path)
            for path, last, changes_tag, since in groups
        ]

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        commit_dfs = [
            self.spark.read.schema(self.schema).parquet(commit.path)
            for commit in commits
        ]
        if len(commit_dfs) <= 1:
            return (
                commit_dfs[0]
                if commit_dfs
                else literal_table(self.spark, [], self.schema)
            )
        numbered_dfs = [
            df.withColumn("commit_no", lit(commit_no))
            for commit_no, df in enumerate(commit_dfs)
        ]
        return self.merge(stack(numbered_dfs)).select(self.schema.names)


def _active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits not superseded by a later commit, oldest first."""
    active = []
    for commit in sorted(commits, reverse=True):
        if not active or commit.number < active[0].first:
            active.insert(0, commit)
    return active


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first commit to compact.

    Start with the last two commits and extend backward while the previous commit is at most twice the size of all
    those after it. An earlier commit is thus rewritten only when it grows by at least half, which keeps write
    amplification logarithmic.
    """
    start = max(len(sizes) - 2, 0)
    while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
        start -= 1
    return start


class CsvExport:
    """A directory of CSV files at ``parent/name`` that supports overwrite and append.

    An overwrite is staged in a sibling directory and then renamed into place. The old files are moved to an
    underscore-prefixed directory, which readers ignore. The caller is responsible for deleting them.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.spark = spark
        self.path = f"{parent}/{name}"
        self._hidden = f"{parent}/_{name}"

    def overwrite(self, df: DataFrame) -> None:
        generation = uuid.uuid4().hex
        write_csv(df, f"{self._hidden}-incoming-{generation}")
        if path_exists(self.spark, self.path):
            rename(self.spark, self.path, f"{self._hidden}-superseded-{generation}")
        rename(self.spark, f"{self._hidden}-incoming-{generation}", self.path)

    def append(self, df: DataFrame) -> None:
        write_csv(df, self.path, append=True)

    def read(self, schema: str | StructType) -> DataFrame:
        return read_csv(self.spark, self.path, schema)

    def superseded_folders(self) -> list[str]:
        return glob_paths(self.spark, f"{self._hidden}-superseded-*")
