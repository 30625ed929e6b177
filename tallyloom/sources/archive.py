"""Read gzipped JSON Lines archives partitioned as ``archive_day=<day>/topic=<topic>`` and load the event table."""

import re
from collections.abc import Callable
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    trim,
    url_decode,
    when,
)

from tallyloom.functions.dates import DayRange
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.parsing import with_json
from tallyloom.sources.files import append_writer
from tallyloom.sources.stores import AppendTable
from tallyloom.workspace import (
    literal_table,
    glob_paths,
    materialize,
    materialize_summary,
)

# Event table columns, as (column name, JSON key, data type).
EVENT_FIELDS = (
    ("event_name", "@name", "string"),
    ("login_id", "loginId", "string"),
    ("event_time_ms", "time", "bigint"),
    ("device_token", "deviceToken", "string"),
    ("scanned_by", "@who", "string"),
    ("scan_value", "@value", "int"),
    ("facility_code", "facility_code", "string"),
)

_PARTITION_SCHEMA = "archive_day date, topic string"
_LISTING_SCHEMA = f"path string, modificationTime timestamp, length bigint, content binary, {_PARTITION_SCHEMA}"
_FILE_KEY_COLUMNS = ["archive_day", "topic", "source_file"]


def _list_day_folders(
    spark: SparkSession, parent: str, days: DayRange | None
) -> list[str]:
    """List the partition directories for ``days``, or for all days if None. Other partitions are never listed."""
    day_glob = "*" if days is None else "{" + ",".join(map(str, days)) + "}"
    return glob_paths(spark, f"{parent}/archive_day={day_glob}")


def _read(
    spark: SparkSession,
    file_format: str,
    schema: str,
    base_path: str,
    paths: list[str],
    **options,
) -> DataFrame:
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(basePath=base_path, **options)
        .load(paths)
    )


def _file_columns() -> list[Column]:
    topic = coalesce("topic", lit(""))
    file_name = col("_metadata.file_name")
    return [col("archive_day"), topic.alias("topic"), file_name.alias("source_file")]


def _object_key() -> Column:
    """Return a file's sort key within a day: its ``object_key=<key>`` partition value if present, else its name."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = percent_decode(col("file"))
    partition_value = regexp_extract(path, "/object_key=([^/]+)/[^/]+$", 1)
    return when(partition_value != "", percent_decode(partition_value)).otherwise(
        substring_index(path, "/", -1)
    )


def read_numbered_lines(
    spark: SparkSession,
    folder: str,
    topic: str,
    days: DayRange | None,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read every line of a topic's ``.gz`` files, with ``archive_day``, ``object_key`` and a 1-based ``line_no``.

    ``transform`` maps ``raw_line`` to the columns to materialize and must not drop rows. Gzip is not splittable, so
    one task reads each file in order and line numbers are offsets from the file's first row id, with no sort needed.
    """
    paths = _list_day_folders(spark, folder, days)
    if paths:
        text = _read(
            spark,
            "text",
            f"value string, {_PARTITION_SCHEMA}",
            folder,
            paths,
            pathGlobFilter="*.gz",
        )
        lines = text.filter(col("topic") == topic).select(
            "archive_day", "topic", "_metadata.file_path", "value"
        )
    else:
        lines = literal_table(
            spark, [], f"{_PARTITION_SCHEMA}, file string, value string"
        )
    lines = lines.toDF("archive_day", "topic", "file", "raw_line").withColumn(
        "row", monotonically_increasing_id()
    )
    rows = materialize(transform(lines))
    files = (
        rows.groupBy("file")
        .agg(F.min("row").alias("first_row"))
        .withColumn("object_key", _object_key())
    )
    numbered = lookup_join(rows, materialize_summary(files), "file").withColumn(
        "line_no", col("row") - col("first_row") + 1
    )
    return numbered.drop("file", "row", "first_row")


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add the event columns and ``line_kind``, which is ``event`` for a JSON object and ``bad`` otherwise.

    ``raw_line`` is retained only for bad lines.
    """
    fields_ddl = ", ".join(f"`{key}`:string" for _, key, _ in EVENT_FIELDS)
    event = col("event")
    columns = {
        name: event[key].try_cast(data_type) for name, key, data_type in EVENT_FIELDS
    }
    columns["raw_line"] = when(event.isNull(), col("raw_line"))
    columns["line_kind"] = when(event.isNull(), "bad").otherwise("event")
    return (
        with_json(lines, "raw_line", f"struct<{fields_ddl}>", "event")
        .withColumns(columns)
        .drop("event")
    )


class EventTable:
    """Ingested lines, partitioned by day under ``line_kind=event``, with malformed lines under ``line_kind=bad``."""

    SCHEMA = ", ".join(
        [
            "topic string, source_file string, raw_line string",
            *(f"{name} {data_type}" for name, _, data_type in EVENT_FIELDS),
            "line_kind string, archive_day date",
        ]
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, days: DayRange | None = None) -> DataFrame:
        """Read both events and bad lines for ``days``, or for all days if None."""
        paths = _list_day_folders(self.spark, f"{self.path}/line_kind=*", days)
        if not paths:
            return literal_table(self.spark, [], self.SCHEMA)
        return _read(self.spark, "parquet", self.SCHEMA, self.path, paths)

    def load(
        self,
        archive_folder: str,
        days: DayRange | None = None,
        files_at_once: int = 10_000,
    ) -> None:
        """Incrementally load new archive files, oldest day first. Files already loaded are listed but never opened.

        Each batch of ``files_at_once`` files is written and recorded in the manifest before the next starts, so an
        interrupted backfill keeps its progress.
        """
        folders = _list_day_folders(self.spark, archive_folder, days)
        if not folders:
            return
        manifest = AppendTable(
            self.spark, f"{self.path}/_manifest/files", _FILE_KEY_COLUMNS
        )
        listing = _read(
            self.spark, "binaryFile", _LISTING_SCHEMA, archive_folder, folders
        )
        listing = listing.select("path", *_file_columns())
        new_files = materialize_summary(
            lookup_join(
                listing,
                manifest.read(listing.select(_FILE_KEY_COLUMNS).schema),
                _FILE_KEY_COLUMNS,
                "anti",
            )
        )
        pending_files = new_files.orderBy(*_FILE_KEY_COLUMNS, "path").toLocalIterator()
        # Files with the same name in different subfolders share a manifest entry, so they must be in the same batch.
        entries = (
            list(rows)
            for _, rows in groupby(pending_files, itemgetter(*_FILE_KEY_COLUMNS))
        )
        while batch := list(chain.from_iterable(islice(entries, files_at_once))):
            files = literal_table(self.spark, batch, new_files.schema)
            self._append(archive_folder, [row.path for row in batch], files, days)
            manifest.append_missing(files.select(_FILE_KEY_COLUMNS))

    def _append(
        self,
        archive_folder: str,
        paths: list[str],
        files: DataFrame,
        days: DayRange | None,
    ) -> None:
        escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
        text = _read(
            self.spark,
            "text",
            f"value string, {_PARTITION_SCHEMA}",
            archive_folder,
            escaped_paths,
        )
        lines = text.filter(trim("value") != "").select(
            *_file_columns(), col("value").alias("raw_line")
        )
        # Avoid duplicates if a previous run failed after writing a file's lines but before updating the manifest.
        existing_keys = (
            lookup_join(self.read(days), files, _FILE_KEY_COLUMNS, "semi")
            .select("line_kind", *_FILE_KEY_COLUMNS)
            .distinct()
        )
        new_lines = lookup_join(
            parse_event_lines(lines),
            materialize_summary(existing_keys),
            existing_keys.columns,
            "anti",
        )
        append_writer(new_lines).partitionBy("line_kind", "archive_day").parquet(
            self.path
        )
