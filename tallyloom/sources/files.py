"""Readers and writers for CSV, delimited and text files. Writers create or append to a directory and never delete."""

import secrets

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, explode, get, regexp_replace, split, trim
from pyspark.sql.types import StructType

from tallyloom.functions import ColumnOrName, as_column

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing whitespace are preserved.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable across tasks, so cap the size of each file.
MAX_CSV_ROWS_PER_FILE = 1_000_000


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer for ``df`` with an isolated staging directory.

    Hadoop stages all writes to a directory in the same location, so a plain append would also commit task output left
    by an earlier application that crashed. A random attempt ID isolates this write from that output.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    append: bool = False,
    separator: str = ",",
    header: bool = True,
) -> None:
    """Write UTF-8 CSV. Nulls and empty strings are both written as empty fields."""
    writer = append_writer(df) if append else df.write
    writer = writer.options(**_CSV_DIALECT, maxRecordsPerFile=MAX_CSV_ROWS_PER_FILE)
    writer.csv(path, sep=separator, header=header, emptyValue="", lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType,
    separator: str = ",",
) -> DataFrame:
    """Read CSV files, allowing multiline quoted fields. The header must match ``schema``."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        path,
        sep=separator,
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
    )


def read_delimited(
    spark: SparkSession, path: str, schema: str | StructType, separator: str = "\t"
) -> DataFrame:
    """Read headerless, unquoted records, one per line, using ``schema``. Large files are split across tasks."""
    return spark.read.schema(schema).csv(path, sep=separator, quote="", mode="FAILFAST")


def escape_newlines(text: ColumnOrName) -> Column:
    return regexp_replace(text, r"\r\n?|\n", r"\\n")


def write_lines(df: DataFrame, line: ColumnOrName, path: str) -> None:
    """Write the non-null values of ``line`` as UTF-8 text, escaping embedded line breaks as ``\\n``."""
    lines_df = df.select(explode(array(as_column(line))).alias("line")).dropna()
    lines_df.select(escape_newlines("line")).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_space_delimited(
    spark: SparkSession, path: str, schema: str, comment: str = "#"
) -> DataFrame:
    """Read columns separated by one or more spaces, skipping blank lines and lines that start with ``comment``.

    Fields that are missing or cannot be cast to their declared type become null.
    """
    line = col("line")
    records_df = read_lines(spark, path).filter(
        ~line.startswith(comment) & (trim(line) != "")
    )
    fields_df = records_df.select(split(trim(line), " +").alias("fields"))
    indexed_fields = enumerate(StructType.fromDDL(schema))
    return fields_df.select(
        *(
            get("fields", i).try_cast(field.dataType).alias(field.name)
            for i, field in indexed_fields
        )
    )
