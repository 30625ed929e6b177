"""Read from and write to relational databases over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType

from tallyloom.workspace import materialize


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    Predicate pushdown is disabled by default because databases may ignore case or trailing spaces when comparing
    strings. Put any filters that should run in the database in the query itself.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    quote: str = '"'

    def quoted(self, column: str) -> str:
        return self.quote + column.replace(self.quote, self.quote * 2) + self.quote

    def read_table(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read an entire table; see ``read_query``."""
        return self.read_query(spark, f"SELECT * FROM {table}", partition_column)

    def read_query(
        self, spark: SparkSession, query: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a query's result, in parallel over ranges of the integer ``partition_column`` if one is given."""
        reader = spark.read.format("jdbc").options(
            **self._settings(), dbtable=f"({query}) source_rows"
        )
        if partition_column:
            key = self.quoted(partition_column)
            bounds = self.read_query(
                spark,
                f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM ({query}) all_rows",
            )
            lower_bound, upper_bound = bounds.first()
            if lower_bound is not None:
                reader.options(
                    partitionColumn=partition_column,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
        return reader.load()

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows, creating the table if it does not exist."""
        df.write.format("jdbc").options(**self._settings(), dbtable=table).mode(
            "append"
        ).save()

    def append_missing(self, df: DataFrame, table: str, *keys: str) -> None:
        """Insert the rows whose ``keys``, such as day and payee, are not already in the table. Keys must be non-null.

        Each task inserts in a single transaction, so a failed task leaves no partial writes. Add a unique constraint
        on the keys to also prevent duplicates when a task is lost just after committing.
        """
        self.append(df.filter(lit(False)), table)
        partition_column = next(
            (key for key in keys if isinstance(df.schema[key].dataType, IntegralType)),
            None,
        )
        query = f"SELECT {', '.join(map(self.quoted, keys))} FROM {table}"
        existing_keys = materialize(
            self.read_query(df.sparkSession, query, partition_column)
        )
        self.append(df.join(existing_keys, list(keys), "anti"), table)

    def _settings(self) -> dict:
        defaults = {
            "pushDownPredicate": False,
            "preferTimestampNTZ": True,
            "fetchsize": 10_000,
            "batchsize": 5_000,
        }
        return {
            **defaults,
            "numPartitions": self.connections,
            **self.options,
            "url": self.url,
        }
