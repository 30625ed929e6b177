"""Find the values missing for each key without cross joining keys and values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
)

from tallyloom.functions.numeric import explode_range
from tallyloom.operators.copies import deduplicate_by_key
from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import literal_table, materialize

# Target number of values per array when every row is compared against all values. Does not affect results.
PAGE_SIZE = 5_000


class PagedValues:
    """The distinct values of one column, packed into arrays (pages) of bounded size.

    Values that fit in a single page are broadcast. Larger sets are hash-bucketed into pages and materialized.
    """

    def __init__(self, values_df: DataFrame, page_size: int = PAGE_SIZE):
        (field,) = values_df.schema
        distinct_df = values_df.dropna().distinct()
        first_page = sorted(row[0] for row in distinct_df.take(page_size + 1))
        self.name = field.name
        self.page_count = (
            1
            if len(first_page) <= page_size
            else math.ceil(distinct_df.count() / page_size)
        )
        self._page_no = pmod(F.hash(self.name), lit(self.page_count)).alias("_page")
        self._pages = distinct_df.groupBy(self._page_no).agg(
            sort_array(collect_list(self.name)).alias("_all")
        )
        if self.page_count == 1:
            self._pages = literal_table(
                values_df.sparkSession, [(0, first_page)], self._pages.schema
            )
        else:
            self._pages = materialize(self._pages)

    def missing_pairs(self, keys_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return one row for each distinct (key, value) pair that is missing from ``existing_df``.

        ``keys_df`` must have a single column and may be a streaming DataFrame.
        """
        return self._missing_by_page(keys_df, existing_df).select(
            *keys_df.columns, explode("missing").alias(self.name)
        )

    def missing_for(self, keys_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return one row per key that has missing values, listing them in the sorted array ``missing``."""
        pages_df = self._missing_by_page(keys_df, existing_df)
        if self.page_count == 1:
            return pages_df
        return pages_df.groupBy(keys_df.columns).agg(
            sort_array(flatten(collect_list("missing"))).alias("missing")
        )

    def _missing_by_page(self, keys_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        (key,) = keys_df.columns
        expected_df = deduplicate_by_key(keys_df, key).withColumn(
            "_page", explode_range(self.page_count)
        )
        seen_df = existing_df.groupBy(key, self._page_no).agg(
            collect_set(self.name).alias("_seen")
        )
        if keys_df.isStreaming:
            seen_df = materialize(seen_df)
        pages_df = lookup_join(
            expected_df.join(seen_df, [key, "_page"], "left"), self._pages, "_page"
        )
        missing = coalesce(array_except("_all", "_seen"), "_all").alias("missing")
        return pages_df.select(key, missing).filter(size("missing") > 0)
