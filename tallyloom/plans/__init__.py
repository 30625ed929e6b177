"""Job definitions. Most jobs take ``(spark, data_dir)`` and optional settings; each returns its main result.

``output_dir`` is where a job writes the output tables of a run. ``store_dir`` holds state persisted between runs. Each
defaults to a new directory under ``spark.checkpoint.dir``. Jobs that accept ``start`` and ``end`` process only the start
date if ``end`` is omitted, and their default date range (see ``codes``) if both are omitted.

``sql/`` contains DuckDB reference queries for the jobs' default settings; the tests compare job output against them.
"""

from collections.abc import Callable

JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function as a CLI job under its own name."""
    JOBS[function.__name__] = function
    return function
