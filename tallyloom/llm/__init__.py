"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Other columns are only read if an operator references
them explicitly, so they can have any name. Reports have one row per input row unless documented otherwise; filters
preserve the input schema. Documents are identified by the composite key of id and text, so null and duplicate ids are
safe. For an empty corpus, every report and filter returns an empty DataFrame with its usual schema.

Nothing else in the library imports this package. ``sql/`` contains DuckDB SQL reference implementations of some of the
reports, used by the tests.
"""
