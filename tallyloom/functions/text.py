"""Text splitting and tokenization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

from tallyloom.functions import ColumnOrName

# Minimal English stop word list; callers can pass a fuller list for their language.
STOP_WORDS = ("a", "and", "i", "in", "is", "it", "my", "of", "the", "to", "was", "you")


def words(text: ColumnOrName) -> Column:
    """Tokenize text on Unicode whitespace, preserving order."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def content_words(text: ColumnOrName, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Tokenize text, removing ASCII punctuation and stop words (case-insensitive). Tokens keep their case."""
    lower_stop_words = sorted({word.lower() for word in stop_words})
    return F.filter(
        words(regexp_replace(text, r"\p{Punct}+", "")),
        lambda word: ~lower(word).isin(lower_stop_words),
    )


def lowercase_terms(text: ColumnOrName) -> Column:
    """Lowercase text and extract tokens of two or more Unicode letters, digits or underscores."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}_]{2,}"), 0)


def delimited_field(text: ColumnOrName, delimiter: str, index: int) -> Column:
    """Split text on a literal delimiter and return the field at zero-based ``index``, or null if out of range."""
    return get(split(text, rf"\Q{delimiter}\E", index + 2), index)
