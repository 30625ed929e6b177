"""Extract elements and text from HTML. Nested elements with the same tag name are not supported."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    transform,
)

from tallyloom.functions import ColumnOrName

# Decode the ampersand last to avoid double-decoding entities.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&"))


def extract_inner_html(markup: ColumnOrName, *tags: str) -> Column:
    """Return the inner HTML of each element matching one of ``tags`` (case-insensitive), skipping unclosed elements.

    Splitting on the tags takes linear time, even for truncated pages.
    """
    tag_pattern = "|".join(tags)
    fragments = split(markup, rf"(?i)<(?:{tag_pattern})(?:\s[^>]*)?>")
    split_fragments = transform(
        fragments, lambda fragment: split(fragment, rf"(?i)</(?:{tag_pattern})\s*>", 2)
    )
    closed_elements = F.filter(
        split_fragments, lambda parts, index: (index > 0) & (size(parts) == 2)
    )
    return transform(closed_elements, lambda parts: parts[0])


def inner_text(markup: Column) -> Column:
    """Strip tags, decode basic entities and trim leading and trailing ASCII whitespace."""
    text = regexp_replace(markup, "<[^>]*>", "")
    for entity, character in ENTITIES:
        text = replace(text, lit(entity), lit(character))
    return btrim(text, lit(" \t\n\r\f\v"))
