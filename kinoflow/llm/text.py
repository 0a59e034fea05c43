"""Words of a text as column expressions.

A word is a run of characters other than the space and the five ASCII
controls from tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[ \t-\r]"


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words in order; none for a null text."""
    return F.array_remove(F.split(text_or_empty(text), WHITE + "+"), "")


def word_count(text: str | Column) -> Column:
    return F.size(words(text)).cast("long")
