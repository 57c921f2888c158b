"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def pieces(text: Column) -> Column:
    """The text cut at every single white-space character; runs of them leave empty pieces.

    Splitting at one plain character is several times faster than at a pattern.
    """
    for character in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.split(text, " ")


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for blank text, null for null."""
    return F.array_remove(pieces(text), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that a lambda refers to is otherwise evaluated again for each
    element that the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
