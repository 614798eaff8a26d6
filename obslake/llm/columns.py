"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regexes, whitespace means the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8 bytes. Null becomes empty, and invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text)).cast("binary")


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns`, evaluating each once per row regardless of how it is used downstream.

    Catalyst inlines a projected expression into the filters and lambdas that use it, so a lambda would rebuild
    a whole array for each of its elements. Catalyst does not inline across a generator, so one is used as a barrier.
    """
    computed_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return (
        df.withColumn("_computed", computed_struct)
        .select("*", F.inline(F.array("_computed")))
        .drop("_computed")
    )
