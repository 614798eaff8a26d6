"""Data quality checks that a table must pass before it is used downstream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(Exception):
    """Raised when a data quality check fails, to stop invalid data from propagating downstream."""


class Check(Protocol):
    """A data quality rule for the rows of a single table."""

    @property
    def name(self) -> str:
        """The name of the check as shown in reports."""

    def count_failing(self, df: DataFrame) -> DataFrame:
        """Return a single-row DataFrame with the number of failing rows in `n_rows`."""

    def flag_failing(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column`, which is true for rows that fail the check."""


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls."""

    column: str

    @property
    def name(self) -> str:
        return f"not_null({self.column})"

    def count_failing(self, df: DataFrame) -> DataFrame:
        # The filter is pushed down to Parquet, so column statistics are enough when there are no nulls.
        return df.filter(F.col(self.column).isNull()).agg(F.count("*").alias("n_rows"))

    def flag_failing(self, df: DataFrame, flag_column: str) -> DataFrame:
        return df.withColumn(flag_column, F.col(self.column).isNull())


@dataclass(frozen=True)
class Unique:
    """Check that each key has exactly one row, or exactly one for which the boolean column `where` is true.

    Keys containing a null are skipped; use `NotNull` to catch them.
    """

    key: tuple[str, ...]
    where: str | None = None

    @property
    def name(self) -> str:
        return f"unique({', '.join(self.key)})" + (
            f" where {self.where}" if self.where else ""
        )

    def offending_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys that fail the check, with their row counts in `n_rows`."""
        match_count = F.count_if(self.where) if self.where else F.count("*")
        return (
            df.dropna(subset=list(self.key))
            .groupBy(*self.key)
            .agg(F.count("*").alias("n_rows"), match_count.alias("_counted"))
            .filter(F.col("_counted") != 1)
            .drop("_counted")
        )

    def count_failing(self, df: DataFrame) -> DataFrame:
        return self.offending_keys(df).agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")
        )

    def flag_failing(self, df: DataFrame, flag_column: str) -> DataFrame:
        offending_keys_df = self.offending_keys(df).select(
            *self.key, F.lit(True).alias(flag_column)
        )
        return df.join(offending_keys_df, list(self.key), "left")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> dict[str, int]:
    """Run all checks in one Spark job and return the failing row count of each failed check, keyed by name."""
    if not checks:
        return {}
    count_dfs = [
        check.count_failing(df).select(F.lit(check.name), "n_rows") for check in checks
    ]
    return {
        name: n_rows
        for name, n_rows in reduce(DataFrame.union, count_dfs).collect()
        if n_rows
    }


def failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each failing row once, with the names of the checks it failed in `failed_checks`."""
    flagged_df, check_names = df, []
    for index, check in enumerate(checks):
        flagged_df = check.flag_failing(flagged_df, f"_fails_{index}")
        check_names.append(F.when(F.col(f"_fails_{index}"), check.name))
    failed_checks = F.array_compact(F.array(*check_names)).alias("failed_checks")
    return flagged_df.select(*df.columns, failed_checks).filter(
        F.size("failed_checks") > 0
    )


def describe_failures(table_name: str, failures: Mapping[str, int]) -> str:
    """Format the result of `run_checks` as an error message."""
    return f"{table_name} failed " + ", ".join(
        f"{name} on {n_rows} rows" for name, n_rows in failures.items()
    )


def require_checks_pass(
    df: DataFrame, checks: Sequence[Check], table_name: str
) -> None:
    """Raise `DataQualityError` if `df` fails any check."""
    if failures := run_checks(df, checks):
        raise DataQualityError(describe_failures(table_name, failures))
