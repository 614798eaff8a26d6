"""Register published tables as `<layer>.<table>` SQL views in the session catalog."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def register_view(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: StructType,
    partition_cols: Sequence[str],
    active_dirs: Sequence[str],
) -> None:
    """Create or replace the view `database.name` over `active_dirs`, the current data directories under `path`.

    The view filters the partitions of an external table that covers all writes. It is replaced
    atomically, so readers see either the old or the new rows, and filters on `dt` still prune partitions.
    """
    columns_ddl = schema.toNullable().toDDL() + (
        ", bucket INT" if "bucket" in partition_cols else ""
    )
    external_table = f"{_quote_identifier(database)}.{_quote_identifier(f'{name}_files_{zlib.crc32((path + columns_ddl).encode()):08x}')}"
    partitions_ddl = ", ".join(["write", *partition_cols])
    concat_args = ", ".join(
        ["'write=', write", *(f"'/{column}=', {column}" for column in partition_cols)]
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({columns_ddl}, write STRING) "
        f"USING parquet PARTITIONED BY ({partitions_ddl}) LOCATION {_quote_literal(path)}"
    )
    spark.catalog.recoverPartitions(external_table)
    is_active = (
        f"concat({concat_args}) IN ({', '.join(map(_quote_literal, active_dirs))})"
        if active_dirs
        else "false"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} "
        f"AS SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {external_table} WHERE {is_active}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
