"""Parse JSON documents and explode them into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.functions.json_limits import rewrite_rejected_json
from obslake.functions.json_values import (
    get_document_error,
    parse_with_checksum,
    has_valid_checksum,
)


def explode_json(df: DataFrame, container: Column, **aliases: str) -> DataFrame:
    """Explode the VARIANT object or array `container` into one row per member.

    `aliases` selects which of `pos`, `key` and `value` to add and maps them to output column names.
    A row whose container is empty, null or a scalar is kept once, with nulls in those columns.
    """
    members_df = df.sparkSession.tvf.variant_explode_outer(
        F.col("_container").outer()
    ).alias("_member")
    return (
        df.withColumn("_container", container)
        .lateralJoin(members_df)
        .select(
            *df.columns,
            *(
                F.col(f"_member.{field}").alias(alias)
                for field, alias in aliases.items()
            ),
        )
    )


def parse_documents(df: DataFrame, text_column: str, expected_shape: str) -> DataFrame:
    """Parse the JSON in `text_column`, adding a VARIANT `document` column and a string `fault` column.

    Exactly one of the two is null: malformed JSON or JSON with an unexpected shape has a fault and no document.
    Valid JSON that exceeds the parser's limits is rewritten by `rewrite_rejected_json` and parsed again. If it is
    still too large for a VARIANT, the job fails, because marking it as malformed would lose its readings.
    The document is produced by a generator, so downstream filters cannot make Spark re-parse the text.
    """
    text = F.col(text_column)
    checksummed = F.col("_sealed")
    rewritten = F.col("_rewritten")
    parsed_df = df.withColumn("_sealed", parse_with_checksum(text)).withColumn(
        "_rewritten", rewrite_rejected_json(F.when(checksummed.isNull(), text))
    )
    size_error = F.raise_error(
        F.format_string(
            "Valid JSON of %d bytes is too large to parse", F.octet_length(text)
        )
    )
    content = F.when(has_valid_checksum(checksummed, text), checksummed).when(
        rewritten.isNotNull(), F.coalesce(parse_with_checksum(rewritten), size_error)
    )
    return (
        explode_json(parsed_df, content, pos="_part", value="_content")
        .filter(F.coalesce("_part", F.lit(0)) == 0)
        .withColumn(
            "fault",
            get_document_error(
                text, expected_shape, readable=F.col("_content").isNotNull()
            ),
        )
        .withColumn("document", F.when(F.col("fault").isNull(), F.col("_content")))
        .drop("_sealed", "_rewritten", "_part", "_content")
    )
