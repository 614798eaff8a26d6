"""Mix sources according to target weights, with word-level precision.

Each source gets a word budget and is repeated for as many full epochs as fit. For the final partial epoch, its
documents are ordered by hash, and a distributed prefix sum of their sizes finds the document that exhausts the
budget. This single cutoff per source determines every document's contribution, so text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.columns import words
from obslake.llm.prefix_sums import with_prefix_sum
from obslake.session import materialize

Source = str | None
Weights = Mapping[Source, float]

# Limits the size of the per-source tables, which are collected and broadcast.
MAX_SOURCES = 100_000

_BUDGET_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_number": pa.int32(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "epochs": pa.int64(),
        "rest": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixResult:
    """Result of `mix_sources`, available as per-document word allocations or as the mixed documents."""

    _keyed: DataFrame
    _sizes: DataFrame
    _cuts: DataFrame

    def ledger(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` per input row."""
        size, key = F.col("size"), F.col("key")
        partial_epoch_words = F.when(key < F.col("cut_key"), size).when(
            key == F.col("cut_key"), F.least(size, "cut_words")
        )
        sampled_words = F.col("epochs") * size + F.zeroifnull(partial_epoch_words)
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        ]
        return _with_source_columns(self._sizes, self._cuts).select(*columns)

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that includes it, truncating `text` at each source's cutoff."""
        is_at_cutoff = (F.col("key") == F.col("cut_key")) & (F.col("cut_words") > 0)
        n_copies = F.col("epochs") + F.when(
            (F.col("key") < F.col("cut_key")) | is_at_cutoff, 1
        ).otherwise(0)
        words_with_whitespace = F.split("row.text", r"(?<=\S)(?=\s++\S)")
        truncated_text = F.array_join(
            F.slice(words_with_whitespace, 1, F.col("cut_words").cast("int")), ""
        )
        text = F.when(
            is_at_cutoff & (F.col("epoch") > F.col("epochs")), truncated_text
        ).otherwise(F.col("row.text"))
        return (
            _with_source_columns(self._keyed, self._cuts)
            .withColumn(
                "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(1), n_copies)))
            )
            .select(F.col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> MixResult:
    """Allocate `total_share` of the words in `documents` across `source` values in proportion to `weights`.

    `weights` may be a callable, which receives the sources in code point order, nulls last. Sources without a
    weight are excluded. Each target is capped at `max_epochs` times the source's size, and the excess is
    redistributed to the other sources. Each source contributes its target, rounded to a whole word. The result is
    deterministic for a given input and `seed`, regardless of partitioning.

    Null sources and ids are treated as ordinary values. Null or empty text has size 0. Rows with the same id and
    text are sampled together; at the cutoff they split the remaining words equally, rounded down.
    `MixResult.documents` preserves other columns. Empty input produces an empty mix. Raises ValueError if there
    are more than `MAX_SOURCES` sources.
    """
    keyed_df = documents.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    )
    word_count = F.size(words("row.text")).cast("long")
    sizes_df = materialize(
        keyed_df.select("row.doc_id", "source", "key", word_count.alias("size"))
    )

    source_sizes = dict(
        sizes_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; put them into broader groups first."
        )
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        source_sizes,
        weights(sources) if callable(weights) else weights,
        total_share,
        max_epochs,
    )
    budget_rows = [
        (
            source,
            source_number,
            source_size,
            float(targets[source]),
            *divmod(round(targets[source]), source_size or 1),
        )
        for source_number, (source, source_size) in enumerate(source_sizes.items())
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_BUDGET_SCHEMA.names, row, strict=True)) for row in budget_rows],
        _BUDGET_SCHEMA,
    )
    budgets_df = documents.sparkSession.createDataFrame(table)
    return MixResult(
        keyed_df,
        sizes_df,
        materialize(
            budgets_df.join(_cuts(sizes_df, budgets_df), "source_number", "left")
        ),
    )


def cycle_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns `weights` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total_share: float, max_epochs: float
) -> dict[Source, Fraction]:
    """Compute each source's weighted word target in exact arithmetic, capped at `max_epochs` times its size."""
    if min([total_share, max_epochs, *weights.values()]) < 0:
        raise ValueError(
            "Weights, the total share and the number of epochs cannot be negative."
        )
    nonzero_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(total_share) * sum(sizes.values())
    remaining_weight = sum(nonzero_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    # Sources that reach their cap sort first, so a single pass redistributes all of their excess.
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        targets[source] = min(
            remaining_words * nonzero_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_words -= targets[source]
        remaining_weight -= nonzero_weights[source]
    return targets


def _cuts(sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """For each source with a partial epoch, return the cutoff key and the words to take per row with that key."""
    key_totals_df = (
        _with_source_columns(sizes_df, budgets_df.filter(F.col("rest") > 0))
        .groupBy("source_number", "rest", "key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    remaining_words = F.col("rest") - F.col("before")
    return (
        with_prefix_sum(key_totals_df, "source_number", "key", F.col("size"))
        .filter(remaining_words.between(1, F.col("size")))
        .select(
            "source_number",
            F.col("key").alias("cut_key"),
            F.call_function("div", remaining_words, F.col("rows")).alias("cut_words"),
        )
    )


def _with_source_columns(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    lookup_df = F.broadcast(per_source_df.withColumnRenamed("source", "_source"))
    return df.join(lookup_df, F.col("source").eqNullSafe(F.col("_source"))).drop(
        "_source"
    )
