"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm.languages import PROFILES
from tests.rows import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences that mix random pseudo-words with the language's function words."""
    rng = random.Random(seed)
    word_weights = PROFILES[lang].words

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(list(word_weights), list(word_weights.values()))[0]
        return "".join(
            rng.choice("bdglmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "word"),
    (5, "Two  Words"),
    (6, "no break space É é 😀 漢字 \0 <|endoftext|> it's #1 & 50% | <b>"),
    (7, "a b c\na b c\n \n \na b c \nd"),
    (8, generate_text(8, 70_000)),
    (9, "x" * 30_000),
    (10, generate_text(10)),
    (10, generate_text(10)),
    (11, generate_text(10)),
    (12, generate_text(12)),
    (12, generate_text(13)),
    (None, generate_text(14)),
    (-5, generate_text(15, 60, "de")),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from rows of id, text and, optionally, language and source."""
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None)[:5] for row in rows]
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators create or use internally."""
    column_names = (
        "row key size count number words names kept score epoch taken identity stays fingerprint sequence_id offset "
        "payload node vector features strength quality n_words n_tokens replacements _salt _range a.b"
    )
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in column_names.split()
            if name not in df.columns
        ),
    )
