"""Quality rules that reject documents that are too short, repetitive, or unlike prose in any language.

A document's character-class and common-word histograms are compared with each language profile using the
Jensen-Shannon distance. Only row-level built-in column functions are used, so it takes one scan and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.columns import null_to_empty, with_columns_evaluated_once, words
from obslake.llm.languages import (
    ALIASES,
    CHARACTER_CLASSES,
    PROFILES,
    UNDETERMINED,
    LanguageProfile,
)

# Characters stripped from both ends of a word before the common-word lookup.
_SURROUNDING_PUNCTUATION = ".,;:!?¡¿\"'()«»„“”"
_POSITION_BITS = 32
# Captures the primary language subtag of a tag such as `en-US`, `de_AT.UTF-8` or `fr,en`.
_PRIMARY_SUBTAG = r"^\s*([^\s_.,;-]*)"


@dataclass(frozen=True)
class DistanceLimit:
    """The maximum distance from a profile for a histogram of at least `min_length` characters or words.

    Sampling noise adds a term roughly proportional to 1 / length to the squared distance, so `noise / length` is
    allowed on top of `distance` squared. Shorter samples are too small to evaluate and always pass.
    """

    distance: float
    noise: float
    min_length: int

    def allows(self, distance: Column, length: Column) -> Column:
        squared_limit = self.distance**2 + F.try_divide(F.lit(self.noise), length)
        return (length < max(self.min_length, 1)) | (
            distance * distance <= squared_limit
        )


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and per-language profiles."""

    min_words: int = 50
    max_repeat_percent: int = 50
    characters: DistanceLimit = DistanceLimit(distance=0.19, noise=8.0, min_length=200)
    common_words: DistanceLimit = DistanceLimit(distance=0.3, noise=4.0, min_length=50)
    profiles: Mapping[str, LanguageProfile] = field(default_factory=PROFILES.copy)


def assess_quality(
    documents: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Return the `doc_id`, full-text quality metrics and pass/fail result for each row of `documents`.

    - `n_words`, `word_chars`: the number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: the number of characters in `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a repeated trigram.
    - `base_failed`: there are too few words, or too many of them are repeats.
    - `kept`: not `base_failed`, and both distances are within their limits.
    - `language`, `character_distance`, `word_distance`: the nearest profile and the distances to it (0 to 1).

    The nearest profile is used, with ties broken by name, so `lang` may be wrong, null or absent. If `lang` names
    a language with no profile, only the base rules apply. Null or empty text has no words and no language, and
    fails the base rules. Rows are evaluated independently, so duplicate rows and null ids are preserved. Other
    columns are ignored.

    `lang` is matched ignoring case, surrounding whitespace, script and region, so `EN`, `en-US` and `eng_Latn` all
    mean `en`. An empty tag, or an undetermined one such as `und`, is treated as null.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return _apply_rules(documents, F.struct("doc_id"), rules or QualityRules()).select(
        "row.doc_id",
        *(F.col(name).cast("long") for name in count_cols),
        "base_failed",
        "kept",
        "nearest.language",
        "nearest.character_distance",
        "nearest.word_distance",
    )


def keep_passing(documents: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Filter `documents` to the rows that pass `assess_quality`, preserving all columns regardless of name."""
    return (
        _apply_rules(documents, F.struct("*"), rules or QualityRules())
        .filter("kept")
        .select("row.*")
    )


def fit_profiles(
    reference_df: DataFrame, languages: list[str], common_words: int = 22
) -> dict[str, LanguageProfile]:
    """Fit a profile for each of `languages` on all trusted documents with that `lang`, skipping any with no words."""
    texts_df = reference_df.filter(F.col("lang").isin(languages)).select(
        "lang", null_to_empty("text").alias("text")
    )
    char_counts_df = _with_character_counts(
        with_columns_evaluated_once(texts_df, words=words("text"))
    )
    language_window = Window.partitionBy("lang")
    percent = (100 * F.try_divide("count", "total")).alias("percent")
    class_counts_df = (
        char_counts_df.select("lang", F.posexplode("character_counts"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("count"))
        .withColumn("total", F.sum("count").over(language_window))
    )
    words_df = texts_df.select(
        "lang", F.explode(words("text")).alias("word")
    ).withColumn("word", _normalise_word(F.col("word")))
    word_counts_df = words_df.groupBy("lang", "word").count()
    top_words_df = (
        word_counts_df.withColumn(
            "rank",
            F.row_number().over(language_window.orderBy(F.desc("count"), "word")),
        )
        .filter(F.col("rank") <= common_words)
        .join(word_counts_df.groupBy("lang").agg(F.sum("count").alias("total")), "lang")
    )
    class_freqs = {
        (lang, index): freq
        for lang, index, freq in class_counts_df.select(
            "lang", "pos", percent
        ).collect()
    }
    vocabularies: dict[str, dict[str, float]] = {}
    for lang, word, freq in sorted(
        top_words_df.select("lang", "word", percent).collect()
    ):
        vocabularies.setdefault(lang, {})[word] = freq
    return {
        lang: LanguageProfile(
            {
                name: class_freqs[lang, index]
                for index, name in enumerate(CHARACTER_CLASSES)
            },
            vocabulary,
        )
        for lang, vocabulary in vocabularies.items()
    }


def _apply_rules(
    documents: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    text, n_words = F.col("text"), F.col("n_words")
    is_unprofiled = (
        _is_unprofiled(F.col("lang"), rules.profiles)
        if "lang" in documents.columns
        else F.lit(False)
    )
    vocabulary = sorted(
        {word for profile in rules.profiles.values() for word in profile.words}
    )

    df = documents.select(
        passthrough.alias("row"),
        null_to_empty("text").alias("text"),
        is_unprofiled.alias("unprofiled"),
    )
    df = with_columns_evaluated_once(
        df,
        words=words(text),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
    )
    df = with_columns_evaluated_once(
        _with_character_counts(df),
        n_words=F.size("words"),
        n_symbols=F.length(F.regexp_replace("marks", r"[^#*$%&|<>]+", "")),
        n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")),
        common=F.sort_array(
            F.filter(
                F.transform("words", _normalise_word),
                lambda word: word.isin(vocabulary),
            )
        ),
    )
    df = _with_repeat_words(df.drop("text", "lines", "marks")).drop("words")
    df = _with_shares(df, vocabulary).drop("common")
    df = with_columns_evaluated_once(
        df,
        nearest=F.when(n_words > 0, _find_nearest_profile(rules.profiles, vocabulary)),
    )

    is_repetitive = (
        F.col("n_repeat_words").cast("long") * 100
        > n_words.cast("long") * rules.max_repeat_percent
    )
    matches_profile = rules.characters.allows(
        F.col("nearest.character_distance"), F.col("n_chars")
    ) & (rules.common_words.allows(F.col("nearest.word_distance"), n_words))
    return df.withColumn(
        "base_failed", (n_words < max(rules.min_words, 1)) | is_repetitive
    ).withColumn(
        "kept", ~F.col("base_failed") & (F.col("unprofiled") | matches_profile)
    )


def _is_unprofiled(lang: Column, profiles: Mapping[str, LanguageProfile]) -> Column:
    """Check whether `lang` names a specific language that has no entry in `profiles`."""
    profiled = {re.match(_PRIMARY_SUBTAG, name.lower())[1] for name in profiles}
    profiled = profiled.union(*(aliases for aliases in ALIASES if profiled & aliases))
    primary_subtag = F.regexp_extract(F.lower(null_to_empty(lang)), _PRIMARY_SUBTAG, 1)
    return ~primary_subtag.isin(sorted(profiled | UNDETERMINED))


def _normalise_word(word: Column) -> Column:
    return F.lower(F.btrim(word, F.lit(_SURROUNDING_PUNCTUATION)))


def _with_character_counts(df: DataFrame) -> DataFrame:
    """Add `n_chars`, `word_chars`, per-class `character_counts`, and `marks` (text minus whitespace and lowercase).

    Whitespace and lowercase letters make up most of a text, so they are removed first, with a faster pattern for
    ASCII. The other classes are counted in the remainder.
    """
    space, lower, *other_classes = CHARACTER_CLASSES.values()
    df = with_columns_evaluated_once(
        df,
        n_chars=F.length("text"),
        word_chars=F.length(F.array_join("words", "")),
        marks=F.regexp_replace(
            F.regexp_replace("text", "[a-z ]+", ""), f"[{lower}{space}]+", ""
        ),
    )
    lengths = [F.col("n_chars"), F.col("word_chars"), F.length("marks")]
    lengths += [
        F.length(F.regexp_replace("marks", f"[{''.join(other_classes[: n + 1])}]+", ""))
        for n in range(len(other_classes))
    ]
    counts = F.zip_with(
        F.array(*lengths[:-1]),
        F.array(*lengths[1:]),
        lambda before, after: before - after,
    )
    return with_columns_evaluated_once(df, character_counts=counts)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, sorting each text's trigrams to avoid quadratic running time.

    Integers sort much faster than strings, so each trigram's hash and position are packed into a long to rule
    out most trigrams first. Only the remaining candidates are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [F.get("words", start + offset) for offset in range(3)]

    # The last two trigrams are truncated, so they cannot match any other.
    def pack_hash_and_position(word: Column, start: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(word, *get_trigram(start)[1:]).cast("long"), _POSITION_BITS
            )
            + start
        )

    def find_adjacent_duplicates(
        array_col: str, key: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return (key(value) == key(F.get(array_col, index - 1))) | (
                key(value) == key(F.get(array_col, index + 1))
            )

        return F.filter(array_col, is_duplicate)

    df = with_columns_evaluated_once(
        df, hashed=F.sort_array(F.transform("words", pack_hash_and_position))
    )
    candidate_starts = F.transform(
        find_adjacent_duplicates(
            "hashed", lambda value: F.shiftright(value, _POSITION_BITS)
        ),
        lambda value: value.bitwiseAND(2**_POSITION_BITS - 1).cast("int"),
    )
    candidate_trigrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        ),
    )
    df = with_columns_evaluated_once(df, spelled=F.sort_array(candidate_trigrams))
    duplicates = find_adjacent_duplicates("spelled", lambda value: value["window"])
    covered_positions = F.flatten(
        F.transform(
            duplicates, lambda value: F.sequence(value["start"], value["start"] + 2)
        )
    )
    return with_columns_evaluated_once(
        df, n_repeat_words=F.size(F.array_distinct(covered_positions))
    )


def _with_shares(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add `class_shares`, plus the `word_shares` and vocabulary indices (`slots`) of the sorted `common` words."""
    distinct_words = F.array_distinct("common")
    starts = F.transform(
        distinct_words, lambda word: F.array_position("common", word) - 1
    )
    vocab_indices = F.transform(
        distinct_words,
        lambda word: F.array_position(F.lit(vocabulary), word).cast("int") - 1,
    )
    df = with_columns_evaluated_once(
        df,
        slots=vocab_indices,
        bounds=F.array_append(starts, F.size("common").cast("long")),
    )
    counts = F.transform(
        "slots", lambda _, index: F.get("bounds", index + 1) - F.get("bounds", index)
    )
    return with_columns_evaluated_once(
        df,
        word_shares=F.transform(counts, lambda count: count / F.col("n_words")),
        class_shares=F.transform(
            "character_counts", lambda count: F.try_divide(count, "n_chars")
        ),
    )


def _find_nearest_profile(
    profiles: Mapping[str, LanguageProfile], vocabulary: list[str]
) -> Column:
    """Return the `language` that minimises `character_distance` + `word_distance`, along with both distances.

    The word histogram has one bin per common word of the language, and one for all other words.
    """

    def compute_distances(language: str, profile: LanguageProfile) -> Column:
        class_freqs = F.lit(
            [profile.characters[name] / 100 for name in CHARACTER_CLASSES]
        )
        word_freqs = [profile.words.get(word, 0) / 100 for word in vocabulary]
        expected = F.transform("slots", lambda index: F.get(F.lit(word_freqs), index))
        in_profile_freqs = F.zip_with(
            "word_shares", expected, lambda p, q: F.when(q > 0, p).otherwise(0.0)
        )
        observed = F.array_append("word_shares", _remaining_share(in_profile_freqs))
        return F.struct(
            F.lit(language).alias("language"),
            _jensen_shannon_distance(F.col("class_shares"), class_freqs).alias(
                "character_distance"
            ),
            _jensen_shannon_distance(
                observed, F.array_append(expected, 1 - sum(word_freqs))
            ).alias("word_distance"),
        )

    def add_sort_key(candidate: Column) -> Column:
        return F.struct(
            (candidate["character_distance"] + candidate["word_distance"]).alias("sum"),
            candidate.alias("found"),
        )

    return F.array_min(
        F.transform(
            F.array(*starmap(compute_distances, profiles.items())), add_sort_key
        )
    )["found"]


def _jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two arrays of probabilities.

    The divergence is computed as 1 minus an overlap term, to which only bins that are non-zero in both arrays
    contribute. Bins that are empty in either array can therefore be omitted.
    """

    def compute_overlap(p: Column, q: Column) -> Column:
        return F.when(
            (q > 0) & (p > 0), (p * F.log2(1 + q / p) + q * F.log2(1 + p / q)) / 2
        ).otherwise(0.0)

    return F.sqrt(_remaining_share(F.zip_with(first, second, compute_overlap)))


def _remaining_share(fractions: Column) -> Column:
    """Return 1 minus the sum of `fractions`, clamped at 0."""
    return F.greatest(
        F.aggregate(fractions, F.lit(1.0), lambda acc, x: acc - x), F.lit(0.0)
    )
