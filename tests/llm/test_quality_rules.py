"""Tests for the quality rules against reference SQL and formulas, and on natural prose and synthetic junk text."""

import math
import random
from collections import Counter

import pytest

from obslake.llm.languages import PROFILES
from obslake.llm.quality_rules import (
    DistanceLimit,
    QualityRules,
    assess_quality,
    fit_profiles,
    keep_passing,
)
from obslake.llm.queries import quality_verdicts
from obslake.sql_statements import load_statement
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ENGLISH = (
    "The harbour was quiet when the first boats came in, and the men on the quay had little to say to each other. "
    "It had rained for most of the night. By seven o'clock the market was open, and a line of carts stood along the "
    "wall that runs from the church to the old customs house (built in 1821). Nobody expected a good catch."
)
GERMAN = (
    "Der Hafen lag still, als die ersten Boote kamen, und die Männer am Kai hatten sich wenig zu sagen. Es hatte fast "
    "die ganze Nacht geregnet. Um sieben Uhr war der Markt geöffnet, und eine Reihe von Karren stand an der Mauer, die "
    "von der Kirche bis zu dem alten Zollhaus führt. Mit einem guten Fang rechnete niemand."
)


def run_text_measures_sql(path):
    return run_sql(
        f"WITH documents AS (FROM '{path}') FROM ({load_statement('text_measures')})",
        "",
    )


def test_sample_corpus_metrics_match_sql(spark, small_data):
    expected = run_text_measures_sql(f"{small_data}/documents.parquet")
    assert_tables_equal(
        quality_verdicts(spark, small_data).select(expected.column_names), expected
    )


def test_edge_case_and_repetitive_text_metrics_match_sql(spark, tmp_path):
    rng = random.Random(4)
    repetitive_rows = [
        (100 + n, "".join(rng.choices(["a", "b", "A", "#", " ", " ", "\n"], k=n)))
        for n in range(300)
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + repetitive_rows)
    docs_df.write.parquet(f"{tmp_path}/rows")
    expected = run_text_measures_sql(f"{tmp_path}/rows/*.parquet")
    actual = assess_quality(with_conflicting_columns(docs_df)).toArrow()
    assert_tables_equal(actual.select(expected.column_names), expected)
    assert set(to_sorted_rows(actual.select(["base_failed", "kept"]))) == {
        (True, False),
        (False, True),
        (False, False),
    }


def test_distances_match_jensen_shannon_formula(spark):
    def compute_js_distance(counts, percentages):
        pairs = [
            (counts[name] / counts.total(), percent / 100)
            for name, percent in percentages.items()
        ]
        return math.sqrt(
            sum(x * math.log2(2 * x / (p + q)) for p, q in pairs for x in (p, q) if x)
            / 2
        )

    profile = PROFILES["en"]
    [row] = assess_quality(
        documents(spark, [(1, "The cat, (the) und of É! 42 #")]),
        QualityRules(profiles={"en": profile}),
    ).collect()
    char_counts = Counter(
        space=7, lower=13, upper=2, stop=1, digit=2, emphasis=1, quote=2, symbol=1
    )
    word_percentages = {**profile.words, "": 100 - sum(profile.words.values())}
    assert row.language == "en"
    assert row.character_distance == pytest.approx(
        compute_js_distance(char_counts, profile.characters)
    )
    assert row.word_distance == pytest.approx(
        compute_js_distance(Counter({"the": 2, "of": 1, "": 5}), word_percentages)
    )


def test_keeps_prose_regardless_of_language_tag_and_drops_junk(spark):
    clean_rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, GERMAN, "fr"),
        (4, generate_text(4, 900, "es"), None),
    ]
    clean_rows += [
        (13, f"{generate_text(6, 400)}\n{generate_text(7, 400, 'fr')}", "en")
    ]
    words = generate_text(5, 300).split()
    junk_rows = [
        (5, generate_text(5).upper(), "en"),
        (6, " | ".join(words), "en"),
        (7, " ".join(f"{word}###" for word in words), None),
        (8, " ".join(word for word in words if len(word) > 5), "en"),
        (9, " ".join(map(str, range(1000, 1100))), "en"),
        (10, ENGLISH + f" {ENGLISH}", "en"),
    ]
    unprofiled_rows = [(11, junk_rows[3][1], "fi"), (12, "liian lyhyt", "fi")]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + junk_rows + unprofiled_rows)
    )
    assert_tables_equal(
        keep_passing(docs_df), docs_df.filter("doc_id in (1, 2, 3, 4, 11, 13)")
    )
    assert [
        row[1]
        for row in to_sorted_rows(assess_quality(docs_df).select("doc_id", "language"))[
            :4
        ]
    ] == ["en", "de", "de", "es"]


def test_drops_junk_for_profiled_and_undetermined_language_tag_variants(spark):
    checked_tags = [
        "en-US",
        "EN",
        " en ",
        "de_AT.UTF-8",
        "eng_Latn",
        "French",
        "und",
        "UND-Latn",
        "unknown",
        "",
        " ",
        None,
    ]
    unprofiled_tags = ["fi", "FI-fi", "enm"]
    # The junk texts are synthetic.
    texts = [ENGLISH, ENGLISH.upper(), ENGLISH.replace(" ", "### ")]
    docs_df = documents(
        spark,
        [
            (n, text, lang)
            for n, text in enumerate(texts)
            for lang in checked_tags + unprofiled_tags
        ],
    )
    expected = [(0, lang) for lang in checked_tags] + [
        (n, lang) for n in range(3) for lang in unprofiled_tags
    ]
    assert set(to_sorted_rows(keep_passing(docs_df).select("doc_id", "lang"))) == set(
        expected
    )


def test_regional_profile_applies_to_base_language(spark):
    docs_df = documents(
        spark,
        [(n, ENGLISH.upper(), lang) for n, lang in enumerate(["en-GB", "en", "de"])],
    )
    result_df = assess_quality(
        docs_df, QualityRules(profiles={"en-GB": PROFILES["en"]})
    )
    assert to_sorted_rows(result_df.select("doc_id", "kept")) == [
        (0, False),
        (1, False),
        (2, True),
    ]


def test_distance_limits_do_not_reject_very_short_text(spark):
    rules = QualityRules(min_words=1, common_words=DistanceLimit(0.3, 0, 50))
    docs_df = documents(
        spark, [(1, "OK!"), (2, " ".join(f"OK{number}!" for number in range(49)))]
    ).drop("lang")
    assert to_sorted_rows(assess_quality(docs_df, rules).select("doc_id", "kept")) == [
        (1, True),
        (2, False),
    ]


def test_fits_profile_for_new_language(spark):
    reference_df = documents(
        spark,
        [
            (1, "Ja on ja.", "fi"),
            (2, "ja on se", "fi"),
            (3, None, "et"),
            (4, "other", None),
        ],
    )
    [(lang, profile)] = fit_profiles(reference_df, ["fi", "et"], common_words=2).items()
    assert lang == "fi" and profile.words == pytest.approx({"ja": 50, "on": 100 / 3})
    assert profile.characters["space"] == pytest.approx(400 / 17)
    assert sum(profile.characters.values()) == pytest.approx(100)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
