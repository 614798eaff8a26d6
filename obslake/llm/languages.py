"""Per-language reference histograms of character classes and common words, for comparing documents with typical prose."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Regex character classes, without the enclosing brackets. A character belongs to the first class it matches.
CHARACTER_CLASSES = {
    "space": r"\s",
    "lower": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "upper": r"\p{Lu}\p{Lt}",
    "stop": r".,;:。、，",
    "digit": r"\p{N}",
    "emphasis": r"!?¡¿",
    "quote": r"'\"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}",
    "symbol": r"\S",
}

# Labels for an undetermined language, and groups of aliases for the same language.
UNDETERMINED = {
    "",
    "und",
    "mul",
    "zxx",
    "un",
    "unk",
    "unknown",
    "xx",
    "none",
    "null",
    "n/a",
}
ALIASES = (
    {"de", "deu", "ger", "german"},
    {"en", "eng", "english"},
    {"es", "spa", "spanish"},
    {"fr", "fra", "fre", "french"},
)


@dataclass(frozen=True)
class LanguageProfile:
    """Expected frequencies, in percent, of each class in `CHARACTER_CLASSES` and of each common word."""

    characters: Mapping[str, float]
    words: Mapping[str, float]


# Approximate percentages for edited Latin-script prose. German differs because it capitalises nouns.
_LATIN_PROSE = {
    "space": 16.5,
    "lower": 77.5,
    "upper": 2.5,
    "stop": 2.3,
    "digit": 0.5,
    "emphasis": 0.1,
    "quote": 0.5,
    "symbol": 0.1,
}
_GERMAN_PROSE = _LATIN_PROSE | {"space": 14.0, "upper": 5.0}

# The twenty or so most frequent function words per language, with their approximate percentages in running text.
PROFILES = {
    "de": LanguageProfile(
        _GERMAN_PROSE,
        {
            "der": 3.2,
            "die": 3.2,
            "und": 2.5,
            "in": 1.7,
            "den": 1.1,
            "das": 1.1,
            "von": 1.0,
            "zu": 1.0,
            "mit": 0.9,
            "ist": 0.8,
            "sich": 0.7,
            "im": 0.7,
            "auf": 0.7,
            "für": 0.7,
            "nicht": 0.7,
            "des": 0.7,
            "ein": 0.7,
            "dem": 0.6,
            "eine": 0.6,
            "es": 0.6,
            "als": 0.5,
            "auch": 0.5,
        },
    ),
    "en": LanguageProfile(
        _LATIN_PROSE,
        {
            "the": 6.0,
            "of": 3.0,
            "and": 2.7,
            "to": 2.6,
            "a": 2.1,
            "in": 1.9,
            "that": 1.1,
            "is": 1.0,
            "it": 1.0,
            "for": 0.9,
            "was": 0.9,
            "on": 0.7,
            "with": 0.7,
            "as": 0.7,
            "be": 0.6,
            "by": 0.5,
            "at": 0.5,
            "this": 0.5,
            "are": 0.5,
            "from": 0.4,
            "not": 0.4,
            "have": 0.4,
        },
    ),
    "es": LanguageProfile(
        _LATIN_PROSE,
        {
            "de": 6.5,
            "la": 4.1,
            "que": 3.1,
            "el": 3.0,
            "en": 2.8,
            "y": 2.7,
            "a": 2.1,
            "los": 1.7,
            "se": 1.3,
            "del": 1.2,
            "las": 1.1,
            "un": 1.1,
            "por": 1.0,
            "con": 1.0,
            "no": 1.0,
            "una": 0.9,
            "su": 0.7,
            "para": 0.7,
            "es": 0.7,
            "al": 0.6,
            "lo": 0.6,
            "como": 0.5,
        },
    ),
    "fr": LanguageProfile(
        _LATIN_PROSE,
        {
            "de": 5.0,
            "la": 2.7,
            "le": 2.2,
            "et": 2.1,
            "les": 1.8,
            "à": 1.8,
            "des": 1.6,
            "en": 1.4,
            "un": 1.1,
            "du": 1.1,
            "une": 1.0,
            "est": 1.0,
            "que": 0.9,
            "il": 0.8,
            "dans": 0.8,
            "pour": 0.8,
            "qui": 0.8,
            "par": 0.6,
            "au": 0.6,
            "sur": 0.6,
            "pas": 0.6,
            "avec": 0.4,
        },
    ),
}
