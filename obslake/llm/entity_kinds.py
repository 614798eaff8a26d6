"""PII entity kinds: detection patterns, mention normalisation and surrogate generation."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from obslake.llm.person_names import GENDERED_ENDINGS, LETTERS

_HEX_DIGITS = "0123456789abcdef"
_SEPARATOR = r"[ ./()-]"

# Street types by language, and the particles that join them to a street name.
_STREET_WORDS = {
    "de": "allee|gasse|platz|strasse|straße|weg",
    "en": "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St",
    "es": "Avenida|Calle|Paseo|Plaza",
    "fr": "allée|avenue|boulevard|impasse|rue",
}
_PARTICLES = "de|del|des|du|la"


@dataclass(frozen=True)
class EntityKind:
    """A kind of PII. A mention is a preserved `prefix` plus a body, whose normalised form (`identity`) is the entity key.

    `draw` takes an identity and a random seed and returns a surrogate in the same format. If `separated` is set,
    spaces and punctuation are treated as formatting. Identities ignore case unless `case_sensitive` is set.
    """

    name: str
    pattern: str
    draw: Callable[[Column, Column], Column]
    prefix: str = ""
    separated: bool = False
    case_sensitive: bool = False

    def identity(self, mention: Column) -> Column:
        body = self._body(mention)
        body = F.regexp_replace(body, _SEPARATOR, "") if self.separated else body
        return body if self.case_sensitive else F.lower(body)

    def written_like(self, mention: Column, surrogate: Column) -> Column:
        """Format the normalised `surrogate` with the prefix, separators and casing of `mention`."""
        prefix = F.regexp_extract(mention, f"^(?:{self.prefix})?", 0)
        body = self._body(mention)
        if self.case_sensitive:
            return F.concat(prefix, surrogate)

        def replace_character(character: Column, index: Column) -> Column:
            position = (
                F.length(F.regexp_replace(F.left(body, index), _SEPARATOR, ""))
                if self.separated
                else index
            )
            replacement = F.substring(surrogate, position + 1, 1)
            is_separator = character.rlike(_SEPARATOR) & self.separated
            return (
                F.when(is_separator, character)
                .when(character != F.lower(character), F.upper(replacement))
                .otherwise(replacement)
            )

        extra_characters = F.substr(surrogate, F.length(self.identity(mention)) + 1)
        return F.concat(
            prefix, _map_characters(body, replace_character), extra_characters
        )

    def _body(self, mention: Column) -> Column:
        return (
            F.regexp_replace(mention, f"^(?:{self.prefix})", "")
            if self.prefix
            else mention
        )


def pick_character(alphabet: Column | str, seed: Column, index: Column | int) -> Column:
    """Pick a character from `alphabet` deterministically for the given seed and index."""
    return F.substring(
        F.lit(alphabet), _seeded_randint(F.length(F.lit(alphabet)), seed, index) + 1, 1
    )


def _seeded_randint(upper_bound: Column, seed: Column, index: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(index)), upper_bound).cast("int")


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), func), ""
    )


def _randomise_characters(value: Column, seed: Column, *alphabets: str) -> Column:
    """Replace each character with a random one from the first alphabet containing it, leaving others unchanged."""

    def replace_character(character: Column, index: Column) -> Column:
        choices = (
            F.when(
                F.lit(alphabet).contains(character),
                pick_character(alphabet, seed, index),
            )
            for alphabet in alphabets
        )
        return F.coalesce(*choices, character)

    return _map_characters(value, replace_character)


def _generate_pronounceable(value: Column, seed: Column) -> Column:
    """Randomise digits and replace letters with alternating consonants and vowels of their script (Latin by default)."""

    def replace_character(character: Column, index: Column) -> Column:
        scripts = [
            (rf"\p{{Is{script}}}", letters) for script, letters in LETTERS.items()
        ]
        character_classes = [
            (r"\p{N}", (string.digits,) * 2),
            *scripts,
            (r"[\p{L}\p{M}]", LETTERS["Latin"]),
        ]
        alphabets = F.coalesce(
            *(
                F.when(character.rlike(pattern), F.lit(list(pair)))
                for pattern, pair in character_classes
            )
        )
        return F.coalesce(
            pick_character(F.get(alphabets, index % 2), seed, index), character
        )

    return _map_characters(value, replace_character)


def _make_suffix_preserving_generator(
    suffix_pattern: str,
) -> Callable[[Column, Column], Column]:
    def generate(value: Column, seed: Column) -> Column:
        return F.concat(
            _generate_pronounceable(F.regexp_replace(value, suffix_pattern, ""), seed),
            F.regexp_extract(value, suffix_pattern, 0),
        )

    return generate


def _generate_number(value: Column, seed: Column) -> Column:
    """Generate digits that start with 0 exactly when the original does, since that marks a national phone number."""
    first_digit = F.when(value.startswith("0"), "0").otherwise(
        pick_character("2345678", seed, -1)
    )
    return F.concat(
        first_digit,
        _randomise_characters(F.substr(value, F.lit(2)), seed, string.digits),
    )


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a number with the same first digit and Luhn checksum, so it is valid exactly when the original is."""

    def compute_luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 1, F.translate(digit, string.digits, "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        return F.aggregate(
            F.transform(F.split(F.reverse(number), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    payload = F.concat(
        F.left(value, F.lit(1)),
        _randomise_characters(F.substr(value, F.lit(3)), seed, string.digits),
    )
    return F.concat(
        payload,
        F.pmod(
            compute_luhn_sum(value) - compute_luhn_sum(F.concat(payload, F.lit("0"))),
            F.lit(10),
        ).cast("string"),
    )


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits (ISO 7064, modulo 97)."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))
    account = _randomise_characters(
        account, seed, string.digits, string.ascii_lowercase
    )
    digits = _map_characters(
        F.concat(account, country, F.lit("00")),
        lambda character, _: F.conv(character, 36, 10),
    )
    remainder = F.aggregate(
        F.split(digits, ""),
        F.lit(0),
        lambda acc, digit: (acc * 10 + digit.cast("int")) % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4(value: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address, preserving the number of digits in each octet."""

    def generate_octet(original: Column, index: Column) -> Column:
        lower_bound, upper_bound = (
            F.get(F.lit([0, 10, 100, 256]), F.length(original) + offset)
            for offset in (-1, 0)
        )
        return (
            lower_bound + _seeded_randint(upper_bound - lower_bound, seed, index)
        ).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_secret(value: Column, seed: Column) -> Column:
    return (
        F.when(
            value.rlike("^[0-9a-f-]+$"), _randomise_characters(value, seed, _HEX_DIGITS)
        )
        .when(
            value.rlike("^[0-9A-F-]+$"),
            _randomise_characters(value, seed, _HEX_DIGITS.upper()),
        )
        .otherwise(
            _randomise_characters(
                value,
                seed,
                string.digits,
                string.ascii_lowercase,
                string.ascii_uppercase,
            )
        )
    )


def _generate_street_address(value: Column, seed: Column) -> Column:
    """Generate a house number and street name, preserving the street type."""
    preserved_words = "|".join([*_STREET_WORDS.values(), _PARTICLES]).lower().split("|")

    def replace_token(token: Column, index: Column) -> Column:
        token_seed = F.concat(seed, index.cast("string"))
        replacement = F.when(
            token.rlike(r"^\d"), _generate_number(token, token_seed)
        ).otherwise(_generate_pronounceable(token, token_seed))
        return F.when(token.isin(preserved_words), token).otherwise(replacement)

    return F.array_join(
        F.transform(
            F.split(value, f"(?<= )|(?=(?:{_STREET_WORDS['de']})? )"), replace_token
        ),
        "",
    )


_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,40}+"
_STREET_NAME = rf" (?:(?:{_PARTICLES}) ){{0,2}}{_CAPITALISED_WORD}(?:[ -]{_CAPITALISED_WORD}){{0,2}}"
_HOUSE_NUMBER = r"\d{1,5}+(?![ .,/-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
# API key prefixes used by well-known services.
_KEY_PREFIXES = (
    r"AKIA|ASIA|AIza|gh[opsru]_|glpat-|sk-|[ps]k_live_|[ps]k_test_|xox[abprs]-"
)
_SECRET_LOOKBEHIND = r"""(?:(?<=[:=] ?["']?)(?<=(?i:key|passwd|password|secret|token)["']? ?[:=] ?["']?)|(?<=Bearer ))"""

# In order of precedence. Card numbers need not pass the Luhn check: a mistyped one can still identify its owner.
PATTERNED_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{M}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{M}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _make_suffix_preserving_generator(r"\.[^.]+$"),
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d[A-Z\d]{0,2})?",
        _generate_iban,
        separated=True,
    ),
    EntityKind(
        "card",
        r"\d{4}(?<!\d\.\d{4})(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _generate_card_number,
        separated=True,
    ),
    EntityKind("national_id", r"\d{3}-\d\d-\d{4}", _generate_number, separated=True),
    EntityKind(
        "ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _generate_ipv4
    ),
    EntityKind(
        "hex_address",
        rf"{_HEX_GROUP}:(?:(?:{_HEX_GROUP}:){{4,6}}|(?:{_HEX_GROUP}:){{1,5}}:(?:{_HEX_GROUP}:){{0,4}}){_HEX_GROUP}",
        lambda value, seed: _randomise_characters(value, seed, string.digits, "abcdef"),
    ),
    EntityKind(
        "phone",
        r"(?=[+(\d])(?:(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ ./()-]{0,2}\d){7,14}|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4})",
        _generate_number,
        prefix=r"\+[17]|\+\d\d|1(?=[ .-])",
        separated=True,
    ),
    EntityKind(
        "street_address",
        rf"(?=\d)(?<!\d[.,:]){_HOUSE_NUMBER}(?: (?:{_CAPITALISED_WORD} ){{1,3}}(?:{_STREET_WORDS['en']})"
        rf"|,? (?:{_STREET_WORDS['fr']}){_STREET_NAME})"
        rf"|(?=\p{{Lu}})(?:{_CAPITALISED_WORD}(?= \d)(?<={_STREET_WORDS['de']})"
        rf"|(?:{_STREET_WORDS['es']}){_STREET_NAME},?) {_HOUSE_NUMBER}",
        _generate_street_address,
    ),
    EntityKind(
        "secret",
        rf"(?=[\w+/.-]{{8}})(?:\p{{XDigit}}{{32,}}+|(?:{_KEY_PREFIXES})(?=[\w-]{{0,40}}\d)[\w-]{{16,}}+"
        r"|(?<=\n)(?<=PRIVATE KEY-----\r?\n)[\w+/=\r\n]++(?=-----END)"
        rf"|{_SECRET_LOOKBEHIND}(?=[\w+/.-]{{0,40}}\d)[\w+/-]++(?:\.[\w+/-]++){{0,2}})",
        _generate_secret,
        prefix=rf"(?:{_KEY_PREFIXES})(?=.{{16}})",
        case_sensitive=True,
    ),
)

# A single token of a person's name. Detection relies on the surrounding words as well as the pattern.
NAME_KIND = EntityKind(
    "name",
    r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?",
    _make_suffix_preserving_generator(f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$"),
)
KINDS = (*PATTERNED_KINDS, NAME_KIND)
