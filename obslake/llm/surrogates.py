"""Pseudonymize personal data (PII) with surrogates: synthetic values of the same kind that keep the text readable.

Each entity maps to one surrogate across the corpus, regardless of how its mentions are formatted, and no two entities
share a surrogate. Only documents containing PII are materialized and shuffled. Uses built-in column functions only.
"""

from __future__ import annotations

import hmac
import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.columns import null_to_empty, with_columns_evaluated_once
from obslake.llm.entity_kinds import (
    KINDS,
    NAME_KIND,
    PATTERNED_KINDS,
    EntityKind,
    pick_character,
)
from obslake.llm.person_names import GIVEN_NAMES, TITLES
from obslake.operators.lookup import salted_lookup
from obslake.session import materialize

# After this many collisions, the format is considered exhausted and each further attempt appends one more digit.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_ENTITY_PATTERN = "|".join(kind.pattern for kind in PATTERNED_KINDS)
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?=(?:{_GIVEN_NAME_PATTERN}) ))"
    rf"({NAME_KIND.pattern}(?: (?:\p{{Lu}}\. )?{NAME_KIND.pattern}){{0,2}})"
)
_REPLACEMENTS_SCHEMA = "array<struct<kind: string, surrogate: string>>"


def replace_personal_data(documents: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII in `text` with surrogates, preserving all rows and columns of `documents`.

    Detects e-mail, street, IP and MAC addresses; phone, card, bank account and social security numbers; secrets
    and private keys; and names that follow a title or begin with a common given name. Each word of a detected
    name is replaced wherever it appears capitalised in that document. Surrogates preserve formatting, case,
    script, check digit validity and gender.

    Surrogates are derived from a hash keyed with `secret_key`, so the result is deterministic for a given corpus
    and key. The key appears in the query plan: keep event logs private. No surrogate equals a value detected in
    the corpus, except that common given names are permuted among themselves.

    Text without PII, including null or empty text, is returned unchanged. Duplicate rows are preserved and get
    the same text. No other column is inspected, so nulls and names there have no effect.
    """
    return _rewrite_documents(documents, secret_key).select("row.*")


def build_replacement_report(documents: DataFrame, secret_key: str) -> DataFrame:
    """Like `replace_personal_data`, but return only `doc_id`, the new `text`, `n_replaced` and ordered `replacements`."""
    n_replaced = F.size("replacements").cast("long").alias("n_replaced")
    return _rewrite_documents(documents.select("doc_id", "text"), secret_key).select(
        "row.*", n_replaced, "replacements"
    )


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `identity`) pair.

    Each attempt generates one candidate per entity and rejects those that match an original value or an assigned
    surrogate. When candidates collide, the smallest identity wins. Rejected entities are retried.
    """
    originals = materialize(entities.select("kind", "identity").distinct())
    mapped_name = F.when(
        F.col("kind") == NAME_KIND.name,
        F.try_element_at(_build_given_name_map(secret_key), F.col("identity")),
    )
    assigned = originals.withColumn("surrogate", mapped_name).filter(
        F.isnotnull("surrogate")
    )
    pending = originals.filter(F.isnull(mapped_name))
    for attempt in count():
        if pending.isEmpty():
            break
        inner_hash = F.sha2(
            F.concat_ws("|", F.lit(f"{secret_key}|{attempt}"), "kind", "identity"), 256
        )
        seed = F.sha2(F.concat(F.lit(secret_key), inner_hash), 256)
        candidate = _dispatch_by_kind(
            lambda kind: kind.draw(F.col("identity"), F.col("seed"))
        )
        suffix_digits = (
            pick_character(string.digits, F.col("seed"), -2 - n)
            for n in range(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
        )
        candidates = with_columns_evaluated_once(
            with_columns_evaluated_once(pending, seed=seed),
            surrogate=F.concat(candidate, *suffix_digits),
        )
        used_values = assigned.select("kind", "surrogate").union(originals)
        accepted = materialize(
            candidates.join(used_values, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("identity").alias("identity"))
        )
        assigned = assigned.unionByName(accepted)
        pending = materialize(pending.join(accepted, ["kind", "identity"], "left_anti"))
    return assigned


def _rewrite_documents(documents: DataFrame, secret_key: str) -> DataFrame:
    """Return each document as a `row` struct with pseudonymized text, along with its `replacements`."""
    if not secret_key:
        raise ValueError("Surrogates need a secret key.")
    has_pii = null_to_empty("row.text").rlike(
        f"{_START}(?:{_ENTITY_PATTERN}|{_PERSON_PATTERN}){_END}"
    )
    flagged_docs = with_columns_evaluated_once(
        documents.select(F.struct("*").alias("row")), is_personal=has_pii
    )

    full_names = F.array_join(
        F.regexp_extract_all("row.text", F.lit(f"{_START}{_PERSON_PATTERN}{_END}"), 1),
        " ",
    )
    names = F.array_distinct(
        F.regexp_extract_all(full_names, F.lit(NAME_KIND.pattern), 0)
    )
    # Sort descending so the regex tries a compound name before its prefix.
    pii_docs = with_columns_evaluated_once(
        flagged_docs.filter("is_personal"), names=F.sort_array(names, asc=False)
    )
    pattern = F.concat(
        F.lit(f"{_START}(?:"),
        F.concat_ws("|", F.lit(_ENTITY_PATTERN), "names"),
        F.lit(f"){_END}"),
    )
    pii_docs = pii_docs.withColumn(
        "mentions", F.regexp_extract_all("row.text", pattern, 0)
    )
    pii_docs = materialize(
        pii_docs.withColumn("number", F.monotonically_increasing_id())
    )

    mention = F.col("mention")
    # Default to "secret": a secret in an assignment is detected by its preceding context, so it alone can't match in isolation.
    kind_name = F.coalesce(
        F.when(F.array_contains("names", mention), NAME_KIND.name),
        *(
            F.when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
            for kind in PATTERNED_KINDS
        ),
        F.lit("secret"),
    )
    mentions = pii_docs.select(
        "number", "names", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = with_columns_evaluated_once(mentions, kind=kind_name).drop("names")
    mentions = materialize(
        mentions.withColumn(
            "identity", _dispatch_by_kind(lambda kind: kind.identity(mention))
        )
    )

    formatted_surrogate = _dispatch_by_kind(
        lambda kind: kind.written_like(mention, F.col("surrogate"))
    )
    replacements = (
        salted_lookup(
            mentions,
            assign_surrogates(mentions, secret_key),
            ["kind", "identity"],
            ["number", "place"],
        )
        .select(
            "number",
            F.struct(
                "place",
                F.struct("kind", formatted_surrogate.alias("surrogate")).alias("new"),
            ).alias("edit"),
        )
        .groupBy("number")
        .agg(F.sort_array(F.collect_list("edit"))["new"].alias("replacements"))
    )
    segments = F.split("row.text", pattern)
    rewritten_segments = F.zip_with(
        segments,
        "replacements.surrogate",
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    rewritten_docs = pii_docs.join(replacements, "number", "left").select(
        F.col("row")
        .withField("text", F.array_join(rewritten_segments, ""))
        .alias("row"),
        "replacements",
    )
    unchanged_docs = flagged_docs.filter(~F.col("is_personal")).select(
        "row", F.array().cast(_REPLACEMENTS_SCHEMA).alias("replacements")
    )
    return unchanged_docs.union(rewritten_docs)


def _dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in KINDS)
    )


def _build_given_name_map(secret_key: str) -> Column:
    """Map each common given name to the next one of the same script and gender, in cyclic HMAC order."""
    name_map: dict[str, str] = {}
    for names in GIVEN_NAMES.values():
        sorted_names = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        name_map |= zip(sorted_names, sorted_names[1:] + sorted_names[:1], strict=True)
    return F.map_from_arrays(F.lit(list(name_map)), F.lit(list(name_map.values())))
