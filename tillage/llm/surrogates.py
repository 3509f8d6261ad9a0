"""Pseudonymize PII with synthetic values of the same entity type, using only DataFrame operations.

Surrogates preserve format so that the text still reads naturally: a phone number keeps its layout, and a given name
keeps its gender and script. The mapping from entities to surrogates is one-to-one across the whole corpus.
Surrogates are derived from a secret key and cannot be reversed by brute force without it.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.llm.entities import (
    GENERATED_ENTITY_TYPES,
    STRUCTURED_ENTITY_TYPES,
    WORD_END,
    WORD_START,
    EntityType,
    in_case_of,
    extract_name_words,
)
from tillage.llm.expressions import cut_at, let, running_sum, text_or_empty
from tillage.llm.joins import join_lookup
from tillage.llm.names import GIVEN_NAMES, GivenNames
from tillage.session import union_by_name
from tillage.storage.scratch import stage

MAX_ATTEMPTS = 12

_STRUCTURED_ENTITY_PATTERN = "|".join(
    entity_type.pattern for entity_type in STRUCTURED_ENTITY_TYPES.values()
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, length: int>>"


def replace_personal_data(
    docs: DataFrame,
    key: str,
    given_names: GivenNames = GIVEN_NAMES,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Replace PII in `docs` and return `doc_id`, the rewritten `text` and its `surrogates`.

    Every input row is preserved, including duplicates and null ids. `surrogates` lists the `kind`, `start` and `length`
    of each replacement in the rewritten text. Email and IP addresses and phone, card and social security numbers are
    detected by regex. Person names are detected by a title or one of the `given_names` followed by a surname, and
    standalone mentions of those names in the same document are replaced too.
    Null texts and texts with no detected PII are returned unchanged and are never shuffled.

    The key appears in query plans in a reversible form, so protect Spark's logs as well as the key itself.
    """
    texts_df = docs.select("doc_id", "text")
    text = text_or_empty("text")
    name_words = extract_name_words(text, given_names)
    has_pii = text.rlike(f"{WORD_START}(?:{_STRUCTURED_ENTITY_PATTERN}){WORD_END}") | (
        F.size(name_words) > 0
    )
    unchanged_df = texts_df.filter(~has_pii).withColumn(
        "surrogates", F.array().cast(_SPANS_SCHEMA)
    )

    # Sort descending so that a compound name matches before its prefix does.
    alternation = F.concat_ws(
        "|", F.lit(_STRUCTURED_ENTITY_PATTERN), F.sort_array(name_words, asc=False)
    )
    segments = cut_at(
        text, F.concat(F.lit(f"{WORD_START}(?:"), alternation, F.lit(f"){WORD_END}"))
    ).alias("pieces")
    segmented_df = stage(
        texts_df.filter(has_pii).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", segments
        )
    )

    given_name_map = _build_given_name_map(key, given_names)
    mentions_df = stage(
        _with_entity_identity(
            segmented_df.select(
                "row", F.posexplode("pieces.found").alias("place", "mention")
            ),
            given_name_map,
        )
    )
    surrogates_df = assign_surrogates(
        mentions_df.filter("kind != 'given_name'"), key, max_attempts
    )
    replacement = F.coalesce(
        F.when(
            F.col("kind") == "given_name",
            in_case_of(F.col("mention"), given_name_map[F.col("identity")]),
        ),
        F.when(F.col("surrogate").startswith("["), F.col("surrogate")),
        _dispatch_by_entity_type(
            lambda entity_type: entity_type.dress(F.col("mention"), F.col("surrogate"))
        ),
    )
    replacements_df = join_lookup(
        mentions_df, surrogates_df, ["kind", "identity"]
    ).select("row", "place", "kind", replacement.alias("new"))
    sorted_changes = F.sort_array(F.collect_list(F.struct("place", "kind", "new")))
    changes_df = stage(
        replacements_df.groupBy("row").agg(sorted_changes.alias("changes"))
    )
    return unchanged_df.unionByName(
        _rewrite_texts(join_lookup(segmented_df, changes_df, "row"))
    )


def assign_surrogates(
    mentions_df: DataFrame, key: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return a staged lookup table with one `surrogate` per `kind` and `identity` in the already staged `mentions_df`.

    Each attempt derives one candidate per entity from the key. The entity is retried if its candidate collides with a
    real entity in the corpus, an assigned surrogate, or the candidate of an identity that sorts earlier. If no unused
    value is found in `max_attempts`, it falls back to a unique keyed placeholder such as `[ipv4:3f9c...]`.
    """
    pending_df = stage(mentions_df.select("kind", "identity").distinct())
    reserved_dfs = [pending_df.select("kind", F.col("identity").alias("surrogate"))]
    assigned_dfs = []
    # Reserved values have a null identity, so they sort ahead of any colliding candidate.
    is_accepted = (
        F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity"))
        == 1
    )
    for attempt in range(max_attempts):
        if pending_df.isEmpty():
            break
        seeded_df = pending_df.withColumn(
            "seed",
            _hmac_sha256(
                key, F.concat_ws(":", "kind", F.lit(str(attempt)), "identity")
            ),
        )
        candidates_df = seeded_df.select(
            "kind", "identity", _generate_candidate(attempt).alias("surrogate")
        )
        checked_df = stage(
            union_by_name([candidates_df, *reserved_dfs])
            .withColumn("granted", is_accepted)
            .filter("identity IS NOT NULL")
        )
        assigned_dfs.append(checked_df.filter("granted").drop("granted"))
        reserved_dfs.append(assigned_dfs[-1].drop("identity"))
        pending_df = checked_df.filter("NOT granted").select("kind", "identity")
    placeholder = F.format_string(
        "[%s:%.24s]", "kind", _hmac_sha256(key, F.concat_ws(":", "kind", "identity"))
    )
    return stage(
        union_by_name([*assigned_dfs, pending_df.withColumn("surrogate", placeholder)])
    )


def _generate_candidate(attempt: int) -> Column:
    return let(
        F.col("seed"),
        lambda seed: _dispatch_by_entity_type(
            lambda entity_type: entity_type.invent(F.col("identity"), seed, attempt)
        ),
    )


def _with_entity_identity(mentions_df: DataFrame, given_name_map: Column) -> DataFrame:
    mention = F.col("mention")
    structured_kinds = (
        F.when(mention.rlike(f"^(?:{entity_type.pattern})$"), kind)
        for kind, entity_type in STRUCTURED_ENTITY_TYPES.items()
    )
    name_kind = F.when(given_name_map[F.lower(mention)].isNull(), "surname").otherwise(
        "given_name"
    )
    identity = F.coalesce(
        _dispatch_by_entity_type(lambda entity_type: entity_type.identity(mention)),
        F.lower(mention),
    )
    return mentions_df.withColumn(
        "kind", F.coalesce(*structured_kinds, name_kind)
    ).withColumn("identity", identity)


def _rewrite_texts(df: DataFrame) -> DataFrame:
    def build_span(change: Column, end: Column) -> Column:
        length = F.length(change["new"])
        return F.struct(
            change["kind"].alias("kind"),
            (end - length).alias("start"),
            length.alias("length"),
        )

    parts = F.zip_with(
        "pieces.gaps",
        "changes.new",
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    end_offsets = running_sum(
        F.transform(F.slice(parts, 1, F.size("changes")), lambda part: F.length(part))
    )
    spans = F.zip_with("changes", end_offsets, build_span)
    return df.select(
        "doc_id", F.array_join(parts, "").alias("text"), spans.alias("surrogates")
    )


def _dispatch_by_entity_type(build_expr: Callable[[EntityType], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, build_expr(entity_type))
            for kind, entity_type in GENERATED_ENTITY_TYPES.items()
        )
    )


def _build_given_name_map(key: str, given_names: GivenNames) -> Column:
    """Map each lowercase given name to another of the same script and gender, using a keyed cyclic permutation.

    A large corpus contains every listed name, so no unused name is available as a surrogate. A cyclic permutation
    keeps the mapping one-to-one and never maps a name to itself.
    """
    name_map = {}
    for names in given_names.values():
        cycle = sorted(
            set(map(str.lower, names)),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(cycle) < 2 or name_map.keys() & cycle:
            raise ValueError(
                "each script and gender needs at least two given names that no other has"
            )
        name_map.update(zip(cycle, cycle[1:] + cycle[:1]))
    return F.str_to_map(
        F.lit(",".join(f"{name}:{surrogate}" for name, surrogate in name_map.items()))
    )


def _hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of `message`, keyed with the SHA-256 digest of `key`."""
    if not key:
        raise ValueError("the key must not be empty")
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )
