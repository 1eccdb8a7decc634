"""Entity resolution for history rows that refer to the same customer.

Many people share a name, and a household shares phones and accounts, so neither is sufficient alone. Two rows match
if they share a blocking key (a phone or an id) and their *match distance* is within a threshold. The distance is the
normalized edit distance between their names, ignoring case, accents, punctuation and word order, plus a small penalty
for each additional person with the same key. Widely shared placeholder numbers therefore produce no candidate pairs.

Rows with different customer ids are never merged, even transitively. Rows without a customer id are assigned
to the customer with the lowest match distance, and remain separate if there is a tie.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.operators.graph import connected_components
from lakeweir.operators.history import VERSION_ID
from lakeweir.operators.shape import evaluate_once
from lakeweir.operators.skew import add_group_aggregates, join_lookup
from lakeweir.plans.consent_model import PHONE_COLUMN
from lakeweir.plans.consent_reports import get_linking_ids
from lakeweir.session import materialize, materialize_as_table

CUSTOMER_ID = "uai_id"

# Allows about one edit per six characters. Identical names match unless about twenty people share the blocking key.
MAX_MATCH_DISTANCE = 0.175
SHARED_KEY_PENALTY = 0.01

# Maps Latin letters with an accent or a stroke to their base letter.
_ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
} | {"ø": "o", "ł": "l", "đ": "d"}

# A claim is a distinct combination of blocking key (phone or id), tokenized name and optional customer id.
_CLAIM_COLUMNS = ["evidence", "words", CUSTOMER_ID]


def tokenize_name(name: Column) -> Column:
    """Split a name into lower-case tokens without accents or apostrophes."""
    normalized = F.translate(
        F.lower(name),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return F.regexp_extract_all(
        F.regexp_replace(normalized, r"[\p{M}\p{Cf}'’`]", ""), F.lit(r"[\p{L}\d]+"), 0
    )


def name_edit_distance(left_tokens: Column, right_tokens: Column) -> Column:
    """Return the normalized Levenshtein distance between two names: the lower of original and sorted token order."""
    pairs = [
        (left_tokens, right_tokens),
        (F.sort_array(left_tokens), F.sort_array(right_tokens)),
    ]
    edits = F.least(
        *[
            F.levenshtein(F.array_join(left, " "), F.array_join(right, " "))
            for left, right in pairs
        ]
    )
    return edits / F.greatest(
        *[F.length(F.array_join(tokens, " ")) for tokens in (left_tokens, right_tokens)]
    )


def _match_claims(claims: DataFrame, max_distance: float) -> DataFrame:
    """Return matching pairs of claims that share a blocking key. ``claims`` must already exclude hot keys."""
    other_claims = claims.selectExpr(
        "evidence",
        "node AS target",
        "words AS other_words",
        f"{CUSTOMER_ID} AS other_id",
    )
    pairs = claims.join(other_claims, "evidence").filter(
        f"node != target AND coalesce({CUSTOMER_ID} = other_id, true)"
    )
    distance = F.col("doubt") + name_edit_distance(F.col("words"), F.col("other_words"))
    scored = pairs.select(
        F.col("node").alias("source"),
        "target",
        CUSTOMER_ID,
        "other_id",
        distance.alias("doubt"),
    )
    return scored.filter(F.col("doubt") <= max_distance)


def _remap_column(df: DataFrame, name: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using a ``mapping`` of (old, new) rows. Unmapped values are unchanged."""
    joined = join_lookup(df, mapping.toDF(name, "_new"), [name], df.columns)
    return materialize_as_table(
        joined.withColumn(name, F.coalesce("_new", name)).drop("_new")
    )


def _match_unidentified_groups(matches: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each group without a customer id to the closest group that has one, excluding ties."""
    candidates = matches.filter(f"{CUSTOMER_ID} IS NULL AND other_id IS NOT NULL")
    group_matches = _remap_column(
        _remap_column(candidates, "source", groups), "target", groups
    )
    min_id, negated_max_id = (
        F.min(F.struct("doubt", (sign * F.col("target")).alias("id")))["id"]
        for sign in (1, -1)
    )
    best_matches = group_matches.groupBy("source").agg(
        min_id.alias("target"), (-negated_max_id).alias("rival")
    )
    return best_matches.filter("target = rival").drop("rival")


def _add_identity_attributes(matched: DataFrame) -> DataFrame:
    spellings = matched.groupBy("group", "customer_name").agg(
        F.count("*").alias("n"), F.min(VERSION_ID).alias("first")
    )
    names = spellings.groupBy("group").agg(
        F.min("first").alias("identity_id"),
        F.max_by("customer_name", F.struct("n", "customer_name")).alias("usual_name"),
        F.sum("n").alias("n_records"),
    )
    phone_counts = matched.groupBy("group").agg(
        F.count_distinct(PHONE_COLUMN).alias("n_phones")
    )
    return join_lookup(
        matched, names.join(phone_counts, "group"), ["group"], [VERSION_ID]
    ).drop("group")


def match_identities(
    history: DataFrame,
    max_distance: float = MAX_MATCH_DISTANCE,
    shared_key_penalty: float = SHARED_KEY_PENALTY,
) -> DataFrame:
    """Assign each history row that has a customer name an ``identity_id``, the smallest id in its match group.

    ``usual_name`` is the identity's most frequent spelling. ``n_records`` and ``n_phones`` give its size.
    """
    if shared_key_penalty <= 0:
        raise ValueError(
            "Sharing a phone or id must add some doubt, or all holders of a stand-in would be compared"
        )
    tokenized = evaluate_once(
        history, words=tokenize_name(F.col("customer_name"))
    ).filter(F.size("words") > 0)
    blocking_keys = F.array_compact(
        F.array_append(get_linking_ids(), F.concat(F.lit("phone="), PHONE_COLUMN))
    ).alias("evidence")
    records = materialize(
        tokenized.select(
            VERSION_ID,
            PHONE_COLUMN,
            "customer_name",
            "words",
            CUSTOMER_ID,
            blocking_keys,
        )
    )

    exploded = records.withColumn("evidence", F.explode("evidence")).select(
        VERSION_ID, *_CLAIM_COLUMNS
    )
    all_claims = materialize(
        exploded.groupBy(*_CLAIM_COLUMNS).agg(F.min(VERSION_ID).alias("node"))
    )
    with_counts = add_group_aggregates(
        all_claims, ["evidence"], {"n_sharers": F.count("*")}, ["node"]
    )
    with_penalty = with_counts.withColumn(
        "doubt", F.expr("greatest(n_sharers - 2, 0)") * shared_key_penalty
    )
    claims = materialize_as_table(with_penalty.filter(F.col("doubt") <= max_distance))

    matches = materialize_as_table(_match_claims(claims, max_distance))
    same_claim_edges = join_lookup(
        exploded, claims, _CLAIM_COLUMNS, [VERSION_ID], "inner"
    ).select(VERSION_ID, "node")
    same_id_edges = matches.filter(f"{CUSTOMER_ID} <=> other_id").select(
        "source", "target"
    )
    groups = connected_components(same_id_edges.union(same_claim_edges))
    singletons = records.select(
        VERSION_ID, PHONE_COLUMN, "customer_name", F.col(VERSION_ID).alias("group")
    )
    return _add_identity_attributes(
        _remap_column(
            _remap_column(singletons, "group", groups),
            "group",
            _match_unidentified_groups(matches, groups),
        )
    )
