"""Customer analytics: address history, identity resolution and fuzzy duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lead,
    length,
    lit,
    posexplode,
    replace,
    row_number,
    struct,
    when,
    xxhash64,
)

from stockturn.functions import text
from stockturn.primitives.components import (
    connected_components,
    label_groups,
    build_edges_to_min_node,
)
from stockturn.primitives.joins import lookup_join
from stockturn.primitives.picking import last_row_per_key
from stockturn.schemas import ADDRESS_COLUMNS
from stockturn.session import run_concurrently
from stockturn.sources.scratch import materialize


def address_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each buyer's delivery addresses.

    Each version is valid until the next one starts. Rows are first deduplicated to one address per
    buyer and day, so window partition size is bounded by the number of days.
    """
    valid_rows = staging.dropna(subset=["tax_id", "source_order_id", "purchase_date"])
    daily_addresses = last_row_per_key(
        valid_rows,
        ["tax_id", "purchase_date"],
        ["source_order_id", "source_item_id", *ADDRESS_COLUMNS],
    )
    buyer_window = Window.partitionBy("tax_id").orderBy("purchase_date")
    address = struct(*ADDRESS_COLUMNS)
    return (
        daily_addresses.withColumn(
            "moved", ~address.eqNullSafe(lag(address).over(buyer_window))
        )
        .where("moved")
        .select(
            "tax_id",
            row_number().over(buyer_window).cast("bigint").alias("version_no"),
            *ADDRESS_COLUMNS,
            col("purchase_date").alias("valid_from"),
            lead("purchase_date").over(buyer_window).alias("valid_to"),
        )
    )


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Group customers that are transitively linked by a shared tax id, email or phone number."""
    return label_groups(
        customers.select("customer_id"), "customer_id", _build_identity_edges(customers)
    )


def find_similar_customers(
    customers: DataFrame, min_similarity: float = 0.9
) -> DataFrame:
    """Find likely duplicate customers that are not already linked through shared identifiers.

    Two customers match if they share a postal code or city and their names and streets are equal,
    ignoring case, accents, punctuation, particles, abbreviations and a few minor differences.
    Either field may contain a typo or reordered words, and middle names may be abbreviated or
    omitted. A customer without a street is matched on name tokens and postal code.

    To avoid pairwise comparison, each customer generates blocking keys that a duplicate would
    share, and is compared only with the lowest customer id for each key. The cost stays linear even
    when thousands of customers share an address.

    Returns one row per match with `similarity` above `min_similarity`. `similarity` is 1 minus the
    number of differences per character of the combined name and street. `person_id` is the lowest
    customer id in the connected component formed by fuzzy matches and shared identifiers.
    """
    profiles = materialize(
        customers.select(
            "customer_id",
            text.normalize_name("name").alias("name"),
            coalesce(text.normalize_street("address1"), lit("")).alias("street"),
            replace(text.normalize_text("postal_code"), lit(" ")).alias("postal_code"),
            text.normalize_text("city").alias("city"),
        )
    ).where("name != ''")
    candidate_pairs, identities = run_concurrently(
        customers.sparkSession,
        lambda: materialize(_build_fuzzy_match_edges(profiles)),
        lambda: connected_components(_build_identity_edges(customers)).toDF(
            "customer_id", "identity"
        ),
    )
    enriched = lookup_join(profiles, identities, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(identity, customer_id) AS identity",
        "name",
        "street",
        "name || ', ' || street AS text",
    )
    match_profiles = enriched.toDF(
        "match_id", *(f"match_{name}" for name in enriched.columns[1:])
    )
    matches = materialize(
        candidate_pairs.join(enriched, "customer_id")
        .join(match_profiles, "match_id")
        .where("identity != match_identity")
        .withColumn("characters", greatest(length("text"), length("match_text")))
        .withColumn("similarity", 1 - _count_match_differences() / col("characters"))
    ).where(col("similarity") > min_similarity)
    clusters = connected_components(matches.select("identity", "match_identity"))
    return lookup_join(
        matches, clusters.toDF("identity", "person_id"), "identity", "left"
    ).selectExpr(
        "customer_id",
        "match_id",
        "coalesce(person_id, identity) AS person_id",
        "similarity",
        "text AS name_and_street",
        "match_text AS match_name_and_street",
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    normalized = array(
        text.extract_digits("tax_id"),
        text.normalize_email("email"),
        text.extract_digits("phone"),
    )
    identifiers = customers.select(
        "customer_id", posexplode(normalized).alias("kind", "identifier")
    )
    non_empty = identifiers.where("identifier != ''")
    return build_edges_to_min_node(non_empty, ["kind", "identifier"], "customer_id")


def _build_fuzzy_match_edges(profiles: DataFrame) -> DataFrame:
    """Build candidate pairs by blocking on location, street fragment and name variant."""
    # A single typo leaves the street's prefix or suffix intact at one of these two lengths.
    street_halves = [
        expr(f"{side}(street, (length(street) - {offset}) DIV 2)")
        for side in ("left", "right")
        for offset in (1, 2)
    ]
    block_keys = [
        when(
            col(location_col) != "",
            xxhash64(
                lit(location_col), location_col, text.extract_digits("street"), fragment
            ),
        )
        for location_col in ("postal_code", "city")
        for fragment in (*street_halves, text.sort_words("street"))
    ]
    customer_blocks = materialize(
        profiles.where("street != ''").select(
            "customer_id", "name", explode(_distinct_values(*block_keys)).alias("block")
        )
    )
    shared_blocks = customer_blocks.groupBy("block").count().where("count > 1")
    name_forms = _distinct_values(
        col("name"),
        text.first_and_last_words("name"),
        text.abbreviate_middle_words("name"),
    )
    # Generate every single-character deletion. Position length + 1 yields the unchanged form,
    # and length + 2 yields the form with its words sorted.
    is_sorted_variant = expr("position > length(form) + 1")
    deletion_variant = text.delete_char_at("form", "position")
    name_variant = when(is_sorted_variant, text.sort_words("form")).otherwise(
        deletion_variant
    )
    variant_keys = (
        lookup_join(customer_blocks, shared_blocks, "block", "left_semi")
        .withColumn("form", explode(name_forms))
        .selectExpr("*", "explode(sequence(1, length(form) + 2)) AS position")
        .select(
            "customer_id",
            xxhash64("block", is_sorted_variant, name_variant).alias("spelling"),
        )
    )
    postal_name_keys = profiles.where("postal_code != ''").select(
        "customer_id", xxhash64("postal_code", text.sort_words("name"))
    )
    match_keys = materialize(variant_keys.union(postal_name_keys))
    edges = build_edges_to_min_node(match_keys, ["spelling"], "customer_id")
    return edges.distinct().toDF("customer_id", "match_id")


def _distinct_values(*values: Column) -> Column:
    return array_distinct(array_compact(array(*values)))


def _count_match_differences() -> Column:
    """Count the name and street differences between a customer and its `match_` candidate.

    Evaluates to null if they differ by more than the tolerated variations.
    """

    def field_distance(field: str) -> Column:
        same_words = text.sort_words(field) == text.sort_words(f"match_{field}")
        return coalesce(
            text.typo_distance(col(field), col(f"match_{field}")), when(same_words, 1)
        )

    def is_abbreviation_of(name_col: str, other_col: str) -> Column:
        middle_names = text.middle_words(name_col)
        return (middle_names == "") | (
            middle_names == text.initials(text.middle_words(other_col))
        )

    is_abbreviated = is_abbreviation_of("name", "match_name") | is_abbreviation_of(
        "match_name", "name"
    )
    first_last_distance = text.typo_distance(
        text.first_and_last_words("name"), text.first_and_last_words("match_name")
    )
    name_distance = coalesce(
        field_distance("name"), when(is_abbreviated, 1 + first_last_distance)
    )
    street_missing = expr("street = '' OR match_street = ''")
    return name_distance + when(street_missing, 1).otherwise(field_distance("street"))
