"""Resolve customer identity by shared contacts, and suggest duplicates by fuzzy name matching."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import normalize_text
from millrace.model import CUSTOMER
from millrace.operators.components import find_connected_components
from millrace.operators.joins import lookup_join, tiled_join
from millrace.operators.latest import CHANGE_ORDER, change_sort_key
from millrace.operators.similarity import character_ngrams, find_similar_sets
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource
from millrace.storage.scratch import Scratch
from millrace.storage.warehouse import Warehouse

# Contacts shared by more customers than this are ignored as placeholders or switchboard numbers.
MAX_CUSTOMERS_PER_CONTACT = 20
NGRAM_SIZE = 3
NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)


def resolve_golden_customers(
    source: RecordSource,
    scratch: Scratch,
    max_customers_per_contact: int = MAX_CUSTOMERS_PER_CONTACT,
) -> DataFrame:
    """Group live customers into connected components linked by shared emails or phone numbers.

    Customers link to each contact's minimum id rather than pairwise, so edges never outnumber
    contact rows. The golden record takes the group's minimum id and most recently changed name.
    """
    live_df = source.members(
        CUSTOMER, "party_id", "party_name", "email", "phone", *CHANGE_ORDER
    )
    normalized_contacts = {
        "email": normalize_text("email"),
        "phone": F.regexp_replace("phone", "[^0-9]", ""),
    }
    customers_df = scratch.pin(live_df.withColumns(normalized_contacts)).rows

    contact_key = ["kind", "contact"]
    contacts_df = customers_df.unpivot(
        "party_id", list(normalized_contacts), *contact_key
    ).filter("contact <> ''")
    contact_counts_df = contacts_df.groupBy(contact_key).agg(
        F.min("party_id").alias("b"), F.count("*").alias("holders")
    )
    shared_contacts_df = contact_counts_df.filter(
        F.col("holders").between(2, max_customers_per_contact)
    )
    edges_df = lookup_join(
        contacts_df, shared_contacts_df, contact_key, "inner"
    ).selectExpr("party_id AS a", "b")
    components_df = find_connected_components(edges_df, scratch).withColumnRenamed(
        "node", "party_id"
    )

    members_df = customers_df.join(components_df, "party_id", "left")
    members_df = members_df.withColumn("golden_id", F.coalesce("root", "party_id"))
    name_recency = F.when(F.isnotnull("party_name"), change_sort_key())
    groups_df = members_df.groupBy("golden_id").agg(
        F.count("*").alias("group_size"),
        F.max_by("party_name", name_recency).alias("golden_name"),
    )
    return lookup_join(
        members_df.select("party_id", "golden_id"), groups_df, ["golden_id"]
    )


def customer_golden_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the cross-reference from customer ids to golden ids.

    One company often has an id in each ERP. Ids are matched transitively on shared emails and
    phone numbers, ignoring contacts that are too common to identify a company.
    """
    with Scratch(spark) as scratch:
        golden_df = resolve_golden_customers(Landing(spark, data_dir), scratch)
        return Warehouse(spark, warehouse_dir).store(
            "silver_golden_customer", golden_df
        )


def find_similar_customers(
    source: RecordSource, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return same-country pairs of live customers whose name trigram similarity meets the threshold.

    Names are deduplicated before the similarity search. Only the matches are expanded to
    customer pairs, using a tiled join to avoid skew from common names.
    """
    normalized_name = F.regexp_replace(F.trim(F.lower("party_name")), " +", " ")
    ngrams_df = (
        source.members(CUSTOMER, "party_id", "party_name", "country AS block")
        .filter(F.isnotnull("block") & (F.length(normalized_name) >= NGRAM_SIZE))
        .select(
            "party_id",
            "block",
            character_ngrams(normalized_name, NGRAM_SIZE).alias("elements"),
        )
    )
    # Identify each distinct name by its minimum party_id; the id also carries the customer count.
    name_key = ["block", "elements"]
    name_id = F.struct(F.min("party_id").alias("first"), F.count("*").alias("holders"))
    name_ids_df = ngrams_df.groupBy(name_key).agg(name_id.alias("id"))
    scratch = Scratch(ngrams_df.sparkSession)
    customers_df = scratch.pin(lookup_join(ngrams_df, name_ids_df, name_key)).rows

    distinct_names_df = customers_df.filter("party_id = id.first").drop("party_id")
    exact_matches_df = distinct_names_df.filter("id.holders > 1").selectExpr(
        "id AS id_a", "id AS id_b"
    )
    fuzzy_matches_df = find_similar_sets(distinct_names_df, threshold, scratch)
    matches_df = fuzzy_matches_df.unionByName(
        exact_matches_df.withColumn("similarity", F.lit(1.0))
    ).selectExpr(
        "struct(id_a.first AS a, id_b.first AS b) AS match",
        "double(id_a.holders) * id_b.holders AS pairs",
        "similarity",
    )
    return _expand_to_customer_pairs(customers_df, scratch.pin(matches_df).rows)


def _expand_to_customer_pairs(
    customers_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Expand name matches, including self-matches, into customer pairs."""

    def get_matched_customers(side: str, *columns: str) -> DataFrame:
        side_df = customers_df.selectExpr(
            f"party_id AS {side}", "id.first", "block AS country"
        )
        keyed_matches_df = matches_df.withColumn("first", F.col(f"match.{side}"))
        return lookup_join(side_df, keyed_matches_df, ["first"], "inner").select(
            "match", "pairs", side, *columns
        )

    pairs_df = tiled_join(
        get_matched_customers("a", "country", "similarity"),
        get_matched_customers("b"),
        "match",
        "a",
    )
    return pairs_df.filter("match.a <> match.b OR a < b").selectExpr(
        "least(a, b) AS party_id_a",
        "greatest(a, b) AS party_id_b",
        "country",
        "similarity",
    )


def customer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely duplicate customers by fuzzy name matching.

    The pairs are intended for manual review and catch duplicates with no shared contact details.
    """
    return find_similar_customers(Landing(spark, data_dir))
