"""Near-duplicate detection: MinHash LSH candidates, verified by odd sketches and exact Jaccard.

Identical shingle sets are deduplicated before banding. Each bucket's most central member is its
hub, and all buckets with the same hub form a candidate group. A task verifies one bounded block of
a group together with the hub and emits one edge per member, so any number of near duplicates are
linked in linear time. The remaining pairs are resolved exactly: members that did not match the hub
are compared with the other blocks in bounded tiles. Buckets are never truncated, and candidate
pairs are never materialized as rows.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.minhash import JaccardMatcher
from millrace.llm.sizing import broadcast_if_small
from millrace.operators.components import find_connected_components
from millrace.operators.joins import lookup_join
from millrace.operators.latest import get_last_per_group
from millrace.operators.narrowing import KeySet
from millrace.storage.scratch import Scratch

# A block holds about this many shingles, or this many members if the texts are short.
BLOCK_SHINGLES = 1 << 20
BLOCK_MEMBERS = 256


def find_duplicate_groups(
    documents: DataFrame, matcher: JaccardMatcher = JaccardMatcher()
) -> DataFrame:
    """Assign each row with an integer ``doc_id`` and a ``text`` to its near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the row's connected
    component of near duplicates) and ``kept`` (whether that is the row's own id).

    Texts are compared in full. A text that is null or has no words matches nothing. Rows that
    share an id are treated as one document, linked to the matches of all its texts. A row with a
    null id is skipped: it has no component and is kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    with Scratch(spark) as scratch:
        with_signatures = texts.withColumn("signature", matcher.signature("text"))
        signatures = scratch.pin(
            with_signatures.select("doc_id", "text_hash", "signature.*")
        ).rows
        valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        roots = find_connected_components(
            _links(valid_signatures, texts, matcher, scratch), scratch
        )
        groups = lookup_join(
            signatures, roots.withColumnRenamed("node", "doc_id"), ["doc_id"]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )
        return Scratch(spark).pin(groups).rows


def remove_near_duplicates(
    documents: DataFrame, matcher: JaccardMatcher = JaccardMatcher()
) -> DataFrame:
    """Keep the lowest-id row, with all its columns, of each group from ``find_duplicate_groups``.

    Rows sharing that id are deduplicated to one, and rows with a null id are deduplicated by text.
    """
    duplicate_ids = (
        find_duplicate_groups(documents, matcher).filter("NOT kept").select("doc_id")
    )
    rows = documents.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    deduped = lookup_join(
        rows,
        broadcast_if_small(duplicate_ids, 8 * duplicate_ids.count()),
        ["doc_id"],
        "left_anti",
    )
    non_unique_ids = KeySet.of(
        rows, ["doc_id"], Scratch(documents.sparkSession), more_than=1
    )
    if non_unique_ids.size:
        dedup_keys = ["doc_id", F.when(F.isnull("doc_id"), F.sha2("row.text", 256))]
        tied_rows = non_unique_ids.keep(deduped).withColumn(
            "draw", F.xxhash64(F.to_json("row"))
        )
        deduped = non_unique_ids.omit(deduped).union(
            get_last_per_group(tied_rows, dedup_keys, ["draw"]).drop("draw")
        )
    return deduped.select("row.*")


def _links(
    signed: DataFrame, texts: DataFrame, matcher: JaccardMatcher, scratch: Scratch
) -> DataFrame:
    """Return enough edges between ids ``a`` and ``b`` to connect all near-duplicate documents."""
    canonical_ids = signed.groupBy("digest").agg(F.min("doc_id").alias("b"))
    exact_edges = lookup_join(signed, canonical_ids, ["digest"], "inner").selectExpr(
        "doc_id AS a", "b"
    )
    with_precedence = signed.withColumn("precedence", F.bitwise_not("doc_id"))
    distinct = get_last_per_group(
        with_precedence, ["digest"], ["precedence", "text_hash"]
    )

    candidate_groups = scratch.pin(
        _assign_hubs(scratch.pin(_find_shared_buckets(distinct)).rows)
    ).rows
    keys = ["doc_id", "text_hash"]
    candidate_texts = KeySet.of(candidate_groups, ["doc_id"], scratch).near(texts)
    sketches = distinct.select(*keys, "sketch")
    candidate_docs = (
        get_last_per_group(candidate_texts, keys, keys)
        .join(sketches, keys)
        .drop("text_hash")
    )

    members = lookup_join(
        _assign_blocks(candidate_groups), candidate_docs, ["doc_id"], "inner"
    )
    is_unresolved = F.expr("blocks > 1 AND root <> hub")
    verified = scratch.pin(
        _cluster_within_blocks(members, matcher), open=F.count_if(is_unresolved)
    )
    edges = exact_edges.union(verified.rows.select("doc_id", "root"))
    if not verified.metrics["open"]:
        return edges
    multi_block_members = verified.rows.filter("blocks > 1 AND doc_id <> hub")
    return edges.union(_link_across_blocks(_assign_tiles(multi_block_members), matcher))


def _find_shared_buckets(signed: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with every LSH ``bucket`` it shares, and that bucket's size."""
    entries = signed.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return lookup_join(entries, sizes, ["bucket"], "inner")


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Pair each member with its buckets' hubs: the documents with the most collisions in all bands.

    Among edited copies of one text, the hub is the one closest to the original.
    """
    with_collisions = members.withColumn(
        "met", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    hubs = with_collisions.groupBy("bucket").agg(
        F.expr("max_by(doc_id, struct(met, ~doc_id)) AS hub")
    )
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_MEMBERS)).alias(
        "weight"
    )
    return (
        lookup_join(members, hubs, ["bucket"], "inner")
        .select("hub", "doc_id", weight)
        .distinct()
    )


def _count_partitions_per_hub(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias(name)
    )


def _hash_partition_id(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(parts)), parts)


def _all_partition_ids(parts: str) -> Column:
    return F.sequence(F.lit(0), F.col(parts) - 1)


def _assign_blocks(candidate_groups: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into blocks, replicating the hub to every block."""
    with_counts = lookup_join(
        candidate_groups,
        _count_partitions_per_hub(candidate_groups, "blocks"),
        ["hub"],
        "inner",
    )
    block_ids = F.when(F.expr("doc_id = hub"), _all_partition_ids("blocks")).otherwise(
        F.array(_hash_partition_id("blocks"))
    )
    return with_counts.withColumns(
        {"block": F.explode(block_ids), "root": F.col("doc_id")}
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of a candidate group with each chunk of members not matched to the hub."""
    chunk_counts = _count_partitions_per_hub(members.filter("root <> hub"), "chunks")
    with_counts = lookup_join(members, chunk_counts, ["hub"], "inner")
    block_rows = with_counts.withColumns(
        {
            "block": _hash_partition_id("blocks"),
            "chunk": F.explode(_all_partition_ids("chunks")),
        }
    )
    fanout_columns = {
        "block": F.explode(_all_partition_ids("blocks")),
        "chunk": _hash_partition_id("chunks"),
    }
    unmatched_rows = with_counts.filter("root <> hub").withColumns(fanout_columns)
    return block_rows.unionByName(
        unmatched_rows.filter(F.col("block") != _hash_partition_id("blocks"))
    )


def _cluster_within_blocks(members: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Return members with their updated ``root``, keeping the text if other blocks may need it."""

    def verify_block(block: pa.Table) -> pa.Table:
        columns = {name: block[name] for name in ("hub", "doc_id", "weight", "blocks")}
        is_single_block = block["blocks"][0].as_py() == 1
        for name in ("sketch", "text"):
            columns[name] = (
                pa.nulls(len(block), block[name].type)
                if is_single_block
                else block[name]
            )
        return pa.table(
            columns | {"root": matcher.merged(block, block["hub"][0].as_py())}
        )

    schema = members.drop("block").schema.toNullable()
    return members.groupBy("hub", "block").applyInArrow(verify_block, schema)


def _link_across_blocks(tiles: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Return edges between the roots that are merged within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_roots = tile["root"].to_numpy()
        new_roots = matcher.merged(tile, tile["hub"][0].as_py())
        return pa.table({"a": old_roots, "b": new_roots}).filter(old_roots != new_roots)

    return tiles.groupBy("hub", "block", "chunk").applyInArrow(
        verify_tile, "a bigint, b bigint"
    )
