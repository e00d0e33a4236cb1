"""Detect near-duplicate documents with HyperMinHash and verify them on their full shingle sets.

1. Sketch every text. Link texts with identical shingle sets immediately, and pass only one
   representative to the later stages.
2. Group similar sketches into buckets by LSH banding of their registers.
3. Compare each bucket member with the bucket's leader, its smallest id. This connects even a very
   large cluster of near duplicates in linear time.
4. Split hot buckets: members that can only match through a rare shingle move to a small bucket of
   the documents containing it. This separates pages that share a template in linear time.
5. In buckets that still span multiple components, compare the members outside the largest component
   with all other members, so that no link is lost. Bucket size is not capped; large buckets are
   partitioned into :mod:`tiles <gridlake.llm.tiles>`.

Each comparison first estimates similarity from the registers. Full shingle sets are joined into a
tile only for documents that pass this prefilter.

Null, empty and blank texts have no shingles and never match. Rows that share an id are treated as
one document with the links of all their texts. Rows with a null id are never compared: they get a
null component and are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gridlake.llm.batches import Batches, to_list_array, map_texts, iter_sorted_groups
from gridlake.llm.columns import unused_name
from gridlake.llm.components import connected_components
from gridlake.llm.hyperminhash import (
    compute_band_keys,
    choose_lsh_params,
    build_shingle_sets,
    build_sketches,
)
from gridlake.llm.tiles import BLOCK_WEIGHT, TILE_KEY, Tile, deal_into_tiles
from gridlake.runtime import (
    materialize_lookup,
    broadcast_if_small,
    snapshot_with_cleanup,
    register_pickle_by_value,
    snapshot,
)

register_pickle_by_value(__name__)

# Above this bucket size, counting shingle frequencies is cheaper than pairwise comparison.
HOT_BUCKET_THRESHOLD = 32

SUMMARY_SCHEMA = "doc_id long, n_shingles long, set_digest binary, bands array<long>"
DETAIL_SCHEMA = "doc_id long, set_size long, bands array<long>, registers array<short>, shingles array<long>"
TILE_ASSIGNMENT_COLUMNS = [*TILE_KEY, "block", "band", "doc_id", "label"]


class SimilarityConfig(NamedTuple):
    """Settings for linking documents whose shingle sets have Jaccard similarity >= ``threshold``.

    LSH bands are chosen so that the false negative rate is at most ``max_miss_rate`` for a pair
    exactly at the threshold, and far lower for more similar pairs. ``block_weight`` bounds memory
    per task and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss_rate: float = 2e-7
    block_weight: int = BLOCK_WEIGHT


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    """
    return snapshot_with_cleanup(
        docs.sparkSession, lambda: _assign_components(docs, config)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one unchanged row per component, keeping all rows with a null id.

    If multiple rows share the kept id, one whose text sorts first is retained.
    """
    id_counts = find_near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    duplicate_ids = snapshot(
        id_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    join_key = unused_name("listed")
    rank_col = unused_name("rank")

    def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(col("doc_id").alias(join_key)))
        return docs.join(ids, col("doc_id") == col(join_key), how)

    unique_docs = join_on_ids(duplicate_ids, "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    ranked_duplicates = join_on_ids(
        duplicate_ids.filter("kept"), "left_semi"
    ).withColumn(rank_col, row_number)
    return unique_docs.union(
        ranked_duplicates.filter(col(rank_col) == 1).drop(rank_col)
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    summaries = snapshot(_sketch_documents(docs, config, SUMMARY_SCHEMA))
    eligible = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = snapshot(_find_identical_shingle_sets(eligible))
    representatives = eligible.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "set_digest"], "left_anti"
    )
    buckets = snapshot(_find_candidate_buckets(representatives))
    candidate_ids = materialize_lookup(buckets.select("doc_id").distinct())
    candidate_texts = docs.select("doc_id", "text").join(
        candidate_ids, "doc_id", "left_semi"
    )
    details = snapshot(_sketch_documents(candidate_texts, config, DETAIL_SCHEMA))

    leader_links = _verify_candidate_links(
        _group_by_bucket_leader(buckets), details, config
    )
    initial_roots = connected_components(
        leader_links.union(exact_duplicates.select("doc_id", "original"))
    )
    remaining_members = _split_hot_buckets(
        buckets.filter("size > 2 AND doc_id > first"), details, config
    )
    labelled = snapshot(
        _relabel_components(
            remaining_members.withColumn("label", col("doc_id")), initial_roots
        )
    )
    final_roots = connected_components(
        _verify_candidate_links(
            _group_cross_component_buckets(labelled), details, config
        )
    )

    rows = summaries.select("doc_id", "n_shingles", col("doc_id").alias("label"))
    return _relabel_components(
        _relabel_components(rows, initial_roots), final_roots
    ).select(
        "doc_id",
        "n_shingles",
        col("label").alias("component_id"),
        col("doc_id").eqNullSafe(col("label")).alias("kept"),
    )


def _sketch_documents(
    docs: DataFrame, config: SimilarityConfig, schema: str
) -> DataFrame:
    lsh_params = choose_lsh_params(config.threshold, config.max_miss_rate)
    field_names = [field.split()[0] for field in schema.split(",")]

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
            registers = build_sketches(shingle_sets)
            set_sizes = [len(shingles) for shingles in shingle_sets]
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": set_sizes,
                "set_size": set_sizes,
                "set_digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": to_list_array(compute_band_keys(registers, *lsh_params)),
                "registers": to_list_array(registers.view(np.int16)),
                "shingles": to_list_array(
                    [shingles.view(np.int64) for shingles in shingle_sets]
                ),
            }
            yield pa.record_batch({name: columns[name] for name in field_names})

    return map_texts(docs, sketch_batches, schema)


def _find_identical_shingle_sets(summaries: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``set_digest`` and ``original`` where a smaller id has the same shingles."""
    digests = summaries.select("doc_id", "set_digest")
    duplicate_digests = (
        digests.groupBy("set_digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("latest"))
        .filter("latest > original")
        .drop("latest")
    )
    return digests.join(materialize_lookup(duplicate_digests), "set_digest").filter(
        "doc_id > original"
    )


def _find_candidate_buckets(summaries: DataFrame) -> DataFrame:
    """Return a row per member of each non-singleton ``bucket``, with ``band`` and bucket stats."""
    buckets = posexplode("bands").alias("band", "bucket")
    members = summaries.select("doc_id", "n_shingles", buckets)
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("first"),
        F.min("n_shingles").alias("smallest_set"),
    )
    return members.join(materialize_lookup(bucket_stats.filter("size > 1")), "bucket")


def _group_by_bucket_leader(buckets: DataFrame) -> DataFrame:
    """Build one comparison group per bucket leader, with the leader as the only probe."""
    return buckets.select(
        col("first").alias("group"),
        "doc_id",
        "n_shingles",
        lit(0).alias("band"),
        col("doc_id").alias("label"),
        (col("doc_id") == col("first")).alias("is_probe"),
    ).distinct()


def _group_cross_component_buckets(labelled: DataFrame) -> DataFrame:
    """Build a group per multi-component bucket; members outside its largest component are probes."""
    cross_component_buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label")).label.alias("largest"),
            count("*").alias("labels"),
        )
        .filter("labels > 1")
    )
    return labelled.join(materialize_lookup(cross_component_buckets), "bucket").select(
        col("bucket").alias("group"),
        "doc_id",
        "n_shingles",
        "band",
        "label",
        (col("label") != col("largest")).alias("is_probe"),
    )


def _split_hot_buckets(
    buckets: DataFrame, details: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Move members of hot buckets into small buckets without losing any similar pair.

    Templated pages and heavily edited copies can fill a bucket without matching most of its members.
    If a member can't reach the threshold on the shingles that are common across hot buckets, any
    match must share a rare shingle with it. It can therefore be removed from the hot bucket, provided
    the documents containing each rare shingle also form a bucket.
    """
    is_hot = col("size") > HOT_BUCKET_THRESHOLD
    columns = ["bucket", "doc_id", "n_shingles", "band"]
    if buckets.filter(is_hot).isEmpty():
        return buckets.select(columns)
    hot_doc_ids = materialize_lookup(buckets.filter(is_hot).select("doc_id").distinct())
    doc_shingles = details.join(hot_doc_ids, "doc_id").select(
        "doc_id",
        col("set_size").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    common_shingles = materialize_lookup(
        doc_shingles.groupBy("shingle")
        .count()
        .filter(col("count") > HOT_BUCKET_THRESHOLD)
        .drop("count")
    )
    common_counts = (
        doc_shingles.join(common_shingles, "shingle")
        .groupBy("doc_id")
        .agg(count("*").alias("n_common"))
    )
    min_union_size = expr("n_shingles + greatest(smallest_set - n_common, 0)")
    can_reach_threshold = col("n_common") >= floor(min_union_size * config.threshold)
    retained_members = buckets.join(
        materialize_lookup(common_counts), "doc_id", "left"
    ).filter(~is_hot | can_reach_threshold)
    posting_lists = (
        doc_shingles.join(common_shingles, "shingle", "left_anti")
        .groupBy("shingle")
        .agg(sort_array(collect_list(struct("doc_id", "n_shingles"))).alias("holders"))
        .filter(size("holders") > 1)
        .select("holders")
        .distinct()
    )
    rare_shingle_buckets = posting_lists.select(
        xxhash64("holders"), inline("holders"), lit(0)
    )
    return retained_members.select(columns).union(rare_shingle_buckets)


def _verify_candidate_links(
    members: DataFrame, details: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough label pairs to connect each probe to every similar member of its group."""
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)
    assignments = deal_into_tiles(members, config.block_weight).select(
        TILE_ASSIGNMENT_COLUMNS
    )

    def prefilter_tiles(tiles: Batches) -> Batches:
        for tile in tiles:
            if (candidate_mask := Tile(tile, threshold).screened()).any():
                yield tile.select(TILE_ASSIGNMENT_COLUMNS).filter(candidate_mask)

    def verify_tiles(tiles: Batches) -> Batches:
        for tile in tiles:
            if links := list(Tile(tile, threshold).links()):
                yield pa.record_batch(list(np.array(links).T), ["one", "other"])

    assignment_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in assignments.dtypes
    )
    candidates = _map_tiles(
        assignments.join(details.drop("shingles"), "doc_id"),
        prefilter_tiles,
        assignment_schema,
    )
    return _map_tiles(
        details.join(materialize_lookup(candidates), "doc_id"),
        verify_tiles,
        "one long, other long",
    )


def _map_tiles(
    assignments: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    partitioned = assignments.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
    return partitioned.mapInArrow(
        lambda batches: func(
            tile for tile in iter_sorted_groups(batches, TILE_KEY) if len(tile) > 1
        ),
        schema,
    )


def _relabel_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(roots), col("label") == col("node"), "left")
    return joined.withColumn("label", coalesce("root", "label")).drop("node", "root")
