"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

Documents with identical shingle bags (multisets) start as a single node. Bags whose BagMinHash
signatures match on a whole band share an LSH bucket, and every edge is verified on the full bags.

Buckets are never expanded into all pairs or capped in size. Members are first compared with a
single pivot per bucket, which resolves two-member buckets and most groups of duplicates. The rest
are mostly large groups that only share a passage. Their bags are re-bucketed by prefix filtering,
which is exact and prunes nearly all of them. Later rounds compare each remaining member with a few
pivots, until no bucket spans more than one cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.names import named
from filmstrata.llm.arrays import to_list_array, to_struct_array, random_uint64
from filmstrata.llm.bag_minhash import ShingleBags
from filmstrata.llm.frames import (
    DOC_KEY_COLUMNS,
    flat_map_chunks,
    pack_with_keys,
    salted_left_join,
    uniform,
    unpack_documents,
    with_computed_fields,
)
from filmstrata.operators.components import component_labels
from filmstrata.operators.joins import join_group_summary
from filmstrata.sources.scratch import Workspace, materialize

# The number of initial rounds with one pivot per bucket, and the per-round pivot growth factor.
_STAR_ROUNDS, _PIVOT_GROWTH = 2, 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a false negative rate of 3 in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def is_enough(
        self, overlap: Column, weight: Column, other_weight: Column
    ) -> Column:
        """Return whether the weighted Jaccard similarity of two bags meets the threshold."""
        return overlap / (weight + other_weight - overlap) >= self.threshold


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``class_id``, ``class_size`` and ``kept`` flag.

    Clusters are the connected components of the near-duplicate graph. ``class_id`` is the cluster's
    smallest document id, and that document is the one kept. Ids are integers; null ids sort last.

    Null, empty and other texts without words are duplicates of each other. A text shorter than one
    shingle matches only exact duplicates. Duplicate rows are preserved and all get the same values.
    Other columns are ignored.
    """
    texts = pack_with_keys(
        docs.select(named(id_col), named(text_col)), id_col, text_col
    )
    assignments = _cluster_texts(texts, similarity, id_col)
    return assignments.select(
        F.col("id").alias(id_col), "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`cluster_near_duplicates`, with all its columns."""
    texts = pack_with_keys(docs, id_col, text_col)
    canonical_keys = materialize(
        _cluster_texts(texts, similarity, id_col)
        .filter("kept")
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return unpack_documents(
        texts.dropDuplicates(DOC_KEY_COLUMNS).join(canonical_keys, DOC_KEY_COLUMNS),
        docs,
        text_col,
    )


def _cluster_texts(
    texts: DataFrame, similarity: SimilarityConfig, id_col: str
) -> DataFrame:
    signature_fn = partial(_compute_signatures, similarity=similarity)
    schema = "bag binary, weight long, buckets array<long>"
    signatures = with_computed_fields(texts, signature_fn, schema, [F.col("text")])
    with Workspace() as workspace:
        signatures = workspace.store(
            signatures.withColumn("id", F.col("others")[id_col]).drop("text", "others")
        )
        merges = _compute_cluster_merges(workspace, signatures, texts, similarity)
        return materialize(
            _with_cluster_ids(
                workspace, signatures.select("id", *DOC_KEY_COLUMNS, "bag"), merges
            )
        )


def _with_cluster_ids(
    workspace: Workspace, df: DataFrame, merges: list[DataFrame]
) -> DataFrame:
    """Assign each row to its cluster. Duplicates are aggregated by bag until the final salted join."""
    sort_key = F.struct(F.isnull("id").alias("no_id"), *DOC_KEY_COLUMNS)
    singleton_defaults = {
        "class_id": F.col("id"),
        "class_size": F.lit(1),
        "first": sort_key,
    }
    aggregates = [
        F.min("class_id").alias("class_id"),
        F.sum("class_size").alias("class_size"),
        F.min("first").alias("first"),
    ]
    bags = df.withColumns(singleton_defaults).groupBy("bag").agg(*aggregates)
    bags = workspace.store(_relabel(bags.withColumn("label", F.col("bag")), merges))
    duplicate_clusters = (
        bags.groupBy("label").agg(*aggregates).filter(F.col("class_size") > 1)
    )
    bag_clusters = join_group_summary(
        bags.select("bag", "label"), duplicate_clusters, ["label"]
    ).drop("label")
    return (
        salted_left_join(df, bag_clusters, "bag")
        .withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in singleton_defaults.items()
            }
        )
        .select(
            "id",
            *DOC_KEY_COLUMNS,
            "class_id",
            "class_size",
            (sort_key == F.col("first")).alias("kept"),
        )
    )


def _compute_cluster_merges(
    workspace: Workspace,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> list[DataFrame]:
    """Return an old-to-new label mapping table for each round that merged clusters.

    Each bucket member has a ``bag``, its ``weight``, its current cluster ``label`` and its
    ``reach``: an upper bound on its overlap with any match that this bucket is required to find.
    """
    members, texts, n_remaining = _find_shared_buckets(workspace, signatures, texts)
    merges, round_index = [], 0
    while n_remaining:
        n_extra_pivots = (
            _PIVOT_GROWTH**round_index if round_index >= _STAR_ROUNDS else 0
        )
        marked_members = workspace.store(_mark_pivots(members, n_extra_pivots))
        workspace.release(members)
        label_mapping = component_labels(
            _verify_candidate_pairs(
                _generate_candidate_pairs(marked_members, similarity), texts, similarity
            )
        )
        non_pivots = marked_members.filter(~F.col("is_pivot")).drop("is_pivot")
        if not label_mapping.isEmpty():
            merges.append(label_mapping)
            non_pivots = _relabel(non_pivots, [label_mapping])
        members, n_remaining = workspace.store_counting(
            _filter_unresolved_members(non_pivots, similarity)
        )
        workspace.release(marked_members)
        if n_remaining and round_index == 0:
            bags = members.select("bag", "weight", "label").distinct()
            texts = workspace.store(texts.join(bags, "bag"))
            prefix_members = workspace.store(_build_prefix_buckets(texts, similarity))
            members, n_remaining = workspace.store_counting(
                _filter_unresolved_members(prefix_members, similarity)
            )
        round_index += 1
    return merges


def _find_shared_buckets(
    workspace: Workspace, signatures: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the members of buckets with multiple bags, one text per bag, and the member count."""
    bags = signatures.filter(F.col("weight") > 0).dropDuplicates(["bag"])
    entries = bags.select(F.explode("buckets").alias("bucket"), "bag", "weight")
    shared_buckets = (
        entries.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    members = join_group_summary(entries, shared_buckets, ["bucket"])
    members, n_members = workspace.store_counting(
        members.withColumns({"label": F.col("bag"), "reach": F.col("weight")})
    )
    bag_doc_keys = signatures.select("bag", *DOC_KEY_COLUMNS).dropDuplicates(["bag"])
    bag_doc_keys = workspace.store(
        bag_doc_keys.join(members.select("bag").distinct(), "bag")
    )
    bag_texts = (
        texts.select(*DOC_KEY_COLUMNS, "text")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(bag_doc_keys, DOC_KEY_COLUMNS)
    )
    return members, workspace.store(bag_texts.select("bag", "text")), n_members


def _mark_pivots(members: DataFrame, n_extra_pivots: int) -> DataFrame:
    """Flag one primary pivot per bucket, plus about ``n_extra_pivots`` outside its largest cluster.

    The primary pivot has the smallest ``weight - reach``. Extra pivots are sampled by a hash of the
    bag, which is the same in every bucket, so that buckets mostly generate the same candidate pairs.
    """
    sort_key = F.struct((F.col("weight") - F.col("reach")).alias("own"), "bag")
    bucket_stats = (
        members.groupBy("bucket", "label")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            F.min("first").alias("first"),
            F.max(F.struct("size", "label"))["label"].alias("largest"),
            (F.sum("size") - F.max("size")).alias("outsiders"),
        )
    )
    is_sampled = (F.col("label") != F.col("largest")) & (
        uniform("bag") * F.col("outsiders") < n_extra_pivots
    )
    is_pivot = (sort_key == F.col("first")) | is_sampled
    return join_group_summary(members, bucket_stats, ["bucket"]).select(
        *members.columns, is_pivot.alias("is_pivot")
    )


def _generate_candidate_pairs(
    marked_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct pivot-member pairs from different clusters that could meet the threshold."""
    member = F.struct("bag", "weight", "label", "reach")
    entries = marked_members.select("bucket", "is_pivot", member.alias("b"))
    pivots = entries.filter("is_pivot").select("bucket", F.col("b").alias("a"))
    a, b = F.col("a"), F.col("b")
    can_match = similarity.is_enough(
        F.least(a["reach"], b["reach"]), a["weight"], b["weight"]
    )
    return (
        entries.join(pivots, "bucket")
        .filter((a["label"] != b["label"]) & can_match)
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the labels (``a``, ``b``) of the pairs whose exact similarity meets the threshold."""
    for side in ("a", "b"):
        side_texts = texts.select("bag", "text").toDF(f"bag_{side}", f"text_{side}")
        pairs = pairs.join(side_texts, F.col(f"{side}.bag") == F.col(f"bag_{side}"))
    overlap_fn = partial(_compute_overlap, shingle_words=similarity.shingle_words)
    overlaps = with_computed_fields(
        pairs, overlap_fn, "overlap long", [F.col("text_b"), F.col("text_a")]
    )
    is_similar = similarity.is_enough(
        F.col("overlap"), F.col("a.weight"), F.col("b.weight")
    )
    return overlaps.filter(is_similar).select(
        F.col("a.label").alias("a"), F.col("b.label").alias("b")
    )


def _filter_unresolved_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could still match a member of another cluster in their bucket."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(
            (F.min("label") != F.max("label")).alias("mixed"),
            F.min("weight").alias("lightest"),
        )
        .filter("mixed")
    )
    # In the best case, a match overlaps the member's entire reach and has no other shingles.
    best_match_weight = F.greatest("lightest", "reach")
    can_match = similarity.is_enough(F.col("reach"), F.col("weight"), best_match_weight)
    return (
        join_group_summary(members, mixed_buckets, ["bucket"])
        .filter(can_match)
        .select(*members.columns)
    )


def _build_prefix_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket bags so that any two near-duplicates share the bucket of their rarest common shingle.

    Such a pair can overlap only on that shingle and more frequent ones, whose total weight is the
    member's ``reach``. A bag is therefore indexed only by its rarest shingles, while its reach can
    still meet the threshold. Shingles confined to one cluster are skipped because they cannot cause
    a merge, and shingles that occur in exactly the same bags share a bucket.
    """
    explode_fn = partial(_explode_shingles, shingle_words=similarity.shingle_words)
    labelled_texts = texts.select("text", "bag", F.xxhash64("label").alias("label"))
    shingles = flat_map_chunks(
        labelled_texts, explode_fn, "bag binary, label long, shingle long, count long"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("in_two_classes"),
        F.count("*").alias("bags"),
        F.bit_xor(F.xxhash64("bag")).alias("bucket"),
    )
    frequency_window = Window.partitionBy("bag").orderBy(F.desc("bags"), "bucket")
    return (
        join_group_summary(
            shingles.drop("label"), shingle_stats.filter("in_two_classes"), ["shingle"]
        )
        .groupBy("bag", "bags", "bucket")
        .agg(F.sum("count").alias("count"))
        .select("bucket", "bag", F.sum("count").over(frequency_window).alias("reach"))
        .join(texts.drop("text"), "bag")
        .filter(F.col("reach") / F.col("weight") >= similarity.threshold)
    )


def _relabel(df: DataFrame, merges: list[DataFrame]) -> DataFrame:
    for label_mapping in merges:
        joined = df.join(
            label_mapping.select("node", "label").toDF("label", "merged"),
            "label",
            "left",
        )
        df = joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")
    return df


def _compute_signatures(
    texts: pa.Array, similarity: SimilarityConfig
) -> pa.StructArray:
    bags = ShingleBags(texts, similarity.shingle_words)
    n_hashes = similarity.bands * similarity.band_size
    position_hashes = random_uint64(
        bags.signatures(n_hashes).view(np.uint64), np.arange(n_hashes)
    )
    buckets = (
        position_hashes.reshape(-1, similarity.band_size).sum(axis=1).view(np.int64)
    )
    return to_struct_array(
        bag=bags.names(),
        weight=bags.weights,
        buckets=to_list_array(buckets, np.full(len(texts), similarity.bands)),
    )


def _compute_overlap(
    texts: pa.Array, others: pa.Array, shingle_words: int
) -> pa.StructArray:
    return to_struct_array(
        overlap=ShingleBags(texts, shingle_words).overlap(
            ShingleBags(others, shingle_words)
        )
    )


def _explode_shingles(
    texts: pa.Array, names: pa.Array, labels: pa.Array, shingle_words: int
) -> pa.StructArray:
    bags = ShingleBags(texts, shingle_words)
    return to_struct_array(
        bag=names.take(bags.owners),
        label=labels.take(bags.owners),
        shingle=bags.shingles.view(np.int64),
        count=bags.counts,
    )
