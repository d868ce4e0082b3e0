"""Near-duplicate document clustering using a chosen-path similarity join over MinHash sketches.

1. Deduplicate identical texts, keeping one representative.
2. Group similar sketches into the leaves of chosen-path trees and compare them within each leaf.
3. Verify each document's best candidate against the full shingle sets. This connects most of a
   near-duplicate cluster with one check per document.
4. Compare the leaves again, this time only across the clusters found so far, and verify all
   remaining candidates. This covers every edge that could merge two clusters without enumerating
   the pairs within a cluster.

Large leaves and clusters are split into tiles to bound the amount of data per task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm import sketch_tiles
from stayline.llm.chosen_path import ChosenPathForest, leaves
from stayline.llm.columns import indices, hash_bucket
from stayline.llm.components import connected_components
from stayline.llm.tables import (
    broadcast_if_small,
    select_corpus_columns,
    keeps_only_its_result,
    deduplicate_by_id,
    store,
)
from stayline.llm.tasks import map_batches, map_groups

# Side length of a sketch comparison tile, and the number of shingles per task during verification.
SKETCHES_PER_TILE = 1000
SHINGLES_PER_BLOCK = 250_000


def cluster_near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are connected if the Jaccard similarity of their shingle sets is greater than or equal
    to the forest's threshold. ``component_id`` is the smallest id in the connected component, and
    the document with that id is kept. Long texts are not truncated. Texts that are null or contain
    no words never match. Rows with the same id are deduplicated, keeping the greatest. Rows with a
    null id never match and are kept, with a null component. Other columns are ignored.
    """
    return _build_clusters(
        deduplicate_by_id(select_corpus_columns(docs), "doc_id"), forest, shingle_words
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    duplicates = _build_clusters(
        select_corpus_columns(docs), forest, shingle_words
    ).where(~F.col("kept"))
    return docs.join(
        broadcast_if_small(duplicates), docs.doc_id == duplicates.doc_id, "left_anti"
    )


@keeps_only_its_result
def _build_clusters(docs: DataFrame, forest: ChosenPathForest, width: int) -> DataFrame:
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    compute_sketches = partial(sketch_tiles.sketch, width)
    sketches = store(
        map_batches(hashed_texts, compute_sketches, sketch_tiles.SKETCH_SCHEMA)
    )
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_duplicates = store(_find_exact_duplicates(valid_sketches))
    deduplicated = store(
        valid_sketches.join(exact_duplicates, "doc_id", "left_anti").drop("digest")
    )
    clustered = (
        sketches.join(exact_duplicates, "doc_id", "left")
        .withColumn("id", F.coalesce("original", "doc_id"))
        .join(_find_components(texts, deduplicated, forest, width), "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
    )
    is_representative = F.col("component_id").eqNullSafe(F.col("doc_id"))
    return clustered.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    id_ranges = sketches.groupBy("digest").agg(F.min("doc_id"), F.max("doc_id"))
    duplicate_digests = store(
        id_ranges.toDF("digest", "original", "last").where("original < last")
    )
    return (
        sketches.join(duplicate_digests, "digest")
        .where("doc_id > original")
        .select("doc_id", "original")
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, forest: ChosenPathForest, width: int
) -> DataFrame:
    leaf_members = leaves(sketches, forest)
    sketches = sketches.drop("tokens", "bits")
    best_matches = store(_find_best_matches(leaf_members, sketches, forest))
    large_leaf_doc_ids = leaf_members.where(F.col("size") > forest.leaf_size).select(
        "doc_id"
    )
    candidate_ids = best_matches.select("doc_id").union(large_leaf_doc_ids).distinct()
    candidates_with_text = store(
        sketches.join(candidate_ids, "doc_id").join(texts, "doc_id")
    )
    candidates = candidates_with_text.drop("text")
    verify = partial(
        _verify_candidates, candidates_with_text.select("doc_id", "text"), forest, width
    )

    # Initially, each document is its own cluster and its own block.
    candidate_pairs = best_matches.where(F.col("partner") < F.col("doc_id"))
    probes = candidate_pairs.join(candidates, "doc_id").select(
        "doc_id", "n_shingles", "partner", F.lit(0)
    )
    singletons = candidates.selectExpr(
        "*", "doc_id AS home", "doc_id AS area", "0 AS part"
    )
    edges = verify(singletons, probes)

    blocked_docs = _assign_blocks(
        candidates, connected_components(edges), connected_components(candidate_pairs)
    )
    return connected_components(
        edges.union(
            verify(
                blocked_docs,
                _find_cross_cluster_probes(leaf_members, blocked_docs, forest),
            )
        )
    )


def _required_block_count() -> Column:
    """Return an aggregate for the number of blocks needed to meet the shingle and sketch limits."""
    by_shingles = _tile_count(F.sum("n_shingles"), SHINGLES_PER_BLOCK)
    return F.greatest(by_shingles, _tile_count(F.count("*"), SKETCHES_PER_TILE))


def _tile_count(size: Column | str, tile_size: int) -> Column:
    return F.ceil(F.try_divide(size, F.lit(tile_size)))


def _find_best_matches(
    leaf_members: DataFrame, sketches: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """For each document with candidates, return the most similar with a smaller id, or else itself.

    Large leaves are split into slices. The leaf's first document is replicated to every slice to
    connect them.
    """
    num_slices = _tile_count("size", forest.leaf_size)
    assigned_slice = F.array(hash_bucket(num_slices, "node", "doc_id"))
    slice_ids = F.when(
        F.col("doc_id") == F.col("first"), indices(num_slices)
    ).otherwise(assigned_slice)
    slice_members = leaf_members.select(
        "node", "doc_id", F.explode(slice_ids).alias("slice")
    )
    ids_by_slice = slice_members.groupBy("node", "slice").agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids")
    )
    # Near-duplicates share a leaf in many trees, so deduplicate the leaves to compare each once.
    tiles = ids_by_slice.select("ids").distinct()
    tile_members = tiles.select(
        F.xxhash64("ids").alias("tile"), F.explode("ids").alias("doc_id")
    )
    compare = partial(sketch_tiles.closest_earlier, forest)
    matches = map_groups(
        tile_members.join(sketches, "doc_id"),
        ["tile"],
        compare,
        sketch_tiles.MATCH_SCHEMA,
        order=["doc_id"],
    )
    best_match = F.min_by("partner", F.struct(-F.col("agreement"), "partner"))
    return matches.groupBy("doc_id").agg(best_match.alias("partner"))


def _assign_blocks(
    docs: DataFrame, clusters: DataFrame, candidate_groups: DataFrame
) -> DataFrame:
    """Add each document's cluster id (``home``), cluster size (``peers``) and block.

    A block is one partition (``part``) of a candidate group (``area``), which holds documents with
    similar sketches, verified or not. A document that is a candidate for many of them is then
    shuffled once per block rather than once per pair.
    """
    for name, components in (("home", clusters), ("area", candidate_groups)):
        docs = docs.join(components.toDF("doc_id", name), "doc_id", "left")
        docs = docs.withColumn(name, F.coalesce(name, "doc_id"))
    docs = store(docs)
    cluster_sizes = store(docs.groupBy("home").agg(F.count("*").alias("peers")))
    block_counts = store(
        docs.groupBy("area").agg(_required_block_count().alias("part"))
    )
    joined = docs.join(cluster_sizes, "home").join(block_counts, "area")
    return store(joined.withColumn("part", hash_bucket(F.col("part"), "doc_id")))


def _find_cross_cluster_probes(
    leaf_members: DataFrame, blocked_docs: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Return the documents with a candidate in another cluster, and the blocks they must probe.

    In each leaf, documents outside the largest cluster are compared with every document in the leaf.
    """
    leaf_members = store(
        leaf_members.join(blocked_docs, "doc_id").select("node", "doc_id", "home")
    )
    cluster_sizes = leaf_members.groupBy("node", "home").count()
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    leaf_stats = cluster_sizes.groupBy("node").agg(
        F.max_by("home", F.struct("count", "home")).alias("largest"),
        _tile_count(F.sum("count") - F.max("count"), forest.leaf_size).alias("rows"),
        _tile_count(F.sum("count"), SKETCHES_PER_TILE).alias("columns"),
    )
    mixed_leaf_members = leaf_members.join(
        store(leaf_stats.where(num_rows > 0)), "node"
    )
    tile_keys = ["node", "row", "column"]
    probe_side = mixed_leaf_members.where(F.col("home") != F.col("largest")).select(
        "node",
        hash_bucket(num_rows, "doc_id"),
        F.explode(indices(num_columns)),
        "doc_id",
        F.lit(1),
    )
    build_side = mixed_leaf_members.select(
        "node",
        F.explode(indices(num_rows)),
        hash_bucket(num_columns, "doc_id"),
        "doc_id",
        F.lit(0),
    )
    tiles = (
        probe_side.union(build_side)
        .toDF(*tile_keys, "doc_id", "side")
        .join(blocked_docs, "doc_id")
    )
    compare = partial(sketch_tiles.across_classes, forest)
    return map_groups(
        tiles, tile_keys, compare, sketch_tiles.PROBE_SCHEMA, order=["side"]
    ).distinct()


def _verify_candidates(
    texts: DataFrame,
    forest: ChosenPathForest,
    width: int,
    docs: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Return verified edges between the probes in ``visits`` and their target blocks' documents.

    A block with many probes is replicated across several tasks.
    """
    block_keys = ["area", "part"]
    tile_keys = ["area", "part", "copy"]
    num_replicas = F.col("copies")
    visits = store(visits.toDF("doc_id", "n_shingles", *block_keys))
    replica_counts = store(
        visits.groupBy(*block_keys).agg(_required_block_count().alias("copies"))
    )
    build_side = docs.join(replica_counts, block_keys).withColumn(
        "copy", F.explode(indices(num_replicas))
    )
    probe_side = visits.join(replica_counts, block_keys).join(
        docs.drop("n_shingles", *block_keys), "doc_id"
    )
    probe_side = probe_side.withColumn("copy", hash_bucket(num_replicas, "doc_id"))
    tile_members = build_side.withColumn("side", F.lit(0)).unionByName(
        probe_side.withColumn("side", F.lit(1))
    )
    tiles = tile_members.join(texts, "doc_id")
    verify = partial(sketch_tiles.confirm, forest, width)
    return store(
        map_groups(
            tiles, tile_keys, verify, sketch_tiles.LINK_SCHEMA, order=["side", "doc_id"]
        )
    )
