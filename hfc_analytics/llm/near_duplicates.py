"""Near-duplicate detection: generate star-graph candidate edges with MinHash LSH and verify them by exact Jaccard."""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import list_column
from hfc_analytics.llm.frames import (
    ROW_KEY,
    Columns,
    add_text_columns,
    join_on_row_key,
    might_match_row_keys,
    row_key,
    unique_column_name,
    fetch_texts,
    exclude_by_row_key,
)
from hfc_analytics.llm.minhash import (
    ShingleSets,
    compute_lsh_buckets,
    compute_parity_bitmaps,
)
from hfc_analytics.operators.graphs import connected_components
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.session import materialize, run_concurrently

# The number of hubs per unresolved bucket grows by this factor on each pass.
_HUB_GROWTH = 32
# Distributed edge contraction runs until at most this many edges (10 MB) remain.
_MAX_TASK_LINKS = 250_000
# Shingles found in at most this many sets are used as join keys. Sets with too few of them are compared by bucket.
_RARE_SHINGLE = 64
# Larger buckets are salted into slices of about this many members, with each hub replicated to every slice.
_SLICE_MEMBERS = 2048
_DIGEST_WORDS = 32
_BOUNDS = ("set_id", "component", "n_shingles", "n_common", "digest", "bitmap")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for candidate generation.

    Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``. A pair with similarity s
    shares no bucket with probability (1 - s ** rows) ** bands: with these defaults, 5 in a million at the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4

    def reached(self, intersection_size: Column, union_size: Column) -> Column:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * union_size


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and a row is kept if the two are
    equal. Null ids sort last. Null texts and texts without words never match. Rows that share an id are each compared
    using their own text. All other columns are dropped.
    """
    assigned = _assign_representatives(_get_text_versions(docs), similarity)
    groups = assigned.select(
        *ROW_KEY, "n_shingles", F.col("leader.doc_id").alias("component_id")
    )
    return groups.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest text hash and then arbitrarily.

    ``earlier`` holds the ``doc_id`` and ``text_hash`` of edited rows, along with their ``text`` before the edit.
    Both versions are matched like any other text, and the row is kept only if it is the representative of both groups.
    """
    versions = _get_text_versions(docs)
    if earlier is not None:
        versions = versions.union(earlier.select(*row_key(), "text_hash", "text"))
    is_representative = F.bool_and(
        F.struct("doc_id", "row_hash") == F.struct("leader.doc_id", "leader.row_hash")
    )
    n_copies = F.count_if(F.col("text_hash") == F.col("row_hash"))
    key_stats = (
        _assign_representatives(versions, similarity)
        .groupBy("doc_id", "row_hash")
        .agg(is_representative, n_copies)
    )
    duplicate_keys = materialize(
        key_stats.toDF(*ROW_KEY, "leads", "copies").filter("NOT leads OR copies > 1")
    )
    unique_docs = exclude_by_row_key(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("leads").select(*ROW_KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "row_key")
    repeated_docs = join_on_row_key(
        docs.filter(might_match_row_keys(repeated_keys)), repeated_keys, "left_semi"
    )
    return unique_docs.union(
        repeated_docs.withColumn(key_col, F.struct(*row_key()))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _get_text_versions(docs: DataFrame) -> DataFrame:
    """Return each text with its key and the ``row_hash`` that identifies its source row."""
    return docs.select(*row_key(), "text").select(
        *ROW_KEY, F.col("text_hash").alias("row_hash"), "text"
    )


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text version's keys and ``n_shingles``, with its group representative's keys in ``leader``."""
    schema = "set_id binary, n_shingles long, buckets array<long>"
    sketches = materialize(
        add_text_columns(docs, partial(_compute_sketches, similarity), schema).drop(
            "text"
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_hash", "text_hash"
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)

    # Map-side aggregation collapses identical shingle sets into one vertex, so they are never compared in a bucket.
    sets = materialize(
        non_empty.groupBy("set_id", "n_shingles", "buckets").agg(
            F.min(sort_key).alias("leader")
        )
    )
    merges = _compute_component_merges(_find_candidates(sets), docs, similarity)
    sets = reduce(
        _relabel_components,
        merges,
        sets.select("set_id", "leader", F.col("set_id").alias("component")),
    )
    representatives = sets.groupBy("component").agg(F.min("leader").alias("leader"))
    assigned = join_skewed_lookup(
        non_empty,
        join_skewed_lookup(sets.drop("leader"), representatives, ["component"]),
        ["set_id"],
    )
    singletons = sketches.filter(F.col("n_shingles") == 0).withColumn(
        "leader", sort_key
    )
    columns = (*ROW_KEY, "row_hash", "n_shingles", "leader")
    return assigned.select(*columns).union(singletons.select(*columns))


def _find_candidates(sets: DataFrame) -> DataFrame:
    """Return the sets that share a bucket with another set, each with the key of one source row.

    ``buckets`` lists the shared buckets, and ``company`` is the sum of their sizes.
    """
    members = sets.select("set_id", F.explode("buckets").alias("bucket"))
    collisions = join_skewed_lookup(
        members,
        members.groupBy("bucket").count().filter(F.col("count") > 1),
        ["bucket"],
    )
    buckets_by_set = collisions.groupBy("set_id").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company")
    )
    set_keys = sets.select("set_id", "n_shingles", "leader.doc_id", "leader.text_hash")
    return materialize(buckets_by_set.join(set_keys, "set_id"))


def _compute_component_merges(
    candidates: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return merges that, applied in order, give the same components as an all-pairs comparison within each bucket.

    The first pass treats each bucket as a star graph. Its hub is the member with the largest total bucket size
    (``company``), which tends to be the original that the others derive from. This resolves most buckets with one edge
    per member. Members that don't match the hub may still match each other. An exact prefix filter handles those with
    enough rare shingles. For the rest, each bucket gets more hubs until no edge between its components is possible.
    """
    members = candidates.select(
        "set_id", "n_shingles", "company", F.explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "n_shingles", "set_id")).alias("hub")
    )
    spokes = join_skewed_lookup(members.drop("company"), hubs, ["bucket"]).filter(
        "set_id != hub.set_id"
    )
    spokes, texts = run_concurrently(
        docs.sparkSession,
        partial(materialize, spokes),
        lambda: materialize(fetch_texts(docs, candidates).select("set_id", "text")),
    )
    sizes = (F.col("n_shingles"), F.col("hub.n_shingles"))
    pairs = spokes.filter(
        similarity.reached(F.least(*sizes), F.greatest(*sizes))
    ).select("set_id", "hub.set_id")
    merges = [
        _label_components(
            _verify_candidate_pairs(pairs.toDF("a", "b"), texts, similarity)
        )
    ]

    members = _relabel_components(
        spokes.drop("hub").withColumn("component", F.col("set_id")), merges[0]
    )
    members = materialize(
        _filter_cross_component_keys(
            members.withColumn("owner", F.xxhash64("component")), "bucket"
        )
    )
    if members.isEmpty():
        return merges

    profiles = _build_set_profiles(members, texts, similarity)
    hubs_per_bucket = _HUB_GROWTH
    members = materialize(
        _choose_hubs(_prune_bucket_members(profiles, similarity), hubs_per_bucket)
    )
    edges = _build_prefix_edges(profiles, similarity).union(
        _build_star_edges(members, profiles, similarity)
    )
    while True:
        merges.append(
            _label_components(
                _verify_candidate_pairs(edges, texts, similarity).select(
                    "a_component", "b_component"
                )
            )
        )
        members = _relabel_components(members.filter(~F.col("is_hub")), merges[-1])
        hubs_per_bucket = hubs_per_bucket * _HUB_GROWTH
        if (members := materialize(_choose_hubs(members, hubs_per_bucket))).isEmpty():
            return merges
        edges = _build_star_edges(members, profiles, similarity)


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each vertex in ``edges`` with its connected component."""
    return materialize(
        connected_components(edges.toDF("a", "b"), max_task_edges=_MAX_TASK_LINKS)
    )


def _relabel_components(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into, if any."""
    joined = join_skewed_lookup(
        rows, merges.toDF("component", "merged"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` has more than one ``owner`` (component hash), adding the row ``count`` per key."""
    key_stats = rows.groupBy(key).agg(
        (F.min("owner") != F.max("owner")).alias("is_shared"),
        F.count("*").alias("count"),
    )
    return join_skewed_lookup(
        rows, key_stats.filter("is_shared").select(key, "count"), [key]
    )


def _build_set_profiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that could still match across components, with the columns used to bound their intersections.

    ``n_common`` counts a set's shingles that also occur in another component. These are sorted in a global order,
    rarest first. If a match requires k of them, the first shared shingle must come before the last k - 1. Dropping
    those leaves the set's ``prefix``, of which only the first ``n_keys`` are needed against a set of equal or larger
    size (Xiao et al., 2008). Only rare shingles are listed, and a set ``is_distinctive`` if all of its keys are rare.
    """
    sets = members.groupBy("set_id", "component", "owner", "n_shingles").agg(
        F.collect_list("bucket").alias("buckets")
    )
    extract_shingles = partial(_extract_shingles, similarity.shingle_words)
    schema = "shingles array<long>, digest array<long>"
    shingled = add_text_columns(
        sets.join(texts, "set_id"), extract_shingles, f"{schema}, bitmap array<long>"
    )
    shingled = materialize(shingled.drop("text"))
    shingles = shingled.select(
        "set_id", "owner", F.explode("shingles").alias("shingle")
    )
    rare_shingles = F.sort_array(
        F.collect_list(
            F.when(F.col("count") <= _RARE_SHINGLE, F.struct("count", "shingle"))
        )
    )
    by_set = _filter_cross_component_keys(shingles, "shingle").groupBy("set_id")
    set_stats = by_set.agg(
        F.count("*").alias("n_common"), rare_shingles["shingle"].alias("rare")
    )

    size = F.col("n_shingles")
    n_common = F.col("n_common")
    percent = similarity.percent
    n_prefix, n_keys = (
        F.greatest(n_common - F.ceil(min_overlap) + 1, F.lit(0)).cast("int")
        for min_overlap in (size * percent / 100, 2 * size * percent / (100 + percent))
    )
    candidates = shingled.join(set_stats, "set_id").filter(
        similarity.reached(n_common, size)
    )
    prefix_cols = {
        "prefix": F.slice("rare", 1, n_prefix),
        "n_keys": n_keys,
        "is_distinctive": F.size("rare") >= n_keys,
    }
    return materialize(
        candidates.withColumns(prefix_cols).select(*_BOUNDS, "buckets", *prefix_cols)
    )


def _prune_bucket_members(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could match within their bucket, using its smallest sets for a lower bound on the union size.

    This eliminates buckets of unrelated texts that only share a passage.
    """
    size = F.col("n_shingles")
    n_common = F.col("n_common")
    members = profiles.withColumn("bucket", F.explode("buckets"))
    bucket_minima = members.groupBy("bucket").agg(
        F.min(size).alias("least_size"), F.min(size - n_common).alias("least_own")
    )
    min_union_size = size + F.greatest("least_own", F.col("least_size") - n_common)
    candidates = join_skewed_lookup(members, bucket_minima, ["bucket"]).filter(
        similarity.reached(n_common, min_union_size)
    )
    return materialize(
        candidates.select("bucket", "set_id", "component", "is_distinctive")
    )


def _choose_hubs(members: DataFrame, hubs_per_bucket: int) -> DataFrame:
    """Return the members of unresolved buckets, with about ``hubs_per_bucket`` in each flagged ``is_hub``.

    Members of the same component need not be compared with each other, and neither do distinctive members. Hubs are
    sampled from outside the bucket's largest such group. ``slices`` is the number of salted slices for the bucket.
    """
    group_key = F.when(F.col("is_distinctive"), F.lit(b"")).otherwise(
        F.col("component")
    )
    group_counts = members.groupBy("bucket", group_key.alias("party")).count()
    bucket_stats = group_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "party"))["party"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.ceil(F.sum("count") / _SLICE_MEMBERS).alias("slices"),
    )
    is_hub = (group_key != F.col("largest")) & (
        F.pmod(F.xxhash64("set_id"), F.col("outsiders")) < hubs_per_bucket
    )
    unresolved = join_skewed_lookup(
        members.drop("slices"), bucket_stats.filter(F.col("outsiders") > 0), ["bucket"]
    )
    return unresolved.withColumn("is_hub", is_hub).drop("largest", "outsiders")


def _build_prefix_edges(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build candidate edges between distinctive sets that share a bucket.

    Each join key matches only a few sets, so the number of pairs grows linearly.
    """
    sets = profiles.filter("is_distinctive").withColumn(
        "order", F.struct("n_shingles", "set_id")
    )
    keys = sets.select(
        "order",
        "component",
        F.explode(F.slice("prefix", 1, F.col("n_keys"))).alias("shingle"),
    )
    probes = sets.select("order", "component", F.explode("prefix")).toDF(
        "larger", "other_component", "shingle"
    )
    prefix_matches = keys.join(probes, "shingle").filter(
        "`order` < larger AND component != other_component"
    )
    pairs = prefix_matches.select(
        "order.set_id", F.col("larger.set_id").alias("hub_id")
    ).distinct()
    hubs = sets.select(
        F.col("set_id").alias("hub_id"), F.struct(*_BOUNDS, "buckets").alias("hub")
    )
    pair_profiles = pairs.join(sets, "set_id").join(hubs, "hub_id")
    return _possible_edges(
        pair_profiles.filter(F.arrays_overlap("buckets", "hub.buckets")), similarity
    )


def _build_star_edges(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate edges from each hub to the members of its bucket, comparing each pair of hubs only once."""
    members = members.join(profiles.select(*_BOUNDS).drop("component"), "set_id")
    all_slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    hubs = members.filter("is_hub").select(
        "bucket", all_slices, F.struct(*_BOUNDS).alias("hub")
    )
    salted = members.withColumn("slice", F.pmod(F.hash("set_id"), F.col("slices")))
    pairs = join_skewed_lookup(salted, hubs.hint("merge"), ["bucket", "slice"]).filter(
        "NOT is_hub OR set_id < hub.set_id"
    )
    return _possible_edges(pairs, similarity)


def _possible_edges(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the cross-component (set, ``hub``) pairs that pass three exact upper bounds on the intersection size.

    The bounds are pushed into the join condition and evaluated cheapest first, so the join emits almost no other pairs.
    """
    total_size = F.col("n_shingles") + F.col("hub.n_shingles")
    digest_distance = F.expr(
        " + ".join(
            f"bit_count(digest[{word}] ^ hub.digest[{word}])"
            for word in range(_DIGEST_WORDS)
        )
    )
    bitmap_bounds = (
        (total_size - distance) / 2
        for distance in (digest_distance, _hamming_distance("bitmap", "hub.bitmap"))
    )
    is_candidate = F.col("component") != F.col("hub.component")
    for max_overlap in (F.least("n_common", "hub.n_common"), *bitmap_bounds):
        is_candidate = F.when(
            is_candidate,
            (100 + similarity.percent) * max_overlap >= similarity.percent * total_size,
        )

    endpoints = (
        F.struct("set_id", "component"),
        F.struct("hub.set_id", "hub.component"),
    )
    edges = pairs.filter(is_candidate).select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return edges.select("a.*", "b.*").toDF("a", "a_component", "b", "b_component")


def _hamming_distance(first: str, second: str) -> Column:
    """Return the Hamming distance between two parity bitmaps, or 0 if one is more than twice as long as the other."""
    width = F.least(F.array_size(first), F.array_size(second))

    def fold_to_width(bitmap: str) -> Column:
        halves = (F.slice(bitmap, start, width) for start in (1, width + 1))
        return F.when(F.array_size(bitmap) == width, F.col(bitmap)).otherwise(
            F.zip_with(*halves, _bitwise_xor)
        )

    xor_words = F.zip_with(fold_to_width(first), fold_to_width(second), _bitwise_xor)
    distance = F.aggregate(
        xor_words, F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    return F.when(
        F.array_size(first) + F.array_size(second) <= 3 * width, distance
    ).otherwise(0)


def _bitwise_xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct ``pairs`` of sets (``a``, ``b``) whose exact Jaccard similarity meets the threshold.

    Texts are shuffled instead of shingle sets because they are smaller.
    """
    text_pairs = join_skewed_lookup(
        join_skewed_lookup(pairs.distinct(), texts.toDF("a", "first"), ["a"]),
        texts.toDF("b", "second"),
        ["b"],
    )
    concatenated = text_pairs.select(
        *pairs.columns,
        F.concat("first", "second").alias("text"),
        F.length("first").alias("cut"),
    )
    compute_overlaps = partial(_compute_overlaps, similarity.shingle_words)
    overlaps = add_text_columns(
        concatenated, compute_overlaps, "n_shared long, n_either long", F.col("cut")
    )
    return overlaps.filter(
        similarity.reached(F.col("n_shared"), F.col("n_either"))
    ).select(pairs.columns)


def _compute_sketches(similarity: SimilarityConfig, texts: list[bytes]) -> Columns:
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    buckets = compute_lsh_buckets(shingle_sets, similarity.bands, similarity.rows)
    set_ids = [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets.each()]
    return (
        set_ids,
        shingle_sets.sizes,
        list_column(buckets.ravel(), np.arange(len(texts) + 1) * similarity.bands),
    )


def _extract_shingles(width: int, texts: list[bytes]) -> Columns:
    shingle_sets = ShingleSets.of(texts, width)
    bitmaps = (
        list_column(*compute_parity_bitmaps(shingle_sets, n_words))
        for n_words in (_DIGEST_WORDS, None)
    )
    return (
        list_column(shingle_sets.hashes.view(np.int64), shingle_sets.offsets),
        *bitmaps,
    )


def _compute_overlaps(width: int, joined_pairs: list[bytes], cuts: pa.Array) -> Columns:
    """Return each pair's intersection and union sizes. A hub that appears in many pairs is shingled only once."""
    pairs = [
        (concatenated[:offset], concatenated[offset:])
        for concatenated, offset in zip(joined_pairs, cuts.to_pylist(), strict=True)
    ]
    texts = list({text for pair in pairs for text in pair})
    shingles = dict(zip(texts, ShingleSets.of(texts, width).each(), strict=True))
    n_shared = np.array(
        [
            len(np.intersect1d(shingles[first], shingles[second], assume_unique=True))
            for first, second in pairs
        ]
    )
    return (
        n_shared,
        np.array(
            [len(shingles[first]) + len(shingles[second]) for first, second in pairs]
        )
        - n_shared,
    )
