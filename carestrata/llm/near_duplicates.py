"""Find near-duplicate pairs and groups using an exact Jaccard join with adaptive prefix filtering.

Shingles are globally ordered, rarest first. If two sets must share ``t`` shingles to be similar,
then the first ``m`` of those lie among the first ``size - t + m`` of either set. The standard
prefix filter uses ``m = 1``. Here each set extends its prefix as long as that lowers its estimated
cost, and a pair is verified only if it has the corresponding number of prefix matches (Wang, Li and
Feng, "Can we beat the prefix filtering?", SIGMOD 2012).

Three optimizations keep the work proportional to the corpus size:

- A shingle that occurs only once cannot match. Documents that consist mostly of such shingles are
  pruned before the join, and the others keep only their shared shingles.
- Identical shingle sets are deduplicated before the join.
- When only groups are needed, each set is first compared with the leader (the most typical set) of
  each of its prefix shingles, which connects a large cluster of near duplicates with one edge per
  set. The full join then only needs to pair sets from different connected components.
"""

from dataclasses import dataclass
from hashlib import md5
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.llm.common.batches import text_or_empty
from carestrata.llm.common.buffers import sizes_to_offsets, sums
from carestrata.llm.common.components import find_component_roots, replace_with_roots
from carestrata.llm.common.shards import SHARD_BYTES, ShardedCorpus
from carestrata.llm.common.storing import store
from carestrata.llm.common.words import WordSplitter, WordBatch
from carestrata.operators.frames import column
from carestrata.operators.joins import lookup_join, many_to_many_left_join
from carestrata.operators.ranking import top_n_per_group

# Cost model: verifying this many shingles of a pair costs about as much as joining one prefix match.
_SHINGLES_PER_MATCH = 8

# The join inputs for a candidate set. `shared` holds the shingles that also occur in other
# documents, rarest first, and `matches` is the set's m. `crowd` is the frequency of the most common
# shingle in its shortest prefix, and `rarity` is the mean inverse frequency of all its shingles.
_PROFILE_SCHEMA = (
    "struct<digest: binary, shared: array<bigint>, prefix: int, matches: int, "
    "crowd: bigint, rarity: double>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``words``-word shingle sets reach ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, with A to Z lower-cased. A shorter text forms one shingle,
    and a text without words has no shingles and matches nothing. Shingles are compared by a 64-bit
    hash. ``max_matches`` limits prefix extension and never affects the result.
    """

    words: int = 5
    percent: int = 75
    max_matches: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1 or self.max_matches < 1:
            raise ValueError(f"not a usable similarity: {self}")

    def shingle_sets(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array and its offsets."""
        hashes, offsets = WordBatch(texts, WordSplitter(fold_case=True)).shingles(
            self.words
        )
        for start, stop in pairwise(offsets):
            hashes[start:stop].sort()
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = hashes[1:] != hashes[:-1]
        is_new[offsets[:-1][np.diff(offsets) > 0]] = True
        return hashes[is_new], sizes_to_offsets(is_new)[offsets]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that sets of these sizes need to match a set of any size."""
        return -(-self.percent * sizes // 100)

    def overlap_of_equals(self, size: int) -> int:
        """Return the minimum overlap required between two sets that both have this size."""
        return -(-2 * self.percent * size // (100 + self.percent))

    def required_overlap(self, size: str, other_size: str) -> Column:
        """Return the minimum overlap required between two sets, given their size column names."""
        scaled_total = f"{self.percent} * ({size} + {other_size})"
        return expr(f"({scaled_total} + {99 + self.percent}) div {100 + self.percent}")


class JaccardJoinResult(NamedTuple):
    """All matches in a corpus. Rows with equal shingle sets form a class, whose ID is their min key.

    ``members`` has one row per input row, with its key, ``n_shingles``, ``class_id`` and
    ``n_links``: the number of other rows it matches, including exact duplicates. ``pairs`` has one
    row per pair of matching classes, with the smaller ``class_id``, the ``other_class_id``, their
    ``n_common`` shingles and their ``jaccard`` index.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> JaccardJoinResult:
    """Find all similar pairs, to review what deduplication would merge or to tune its threshold.

    Exact duplicates are never paired, but distinct variants of one text all pair with each other.
    If only the groups are needed, :func:`near_duplicate_groups` avoids enumerating the pairs.

    A null or blank text forms its own class and has no matches. Null and duplicate keys do not
    affect matching, but may produce null or duplicate class IDs. Empty input gives two empty
    DataFrames.
    """
    rows = store(
        _build_set_profiles(ShardedCorpus(docs, key, text, shard_bytes), similarity)
    )
    sets = store(_deduplicate_sets(rows))
    candidate_sets = _select_candidate_sets(sets)
    cross_postings = store(
        _filter_cross_component_postings(_build_postings(candidate_sets), similarity)
    )
    edges = store(
        _links(_pairs_across_components(cross_postings), candidate_sets, similarity)
    )

    classes = sets.select("node", struct("first", "size", "copies").alias("a"))
    edges = lookup_join(edges, classes, "node")
    edges = store(lookup_join(edges, classes.toDF("other", "b"), "other"))
    n_common = col("n_common")
    pairs = edges.select(
        least("a", "b")["first"]["key"].alias("class_id"),
        greatest("a", "b")["first"]["key"].alias("other_class_id"),
        n_common,
        (n_common / (col("a.size") + col("b.size") - n_common)).alias("jaccard"),
    )

    neighbor_counts = sets.select("node", (col("copies") - 1).alias("copies"))
    neighbor_counts = neighbor_counts.union(edges.select("node", "b.copies"))
    neighbor_counts = neighbor_counts.union(edges.select("other", "a.copies"))
    sets_with_counts = sets.join(
        neighbor_counts.groupBy("node").agg(F.sum("copies").alias("n_links")), "node"
    )
    members = _join_set_details(
        rows, sets_with_counts.select("digest", "first", "n_links")
    )
    members = members.select("key", "size", "first.key", coalesce("n_links", lit(0)))
    return JaccardJoinResult(
        members.toDF(key, "n_shingles", "class_id", "n_links"), pairs
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id``: the minimum key in its group.

    Groups are connected components, so matches are followed transitively. A null or blank text
    forms its own group. Rows with duplicate keys are grouped by text like any others. A row with a
    null key still connects its neighbors, but ``component_id`` is null only if every key in the
    group is null. Texts are never truncated, other columns are ignored, and empty input gives an
    empty result.
    """
    members = _members(docs, similarity, key, text, shard_bytes)
    return members.select("key", "size", "first.key").toDF(
        key, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Keep the row with the minimum ``key`` in each near-duplicate group, with all its columns.

    Null keys sort last, and ties are broken by text hash. Rows with the same key and text are
    deduplicated to one. Apart from that, rows without words are never duplicates and are all kept.
    """
    representatives = (
        _members(docs, similarity, key, text, shard_bytes).select("first").distinct()
    )
    text_hash = unhex(F.md5(text_or_empty(text))).alias("text_hash")
    rows = docs.select(column(key).alias("key"), text_hash, struct("*").alias("row"))
    rows = rows.select(_row_identity().alias("first"), "row")
    deduplicated = top_n_per_group(rows, ["first"], [col("row")[text].isNull()], 1)
    return deduplicated.join(representatives, "first", "left_semi").select("row.*")


def choose_prefix_matches(
    frequencies: np.ndarray, base_prefix_length: int, max_matches: int
) -> int:
    """Choose how many prefix matches to require for a set, given its sorted shingle frequencies.

    Each extra match extends the prefix by one shingle, adding a hit for every other set that
    contains it. In return, a candidate needs ``matches`` hits, so at most ``hits / matches``
    candidates have to be verified.
    """
    hits = np.cumsum(frequencies[: base_prefix_length + max_matches - 1] - 1.0)[
        base_prefix_length - 1 :
    ]
    candidates = hits / np.arange(1, len(hits) + 1)
    return (
        int(np.argmin(hits + candidates * len(frequencies) / _SHINGLES_PER_MATCH)) + 1
    )


def _members(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str, shard_bytes: int
) -> DataFrame:
    """Return each row's ``key``, ``text_hash``, ``size`` and group representative (``first``)."""
    rows = store(
        _build_set_profiles(ShardedCorpus(docs, key, text, shard_bytes), similarity)
    )
    sets = store(_deduplicate_sets(rows))
    roots = _find_connected_components(_select_candidate_sets(sets), similarity)

    sets_with_roots = store(
        replace_with_roots(sets.select("digest", "first", "node"), "node", roots)
    )
    representatives = store(
        sets_with_roots.groupBy("node").agg(F.min("first").alias("first"))
    )
    return _join_set_details(
        rows,
        lookup_join(sets_with_roots.drop("first"), representatives, "node").drop(
            "node"
        ),
    )


def _join_set_details(rows: DataFrame, details: DataFrame) -> DataFrame:
    """Join each row to its set's details. A row pruned before the join is its own ``first``."""
    is_pruned = col("profile.digest").isNull()
    columns = ["key", "text_hash", "size"]
    joined = lookup_join(
        rows.where(~is_pruned).select(*columns, "profile.digest"), details, "digest"
    )
    singletons = rows.where(is_pruned).select(*columns, _row_identity().alias("first"))
    return singletons.unionByName(joined.drop("digest"), allowMissingColumns=True)


def _row_identity() -> Column:
    return struct(col("key").isNull().alias("nameless"), "key", "text_hash")


def _build_set_profiles(
    shards: ShardedCorpus, similarity: SimilarityConfig
) -> DataFrame:
    """Estimate each shingle's document frequency, then use it to profile every shingle set."""
    sketch = shards.sketch()
    schema = f"key {shards.key_type}, text_hash binary, size bigint, profile {_PROFILE_SCHEMA}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def count_shingles(shard: pa.Table) -> pa.Table:
        return sketch.of_shard(shard, similarity.shingle_sets(shard["text"])[0])

    def profile_shard(shard: pa.Table, merged_counts: pa.Table) -> pa.Table:
        shingles, offsets = similarity.shingle_sets(shard["text"])
        frequencies = sketch.estimates(shingles, merged_counts)
        sizes = np.diff(offsets)
        min_overlaps = similarity.least_overlap(sizes)
        profiles = [None] * len(shard)
        for i in np.flatnonzero(
            (sizes > 0) & (sums(frequencies > 1, offsets) >= min_overlaps)
        ):
            doc_slice = slice(offsets[i], offsets[i + 1])
            profiles[i] = _build_set_profile(
                shingles[doc_slice], frequencies[doc_slice], min_overlaps[i], similarity
            )
        text_hashes = [md5(text.as_buffer()).digest() for text in shard["text"]]
        return pa.table(
            [shard["key"], text_hashes, sizes, profiles], schema=arrow_schema
        )

    return shards.revisit(
        sketch.merge(shards.tally(count_shingles)), profile_shard, schema
    )


def _build_set_profile(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    min_overlap: int,
    similarity: SimilarityConfig,
) -> dict:
    order = np.argsort(frequencies, kind="stable")
    frequencies = frequencies[order]
    n_unique = np.count_nonzero(frequencies == 1)
    shortest_prefix = len(shingles) - min_overlap + 1
    # Estimate costs against sets of the same size, which is typical of near duplicates.
    equal_size_prefix = len(shingles) - similarity.overlap_of_equals(len(shingles)) + 1
    matches = choose_prefix_matches(
        frequencies, equal_size_prefix, min(similarity.max_matches, min_overlap)
    )
    return {
        "digest": xxhash.xxh3_128_digest(shingles),
        "shared": shingles[order[n_unique:]].view(np.int64),
        "prefix": shortest_prefix + matches - 1 - n_unique,
        "matches": matches,
        "crowd": frequencies[shortest_prefix - 1],
        "rarity": np.mean(1 / frequencies),
    }


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct set, with ``node`` IDs assigned in order of increasing rarity.

    A set whose prefix occurs only in its own duplicates cannot match, so ``shared`` is set to null.
    """
    profiled = rows.where(col("profile.digest").isNotNull())
    sets = profiled.groupBy("profile.digest", "size").agg(
        F.min(_row_identity()).alias("first"),
        count("*").alias("copies"),
        any_value("profile").alias("profile"),
    )
    shared = when(col("profile.crowd") > col("copies"), col("profile.shared"))
    profile_columns = [
        "profile.rarity",
        "profile.prefix",
        "profile.matches",
        shared.alias("shared"),
    ]
    ordered = sets.select(
        "digest", "size", "first", "copies", *profile_columns
    ).orderBy("rarity", "digest")
    return ordered.withColumn("node", monotonically_increasing_id())


def _select_candidate_sets(sets: DataFrame) -> DataFrame:
    """Select the sets that may have a match, each as the ``root`` of its own component."""
    return sets.where(col("shared").isNotNull()).withColumn("root", col("node"))


def _find_connected_components(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find component roots from edges to leaders, then merge in any cross-component edges."""
    roots = find_component_roots(
        _links(_pairs_with_leaders(_build_postings(sets)), sets, similarity)
    )
    cross_postings = store(
        _filter_cross_component_postings(
            _build_postings(replace_with_roots(sets, "root", roots)), similarity
        )
    )
    if cross_postings.isEmpty():
        return roots
    return find_component_roots(
        _links(_pairs_across_components(cross_postings), sets, similarity), roots
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode to one row per set and prefix shingle. ``rest`` counts this and all later shingles."""
    prefix = posexplode(F.slice("shared", 1, col("prefix"))).alias("place", "shingle")
    n_shared = F.size("shared").alias("n_shared")
    postings = sets.select("node", "root", "size", "matches", n_shared, prefix)
    return postings.withColumn("rest", col("n_shared") - col("place")).drop("place")


def _add_other_prefix(postings: DataFrame) -> DataFrame:
    value_columns = postings.drop("shingle").columns
    return postings.withColumnsRenamed(
        {name: f"other_{name}" for name in value_columns}
    )


def _pairs_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's leader, the posting with the lowest ``node`` ID."""
    leader_columns = [
        min_by(name, "node").alias(name)
        for name in postings.columns
        if name != "shingle"
    ]
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("sets"), *leader_columns
    )
    leaders = store(
        _add_other_prefix(shingle_stats.where(col("sets") > 1).drop("sets"))
    )
    return lookup_join(postings, leaders, "shingle", "inner")


def _filter_cross_component_postings(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep postings that could still link two components. ``main`` is the shingle's largest one."""
    component_stats = postings.groupBy("shingle", "root").agg(
        count("*").alias("sets"), F.min("size").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("roots"),
        max_by("root", "sets").alias("main"),
        F.min("smallest").alias("smallest"),
    )
    cross_shingles = store(shingle_stats.where(col("roots") > 1).drop("roots"))
    can_match = _overlap_upper_bound("", col("matches")) >= similarity.required_overlap(
        "size", "smallest"
    )
    return (
        lookup_join(postings, cross_shingles, "shingle", "inner")
        .where(can_match)
        .drop("smallest")
    )


def _pairs_across_components(postings: DataFrame) -> DataFrame:
    """Pair postings of different components once, without self-joining the main component."""
    non_main_postings = postings.where(col("root") != col("main"))
    pairs = many_to_many_left_join(
        non_main_postings, _add_other_prefix(postings.drop("main")), "shingle"
    )
    other_root = col("other_root")
    return pairs.where((other_root == col("main")) | (other_root < col("root")))


def _overlap_upper_bound(side: str, matches: Column) -> Column:
    """Return a set's maximum overlap if this posting is among the first ``matches`` of a pair."""
    return least(f"{side}n_shared", col(f"{side}rest") + matches - 1)


def _links(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count prefix matches per pair, verify the candidates, and return edges between their roots."""
    matches = least("matches", "other_matches")
    required = similarity.required_overlap("size", "other_size")
    # Canonicalize each pair, since it may appear in either order under different shingles.
    endpoints = {
        f"{side}{name}": pick(name, f"other_{name}")
        for name in ("node", "root")
        for side, pick in (("", greatest), ("other_", least))
    }
    candidates = store(
        pairs.where(col("root") != col("other_root"))
        .where(
            least(
                _overlap_upper_bound("", matches),
                _overlap_upper_bound("other_", matches),
            )
            >= required
        )
        .withColumns(endpoints)
        .groupBy(*endpoints, required.alias("required"), matches.alias("matches"))
        .count()
        .where(col("count") >= col("matches"))
        .select(*endpoints, "required")
    )
    shingles = sets.select("node", "shared")
    joined = lookup_join(candidates, shingles, "node")
    joined = lookup_join(joined, _add_other_prefix(shingles), "other_node")
    n_common = F.size(array_intersect("shared", "other_shared")).cast("bigint")
    verified = joined.where(n_common >= col("required"))
    return verified.select("root", "other_root", n_common).toDF(
        "node", "other", "n_common"
    )
