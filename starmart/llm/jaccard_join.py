"""Exact Jaccard similarity join on word n-grams, using vertical partitioning.

Shingles are ordered globally by descending length, then by hash. Pivots partition this order into roughly balanced
fragments, which splits each text's shingle set into segments. The overlap between two texts is counted per fragment
and the partial counts are summed per pair, so no task needs a complete set (Rong et al., "Fast and
Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017).

Three filters prune candidate pairs without introducing false negatives:

1. Exact deduplication: identical texts map to a single node.
2. Prefix filter: linked texts share several shingles in their prefixes (probes). Most texts do not, and are pruned
   based on only a fraction of their set.
3. Positional filter: the rarest shared shingle must be followed by enough shingles to reach the required overlap.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size has one shingle
containing all its words. Null texts and texts without words have no shingles and are never linked.
Texts are identified by 64-bit hashes, and shingles by their length and a 58-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from starmart.llm.batches import (
    iter_chunks,
    lengths_to_offsets,
    sorted_distinct,
    sanitize_text,
)
from starmart.llm.clusters import find_components, with_component, with_component_id
from starmart.llm.rows import (
    anti_join_by_hash,
    select_one_per_hash,
    pack_columns,
    unpack_columns,
)
from starmart.llm.words import ngram_hashes, split_words, word_hashes
from starmart.operators.joins import aggregate_by_key, allow_skew_split
from starmart.runtime.scratch import scratch_scope, spilled


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``shingle_words``-gram sets have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap needed to match a set of this size, which is also the minimum size of a match."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def shared_in_probe(self, size: int) -> int:
        """Return the minimum prefix overlap between two linked sets that each have at least ``size`` shingles."""
        return (size - self.least_overlap(size)) // 2 + 1

    def probe_length(self, size: int) -> int:
        return min(size, size - self.least_overlap(size) + self.shared_in_probe(size))

    def reached_by(self, overlap: str, size: str, other_size: str) -> Column:
        """Build the threshold predicate from SQL expressions, using integer arithmetic."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return expr(
            f"{denominator} * {overlap} >= {numerator} * ({size} + {other_size} - {overlap})"
        )


def find_jaccard_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    fragments: int = 8,
) -> DataFrame:
    """Return all linked pairs of distinct texts with their ``overlap`` and ``union`` sizes.

    ``one`` and ``other`` hold the smallest key of each text. The number of links is quadratic in the size of a
    near-duplicate group, so use ``cluster_by_jaccard`` if only the clusters are needed.
    """
    with scratch_scope(docs.sparkSession) as scope:
        members, segments, postings = _index(
            docs, similarity, key_col, text_col, fragments
        )
        links = _verify_pairs(
            _find_candidate_pairs(postings, postings, similarity), segments, similarity
        )
        node_keys = aggregate_by_key(members, "node", F.min("key").alias("key"))
        keyed_links = links.join(node_keys.toDF("low", "low_key"), "low").join(
            node_keys.toDF("high", "high_key"), "high"
        )
        pairs = keyed_links.withColumn(
            "keys", array_sort(F.array("low_key", "high_key"))
        )
        result = pairs.selectExpr(
            "keys[0] AS one",
            "keys[1] AS other",
            "overlap",
            "sizes - overlap AS `union`",
        )
        return scope.keep(result)


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    fragments: int = 8,
) -> DataFrame:
    """Return each input row's key, ``n_shingles`` and ``component_id`` (the smallest key in its cluster).

    Rows with duplicate keys are treated as separate documents. Rows with null keys are linked normally, but a cluster's
    ID is null only if all its keys are null. Other columns are ignored, and ``fragments`` does not affect the result.
    """
    with scratch_scope(docs.sparkSession) as scope:
        clusters = with_component_id(
            _assign_components(docs, similarity, key_col, text_col, fragments)
        )
        return scope.keep(
            clusters.select(
                col("key").alias(key_col),
                col("size").alias("n_shingles"),
                "component_id",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    fragments: int = 8,
) -> DataFrame:
    """Keep exactly one unchanged row per cluster, by smallest key (nulls last). All rows without words are kept."""
    with scratch_scope(docs.sparkSession) as scope:
        members = _assign_components(docs, similarity, key_col, text_col, fragments)
        canonical = F.min(struct(isnull("key").alias("nameless"), "key", "node")).alias(
            "keeper"
        )
        duplicate_clusters = aggregate_by_key(
            members, "component", canonical, count("*").alias("members")
        ).filter("members > 1")
        duplicates = members.join(duplicate_clusters, "component")
        keep_flags = duplicates.selectExpr(
            "node", "node = keeper.node AS stays", "keeper.key AS kept"
        )
        keep_flags = scope.keep(keep_flags.distinct())
    rows = pack_columns(
        docs, node=_node_id(text_col), member=xxhash64(_node_id(text_col), key_col)
    )
    canonical_hashes = keep_flags.filter("stays").select(
        xxhash64("node", "kept").alias("member")
    )
    return unpack_columns(anti_join_by_hash(rows, keep_flags, "node")).union(
        unpack_columns(select_one_per_hash(rows, canonical_hashes, "member"))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles in global order. Long shingles tend to be rare, so they make good probes."""
    words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    byte_offsets = lengths_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    )
    lengths = byte_offsets[shingle_words:] - byte_offsets[:-shingle_words]
    shingles = _shingle_sort_keys(ngram_hashes(hashes, shingle_words), lengths)

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_words:
            return sorted_distinct(shingles[start : end - shingle_words + 1])
        return _shingle_sort_keys(
            ngram_hashes(hashes[start:end], end - start),
            byte_offsets[end] - byte_offsets[start],
        )

    return [
        get_text_shingles(start, end) for start, end in pairwise(words.offsets.tolist())
    ]


def _shingle_sort_keys(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (31 - np.minimum(lengths, 63)) << 58 | (hashes >> np.uint64(6)).view(
        np.int64
    )


def _node_id(text_col: str) -> Column:
    return xxhash64(coalesce(text_col, lit("")))


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    key_col: str,
    text_col: str,
    fragments: int,
) -> DataFrame:
    """Return each row's ``key``, ``node``, ``size`` and ``component``, skipping pairs that are already connected.

    Each text is first compared with one hub text per posting, which connects a near-duplicate group using a linear
    number of pairs. A second pass verifies all pairs that could still merge two different components.
    """
    members, segments, postings = _index(docs, similarity, key_col, text_col, fragments)
    most_central = F.min(struct(expr("size - room"), "size", "node", "room")).alias(
        "hub"
    )
    hubs = aggregate_by_key(postings, "shingle", most_central).select(
        "shingle", "hub.node", "hub.size", "hub.room"
    )
    hub_links = spilled(
        _verify_pairs(
            _find_candidate_pairs(postings, hubs, similarity), segments, similarity
        ).select("low", "high")
    )
    labels = find_components(hub_links)

    cross_candidates = _find_cross_component_candidates(
        with_component(postings, labels), similarity
    )
    cross_links = spilled(
        _verify_pairs(cross_candidates, segments, similarity).select("low", "high")
    )
    if not cross_links.isEmpty():
        labels = find_components(labels.union(cross_links))
    return spilled(with_component(members, labels))


def _index(
    docs: DataFrame,
    similarity: SimilarityConfig,
    key_col: str,
    text_col: str,
    fragments: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row-to-node mapping, plus the segments and postings of nodes that pass the prefix filter."""
    texts = docs.select(
        col(key_col).alias("key"),
        _node_id(text_col).alias("node"),
        sanitize_text(text_col).alias("text"),
    )
    with scratch_scope(docs.sparkSession) as scope:
        probes = spilled(_build_probes(texts, similarity))
        pivots = probes.approxQuantile(
            "sample", [i / fragments for i in range(fragments)], 0.001
        )[1:]
        members = scope.keep(
            probes.selectExpr("key", "if(size > 0, node, NULL) AS node", "size")
        )
        candidate_nodes = scope.keep(_filter_by_shared_probe(probes))
    distinct_texts = select_one_per_hash(texts.drop("key"), candidate_nodes, "node")
    segments = spilled(
        _split_into_segments(
            distinct_texts, similarity, np.array(pivots).astype(np.int64)
        )
    )
    return members, segments, spilled(_build_postings(segments, similarity))


def _build_probes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's prefix, its allowed number of unshared shingles, and a ``sample`` shingle for the pivots."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            prefixes = [
                shingles[: similarity.probe_length(len(shingles))] for shingles in sets
            ]
            min_shared = [
                similarity.shared_in_probe(similarity.least_overlap(len(shingles)))
                for shingles in sets
            ]
            sets_with_nodes = zip(sets, chunk["node"].to_pylist(), strict=True)
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "node": chunk["node"],
                    "size": [len(shingles) for shingles in sets],
                    "probe": _to_list_array(prefixes),
                    "spare": np.subtract(
                        [len(prefix) for prefix in prefixes], min_shared
                    ),
                    "sample": pa.array(
                        [
                            shingles[node % len(shingles)] if len(shingles) else None
                            for shingles, node in sets_with_nodes
                        ],
                        pa.int64(),
                    ),
                }
            )

    columns_ddl = "node long, size long, probe array<long>, spare long, sample long"
    return texts.mapInArrow(
        extract_prefixes, f"key {texts.dtypes[0][1]}, {columns_ddl}"
    )


def _filter_by_shared_probe(probes: DataFrame) -> DataFrame:
    """Return the nodes whose prefix shares enough shingles with the prefixes of other nodes."""
    by_shingle = probes.select("node", explode("probe").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")
    nodes = probes.filter("size > 0").select("node", "spare").distinct()
    with_counts = nodes.join(
        aggregate_by_key(unshared, "node", count("*").alias("unshared")), "node", "left"
    )
    return with_counts.filter("coalesce(unshared, 0) <= spare").select("node")


def _split_into_segments(
    texts: DataFrame, similarity: SimilarityConfig, pivots: np.ndarray
) -> DataFrame:
    """Split each shingle set at the pivots, returning one row per non-empty segment."""

    def split_at_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_fragments = len(pivots) + 1
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            parts = [
                part
                for shingles in sets
                for part in np.split(shingles, shingles.searchsorted(pivots))
            ]
            yield pa.record_batch(
                {
                    "node": np.repeat(chunk["node"].to_numpy(), num_fragments),
                    "size": np.repeat(
                        [len(shingles) for shingles in sets], num_fragments
                    ),
                    "fragment": np.tile(np.arange(num_fragments), len(sets)),
                    "shingles": _to_list_array(parts),
                }
            )

    segments = texts.mapInArrow(
        split_at_pivots, "node long, size long, fragment long, shingles array<long>"
    )
    return segments.filter("size(shingles) > 0")


def _build_postings(segments: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a posting for each shingle that could be the rarest one a node shares with a match.

    ``room`` counts the node's shingles from that one onward in rarest-first order, and is an upper bound on the overlap.
    """
    shingles = segments.select("node", "size", explode("shingles").alias("shingle"))
    shared = aggregate_by_key(shingles, "shingle", count("*").alias("nodes")).filter(
        "nodes > 1"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("nodes"), "shingle")
    ranked = shingles.join(shared, "shingle").withColumn(
        "room", row_number().over(frequency_window).cast("long")
    )
    return ranked.filter(similarity.reached_by("room", "size", "room")).drop("nodes")


def _find_candidate_pairs(
    postings: DataFrame,
    other_postings: DataFrame,
    similarity: SimilarityConfig,
    differing: str = "node",
) -> DataFrame:
    """Return the distinct node pairs whose postings share a shingle and pass the positional filter."""
    renamed = other_postings.toDF(
        *(
            name if name == "shingle" else f"other_{name}"
            for name in other_postings.columns
        )
    )
    joined = postings.join(renamed, "shingle").filter(
        f"{differing} != other_{differing}"
    )
    candidates = joined.filter(
        similarity.reached_by("least(room, other_room)", "size", "other_size")
    )
    return candidates.selectExpr(
        "least(node, other_node) AS low", "greatest(node, other_node) AS high"
    ).distinct()


def _find_cross_component_candidates(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find cross-component candidate pairs. One node must be outside the shingle's most frequent component."""
    posting_counts = postings.groupBy("shingle", "component").agg(
        count("*").alias("share"), F.min("size").alias("size")
    )
    largest = F.max(struct("share", "component"))["component"].alias("largest")
    shingle_stats = aggregate_by_key(
        posting_counts,
        "shingle",
        largest,
        F.min("size").alias("least_size"),
        count("*").alias("parts"),
    )
    cross_postings = allow_skew_split(
        postings.join(shingle_stats.filter("parts > 1"), "shingle"), "shingle"
    )
    eligible = spilled(
        cross_postings.filter(similarity.reached_by("room", "size", "least_size"))
    )
    return _find_candidate_pairs(
        eligible,
        eligible.filter("component != largest"),
        similarity,
        differing="component",
    )


def _verify_pairs(
    pairs: DataFrame, segments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each pair's overlap in every fragment, sum the counts, and keep the pairs that reach the threshold."""
    low_segments = segments.toDF("low", "low_size", "fragment", "low_shingles")
    high_segments = segments.toDF("high", "high_size", "fragment", "high_shingles")
    segment_pairs = pairs.join(low_segments, "low").join(
        high_segments, ["high", "fragment"]
    )
    partial_overlap = F.size(array_intersect("low_shingles", "high_shingles"))
    overlaps = segment_pairs.groupBy("low", "high", "low_size", "high_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    links = overlaps.filter(similarity.reached_by("overlap", "low_size", "high_size"))
    return links.selectExpr("low", "high", "overlap", "low_size + high_size AS sizes")


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
