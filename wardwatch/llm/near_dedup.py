"""Near-duplicate document clustering with DartMinHash signatures and LSH banding.

1. Compute a signature for each text (see `darts`) and collapse texts with identical shingles into
   a single node.
2. Treat nodes that share a band hash as candidates. Group those whose full signatures are similar
   enough to be a true match into candidate clusters.
3. Verify edges on the shingles within each candidate cluster, so each text is shuffled only once.

Both comparisons use `linking`, which splits large groups instead of truncating them.
"""

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from wardwatch.llm import darts
from wardwatch.llm.arrays import (
    Texts,
    chunk_batches,
    combine_hashes,
    lists,
    to_binary_array,
)
from wardwatch.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    doc_id,
    filter_by_row_keys,
    row_key,
    valid_utf8_text,
)
from wardwatch.llm.linking import link_within_groups
from wardwatch.llm.steps import Batches, join_salted, map_batches, stored

SIGNATURES_PER_BLOCK = 256
TEXTS_PER_BLOCK = 128
WORDS_PER_BLOCK = 2**18

_SIGNATURE_SCHEMA = f"{ROW_KEY_SCHEMA}, doc_id long, digest binary, size long, bands array<long>, sketch binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Similarity is the Jaccard index of two texts' shingles, weighted by shingle count. A pair
    exactly at the threshold is missed with probability (1 - threshold^rows)^bands, about three in
    a million with the defaults.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5

    def plausible(
        self, sketches: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Flag pairs with signature agreement at most five standard deviations below threshold."""
        num_hashes = self.bands * self.rows
        min_matches = num_hashes * self.threshold - 5 * math.sqrt(
            num_hashes * self.threshold * (1 - self.threshold)
        )
        sketch_matrix = Texts(sketches).data.reshape(-1, num_hashes)
        right_sketches = sketch_matrix[right]
        match_counts = [
            (right_sketches == sketch).sum(axis=1, dtype=np.int32)
            for sketch in sketch_matrix[left]
        ]
        return np.reshape(match_counts, (len(left), len(right))) >= math.floor(
            min_matches
        )

    def confirmed(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Flag pairs whose exact weighted Jaccard similarity meets the threshold."""
        shingle_sets = darts.build_shingle_sets(texts, self.shingle_words)
        return (
            darts.pairwise_weighted_jaccard(shingle_sets, left, right) >= self.threshold
        )


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` for each input row.

    A cluster is a connected component of the similarity graph. Its smallest `doc_id` is used as
    the `class_id` and marked as kept. Words are lowercased before comparison. Texts shorter than
    one shingle match only texts with the same words, and all null or blank texts form one cluster.
    Duplicate rows each count towards the cluster size and get the same `kept` value.
    """
    signatures, node_roots = _find_cluster_roots(docs, likeness)
    node_roots = stored(node_roots, "rooted-texts")
    clusters = node_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    clustered = join_salted(
        node_roots, stored(clusters, "classes"), ["root"], "class_size", ["node"]
    )
    clustered = stored(
        clustered.select("digest", "copies", "leader", "class_size"), "classed-texts"
    )
    rows = join_salted(signatures, clustered, ["digest"], "copies", ROW_KEY)
    is_representative = expr(
        "order_id = leader.order_id AND text_hash = leader.text_hash"
    )
    class_id = col("leader.doc_id").alias("class_id")
    return rows.select(
        "doc_id", class_id, "class_size", is_representative.alias("kept")
    )


def remove_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per cluster (see `cluster_near_duplicates`)."""
    _, node_roots = _find_cluster_roots(docs, likeness)
    representatives = node_roots.groupBy("root").agg(F.min("first").alias("leader"))
    return filter_by_row_keys(docs, representatives.select("leader.*"), once=True)


def _find_cluster_roots(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `digest`, and each digest's `first` row, `copies` and cluster `root`."""
    texts = docs.select(*row_key(), doc_id(), valid_utf8_text())
    signatures = stored(
        map_batches(texts, _compute_signatures, _SIGNATURE_SCHEMA, likeness),
        "signatures",
    )
    nodes = signatures.groupBy("digest").agg(
        F.min(struct(*ROW_KEY, "doc_id")).alias("first"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("size", "bands", "sketch")),
    )
    nodes = stored(
        nodes.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )
    roots = _verify_candidates(
        _find_candidate_clusters(nodes, likeness), nodes, texts, likeness
    )

    node_roots = nodes.select("digest", "node", "first", "copies").join(
        roots, "node", "left"
    )
    return signatures, node_roots.withColumn("root", coalesce("root", "node"))


def _find_candidate_clusters(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    members = nodes.select(
        explode("bands").alias("group"), "node", lit(1).alias("size")
    )
    sketches = nodes.select("node", col("sketch").alias("item"))
    return link_within_groups(
        members, sketches, likeness.plausible, SIGNATURES_PER_BLOCK
    )


def _verify_candidates(
    roots: DataFrame, nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    endpoints = explode(array("node", "root")).alias("node")
    members = roots.select(col("root").alias("group"), endpoints).dropDuplicates(
        ["node"]
    )
    size = greatest("size", lit(WORDS_PER_BLOCK // TEXTS_PER_BLOCK)).alias("size")
    members = members.join(nodes, "node").select("group", "node", size, "first.*")
    members = members.join(texts.dropDuplicates(ROW_KEY), ROW_KEY)
    members = stored(members.select("group", "node", "size", "text"), "candidate-texts")
    items = members.select("node", col("text").alias("item"))
    return link_within_groups(
        members.drop("text"), items, likeness.confirmed, WORDS_PER_BLOCK
    )


def _compute_signatures(batches: Batches, likeness: SimilarityConfig) -> Batches:
    num_hashes = likeness.bands * likeness.rows
    for batch in chunk_batches(batches, 2**18):
        shingle_sets = darts.build_shingle_sets(batch["text"], likeness.shingle_words)
        signatures = combine_hashes(
            darts.signatures(shingle_sets, num_hashes), np.arange(num_hashes)
        )
        band_hashes = signatures.reshape(-1, likeness.rows).sum(axis=1).view(np.int64)
        row_bounds = np.arange(shingle_sets.count + 1)
        contents = to_binary_array(
            combine_hashes(shingle_sets.elements, shingle_sets.weights),
            np.searchsorted(shingle_sets.owners, row_bounds),
        )
        digests = [
            blake2b(content, digest_size=16).digest()
            for content in contents.to_pylist()
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*ROW_KEY, "doc_id")},
                "digest": digests,
                "size": shingle_sets.totals().astype(np.int64),
                "bands": lists(row_bounds * likeness.bands, band_hashes),
                "sketch": to_binary_array(
                    signatures.astype(np.uint8).ravel(), row_bounds * num_hashes
                ),
            }
        )
