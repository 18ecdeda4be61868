"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingle bags.

1. Compute a BagMinHash signature for each text. Texts with identical bags collapse into one node.
2. Bucket nodes by LSH band and compare full signatures within each bucket using a relaxed
   threshold. The connected components of the resulting edges are the candidate clusters.
3. Compute exact similarity within each candidate cluster. Only verified edges form final clusters.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.errors import ConfigError
from tailwatch.llm import arrays
from tailwatch.llm.bagminhash import (
    pairwise_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tailwatch.llm.components import connected_components
from tailwatch.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    checkpoint_to_storage,
    text_or_empty,
    with_arrow_text_columns,
)
from tailwatch.llm.tiles import Similarity, link_similar_pairs

_SIGNATURE_COMPONENT_BYTES = 2
# Pairs estimated at up to this many standard deviations below the threshold are still verified.
_SIMILARITY_MARGIN = 4.5


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 4,
) -> DataFrame:
    """Cluster documents that are transitively connected by pairs with similarity >= `threshold`.

    Text is split on ASCII whitespace and lowercased, and shingles are weighted by frequency. Pairs
    below the threshold are never linked directly. With the default bands, the false negative rate
    is about 1 in 50,000 for pairs with a similarity of exactly 0.8, and much lower above that.

    Adds `class_id` (the smallest ID in the cluster), `class_size` and `kept`, which is true for
    exactly one row per cluster, a row with that ID.

    A text shorter than `shingle_words` is a single shingle; null and blank texts form one cluster.
    Null IDs sort last, and duplicate rows share a cluster. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_size) < 1:
        raise ConfigError(
            "the threshold must lie in (0, 1], and all sizes must be positive"
        )
    corpus = Corpus(docs)
    keyed_docs = corpus.keyed()
    signature_fn = partial(_compute_signature_columns, shingle_words, bands * band_size)
    signatures = with_arrow_text_columns(
        keyed_docs, signature_fn, "bag binary, signature binary"
    )
    signatures = checkpoint_to_storage(
        signatures.select(*DOC_KEY_COLUMNS, "doc_id", "bag", "signature")
    )
    nodes = checkpoint_to_storage(
        signatures.groupBy("bag")
        .agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id", "signature")).alias("first"),
            F.count("*").alias("n"),
        )
        .select("bag", "first.*", "n", F.monotonically_increasing_id().alias("node"))
    )
    candidate_edges = _link_by_signature(nodes, threshold, bands, band_size)
    texts = keyed_docs.select(*DOC_KEY_COLUMNS, "text")
    if not corpus.ids_are_unique:
        texts = texts.dropDuplicates(DOC_KEY_COLUMNS)
        signatures = signatures.dropDuplicates(DOC_KEY_COLUMNS)
    verified_edges = _link_by_jaccard(
        candidate_edges, nodes, texts, threshold, shingle_words
    )

    clusters = _assign_clusters(signatures, nodes, connected_components(verified_edges))
    clustered = (
        keyed_docs.join(clusters, DOC_KEY_COLUMNS)
        if corpus.ids_are_unique
        else _join_clusters_keep_first(keyed_docs, clusters)
    )
    return corpus.result(clustered, "class_id", "class_size", "kept")


def _join_clusters_keep_first(keyed_docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join documents to clusters, allowing `kept` only on the first row with a given ID and text.

    Checkpointed row IDs break ties. Unlike a window, the join can be split when a key is skewed.
    """
    numbered = checkpoint_to_storage(
        keyed_docs.withColumn("row_no", F.monotonically_increasing_id())
    )
    first_rows = numbered.groupBy(DOC_KEY_COLUMNS).agg(
        F.min("row_no").alias("first_no")
    )
    clustered = numbered.join(
        checkpoint_to_storage(clusters.join(first_rows, DOC_KEY_COLUMNS)),
        DOC_KEY_COLUMNS,
    )
    return clustered.withColumn(
        "kept", F.col("kept") & (F.col("row_no") == F.col("first_no"))
    )


def _compute_signature_columns(shingle_words: int, size: int, texts: pa.Array) -> dict:
    bags = build_shingle_bags(texts, shingle_words)
    offsets = np.arange(len(texts) + 1) * size * _SIGNATURE_COMPONENT_BYTES
    return {
        "bag": [xxhash.xxh3_128_digest(shingles) for shingles in bags.as_sets()],
        "signature": arrays.from_bytes(compute_signatures(bags, size), offsets),
    }


def _link_by_signature(
    nodes: DataFrame, threshold: float, bands: int, band_size: int
) -> DataFrame:
    size = bands * band_size
    band_bytes = band_size * _SIGNATURE_COMPONENT_BYTES
    min_matches = size * threshold - _SIMILARITY_MARGIN * math.sqrt(
        size * threshold * (1 - threshold)
    )

    def prepare(payloads: pa.Array) -> np.ndarray:
        return arrays.to_bytes(payloads)[0].view(np.uint16).reshape(-1, size)

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.array(
                [
                    (right == signature).sum(axis=1, dtype=np.uint16)
                    for signature in left
                ]
            )
            >= min_matches
        )

    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(bands)
    ]
    members = nodes.select(
        F.explode(F.array(buckets)).alias("group"),
        "node",
        F.octet_length("signature").alias("n_bytes"),
        F.col("node").alias("priority"),
    )
    payloads = nodes.select("node", F.col("signature").alias("payload"))
    return link_similar_pairs(members, payloads, Similarity(prepare, compare))


def _link_by_jaccard(
    candidate_edges: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    def prepare(texts: pa.Array) -> np.ndarray:
        return np.fromiter(build_shingle_bags(texts, shingle_words).as_sets(), object)

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pairwise_jaccard(left, right) >= threshold

    candidate_clusters = connected_components(candidate_edges).select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("node")
    )
    # The source text of many near duplicates lands in their largest buckets and is the best pivot.
    centrality = candidate_edges.groupBy("node").agg(
        F.sum("group_size").alias("priority")
    )
    members = checkpoint_to_storage(
        candidate_clusters.dropDuplicates(["node"])
        .join(centrality, "node")
        .join(nodes.select("node", *DOC_KEY_COLUMNS), "node")
        .join(texts, DOC_KEY_COLUMNS)
        .select(
            "group",
            "node",
            "priority",
            F.make_valid_utf8(text_or_empty()).alias("payload"),
        )
        .withColumn("n_bytes", F.octet_length("payload"))
    )
    payloads = members.select("node", "payload")
    return link_similar_pairs(
        members.drop("payload"), payloads, Similarity(prepare, compare)
    )


def _assign_clusters(
    signatures: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each document key with its cluster ID, cluster size and `kept` flag."""
    clustered_nodes = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    representatives = checkpoint_to_storage(
        clustered_nodes.groupBy("root").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("head"),
            F.sum("n").alias("class_size"),
        )
    )
    is_representative = F.struct(*DOC_KEY_COLUMNS) == F.col("head").dropFields("doc_id")
    return (
        signatures.select(*DOC_KEY_COLUMNS, "bag")
        .join(
            clustered_nodes.select("bag", "root").join(representatives, "root"), "bag"
        )
        .select(
            *DOC_KEY_COLUMNS,
            F.col("head.doc_id").alias("class_id"),
            "class_size",
            is_representative.alias("kept")
        )
    )
