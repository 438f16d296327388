"""Near-duplicate document detection with SimHash.

Identical fingerprints are deduplicated first. The distinct ones are bucketed by subsets of their bits, so that every
pair within the Hamming radius shares a bucket (Manku, Jain and Das Sarma, 2007). Skewed buckets are split into tiles of
bounded size. Each task runs bit-sliced comparisons on its tiles and emits a spanning forest, not all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from bunkhouse.llm.bit_planes import find_close_pairs
from bunkhouse.llm.corpus import DOC_KEY, rank_to_doc_id, keyed_texts, exclude_documents
from bunkhouse.operators.graph import connected_components, min_component_labels
from bunkhouse.sources.scratch import materialize, materialize_with_metric

SHARD_SIZE = 2048
VOTE_BATCH_SIZE = 2**15


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half the shingle hashes (XXH64, seed 42), counting duplicates.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null texts and texts without words have fingerprint zero.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return fingerprint(text.cast("binary"))


def bucket_masks(num_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the Hamming radius match under at least one mask.

    Bits are assigned round-robin to groups, of which at most ``radius`` can differ. More groups give more and wider
    masks, so the group count is increased until the average bucket fits in one shard.
    """
    num_groups = radius + 1
    while num_groups < 64 and num_fingerprints > shard_size << (
        64 // num_groups * (num_groups - radius)
    ):
        num_groups += 1
    group_masks = [
        sum(1 << bit for bit in range(group, 64, num_groups))
        for group in range(num_groups)
    ]
    masks = [sum(subset) for subset in combinations(group_masks, num_groups - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(
    fingerprints: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Assign fingerprints to comparison tiles: either a whole bucket or a pair of shards from a skewed bucket."""
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    masked = fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    bucketed = masked.select("fingerprint", bucket.alias("bucket"))
    shard_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    skewed = materialize(shard_counts.filter("shards > 2"), "crowded-buckets")
    shard = pmod(xxhash64("fingerprint"), "shards")
    paired_shard = (shard + col("step")) % col("shards")
    steps = explode_outer(sequence(lit(1), col("shards") - 1))
    tile = xxhash64("bucket", least(shard, paired_shard), greatest(shard, paired_shard))
    return (
        bucketed.join(skewed, "bucket", "left")
        .withColumn("step", steps)
        .select(tile.alias("tile"), "fingerprint")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input that is sorted by tile so that no tile spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints in _rebatch_by_tile(batches):
        roots = np.arange(len(tiles))
        for src, dst in find_close_pairs(
            fingerprints.view(np.uint64), np.searchsorted(tiles, tiles, "right"), radius
        ):
            roots = min_component_labels(roots[src], roots[dst], len(roots))[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
        )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add ``group_rank``, the minimum ``doc_rank`` in the connected component of each row's ``fingerprint``."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits")
    deduped = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_rank").alias("group_rank"), count("*").alias("copies")
    )
    distinct, num_distinct = materialize_with_metric(
        deduped, "distinct-fingerprints", count("*")
    )
    tiles = _assign_tiles(
        distinct, bucket_masks(num_distinct, max_distance, shard_size), shard_size
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    edges = sorted_tiles.mapInArrow(
        partial(_spanning_edges, radius=max_distance), "a long, b long"
    )

    labels = connected_components(edges).withColumnRenamed("vertex", "fingerprint")
    min_ranks = (
        labels.join(distinct, "fingerprint")
        .groupBy("component")
        .agg(F.min("group_rank").alias("group_rank"))
    )
    near_matches = labels.join(min_ranks, "component").select(
        "fingerprint", "group_rank"
    )
    exact_matches = distinct.filter("copies > 1").select("fingerprint", "group_rank")
    groups = (
        near_matches.union(exact_matches)
        .groupBy("fingerprint")
        .agg(F.min("group_rank").alias("group_rank"))
    )
    clustered = fingerprints.join(
        materialize(groups, "fingerprint-groups"), "fingerprint", "left"
    )
    return clustered.withColumn("group_rank", coalesce("group_rank", "doc_rank"))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = keyed_texts(docs).select(
        *DOC_KEY, simhash(col("text"), shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its component).

    Fingerprints match if their Hamming distance is at most ``max_distance``, with no false negatives. Null, empty and
    blank texts have fingerprint zero and match like any other. See :mod:`bunkhouse.llm.corpus` for other edge cases.
    """
    return _cluster_documents(docs, shingle_words, max_distance).select(
        rank_to_doc_id(col("doc_rank")).alias("doc_id"),
        "fingerprint",
        rank_to_doc_id(col("group_rank")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each group, unchanged. All rows that tie for that id are kept."""
    duplicates = _cluster_documents(docs, shingle_words, max_distance).filter(
        "doc_rank > group_rank"
    )
    return exclude_documents(
        docs, materialize(duplicates.select(*DOC_KEY).distinct(), "near-duplicates")
    )
