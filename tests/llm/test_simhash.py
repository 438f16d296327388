import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from bunkhouse.llm.bit_planes import find_close_pairs
from bunkhouse.llm.jobs import simhash_groups
from bunkhouse.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from bunkhouse.operators.rows import create_small_dataframe
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    generate_text,
    read_rows,
)
from tests.tables import to_records, to_sorted_tuples

LONG_TEXT = generate_text("long", 40_000)
EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (4, " \t\n"),
    (7, "One\x0bÉ two three"),
    (8, "one É  TWO three"),
    (9, "one é two three"),
    (11, LONG_TEXT),
    (10, f"{LONG_TEXT} more"),
    (12, "a b a b a b a b"),
    (12, "a b a b a b a b"),
    (None, "a b a b a b a b"),
    (None, "all alone"),
]


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_groups(fingerprints: list[int], radius: int) -> list[int]:
    groups = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius and groups[
            i
        ] != groups[j]:
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return groups


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng, fingerprints = Random(count), [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([0, 1, 2, 4, 4, 5, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 9, 33])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(900)
    bucket_ends = np.repeat([1, 64, 128, 130, 900], [1, 63, 64, 2, 770])
    actual = [
        pair
        for batch in find_close_pairs(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert actual == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**11])
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(count):
    masks = bucket_masks(count, 4, 2048)
    rng = Random(count)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


def test_clustering_matches_reference_with_oversized_buckets(scattered):
    fingerprints = generate_clustered_fingerprints(600)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_small_dataframe(
        scattered,
        list(enumerate(signed_fingerprints)),
        "doc_rank long, fingerprint long",
    )
    clustered_df = cluster_fingerprints(df, max_distance=4, shard_size=4)
    assert to_sorted_tuples(clustered_df, "doc_rank", "group_rank") == list(
        enumerate(reference_groups(fingerprints, 4))
    )


def test_groups_edge_case_rows(spark):
    groups = [3, 3, 3, 7, 7, 9, 10, 10, 12, 12, 12, None]
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in to_sorted_tuples(
            near_duplicate_groups(make_corpus(spark, EDGE_CASE_ROWS))
        )
    ]
    expected = [
        (doc_id, reference_simhash(text), group)
        for (doc_id, text), group in zip(EDGE_CASE_ROWS, groups)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_lowest_id_per_group(spark):
    deduplicated_rows = to_records(
        drop_near_duplicates(make_corpus(spark, EDGE_CASE_ROWS))
    )
    assert sort_rows((row["doc_id"],) for row in deduplicated_rows) == [
        (3,),
        (7,),
        (9,),
        (10,),
        (12,),
        (12,),
        (None,),
    ]
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_corpus(spark):
    assert to_sorted_tuples(near_duplicate_groups(make_corpus(spark, []))) == []


def test_sample_documents_match_brute_force_clustering(spark, small_dir):
    fingerprints = [
        reference_simhash(text) for (text,) in read_rows(small_dir, "documents", "text")
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in enumerate(reference_groups(fingerprints, 4))
    ]
    assert to_sorted_tuples(simhash_groups(spark, small_dir)) == expected
