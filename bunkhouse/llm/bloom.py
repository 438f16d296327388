"""Bloom filter used to avoid shuffling texts and digests that cannot match."""

from pyspark.sql import DataFrame

from bunkhouse.operators import bloom

# The number of hashes is not known in advance, so use the maximum filter size.
CELL_BITS = bloom.CELL_BITS


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose 64-bit ``hash_col`` may be in ``build_df`` and definite non-matches."""
    return bloom.split_by_filter(probe_df, build_df, hash_col, CELL_BITS)
