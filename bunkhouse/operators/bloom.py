"""A blocked Bloom filter, stored as a small DataFrame, for pruning non-matching rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# A filter has at most 2**CELL_BITS rows of two longs, so it can always be broadcast. The false positive rate is
# 8 percent at 50 million hashes and rises beyond that, which affects performance but never correctness.
CELL_BITS = 22
HASHES_PER_CELL = 8


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def split_by_filter(
    df: DataFrame, build_df: DataFrame, hash_column: str, cell_bits: int = CELL_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``build_df`` on the 64-bit ``hash_column``."""
    key_hash = col(hash_column)
    cell_column = f"{hash_column}_cell"
    bits_column = f"{hash_column}_bits"
    cell_index = shiftrightunsigned(key_hash, 64 - cell_bits)
    bloom_df = build_df.groupBy(cell_index.alias(cell_column)).agg(
        bit_or(_bit_mask(key_hash)).alias(bits_column)
    )
    probed = df.join(broadcast(bloom_df), cell_index == col(cell_column), "left")
    # Coalescing a missing cell to 0 keeps this an outer join. Spark would push a later semi join below an inner join.
    is_hit = coalesce(bits_column, lit(0)).bitwiseAND(_bit_mask(key_hash)) == _bit_mask(
        key_hash
    )
    return probed.filter(is_hit).drop(cell_column, bits_column), probed.filter(
        ~is_hit
    ).drop(cell_column, bits_column)


def split_by_keys(
    df: DataFrame, keys: DataFrame, estimated_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a Bloom filter built from ``keys``.

    ``df`` must have every column of ``keys`` with the same type. ``estimated_count`` is the approximate number of
    keys and is only used to size the filter.
    """
    hash_column = "_key_hash"
    key_hash = xxhash64(*keys.columns)
    cell_bits = min((estimated_count // HASHES_PER_CELL + 1).bit_length(), CELL_BITS)
    candidates, unmatched = split_by_filter(
        df.withColumn(hash_column, key_hash),
        keys.withColumn(hash_column, key_hash),
        hash_column,
        cell_bits,
    )
    return candidates.drop(hash_column), unmatched.drop(hash_column)
