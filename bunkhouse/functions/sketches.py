"""Fixed-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers take 16 KB and give a standard error of 0.8 percent, so 5 percent is six standard errors.
REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate: build a HyperLogLog sketch of the non-null values, which can be stored and merged with others."""
    return hll_sketch_agg(value, REGISTER_BITS)
