"""Memory-efficient sketches for approximate distinct counts that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorweave.functions.columns import ColumnOrName

# 2^14 registers, which gives a standard error of 0.8 percent in at most 16 kB.
_REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate a non-null column into a HyperLogLog sketch. Values are hashed first so empty strings count."""
    return F.hll_sketch_agg(F.xxhash64(value), _REGISTER_BITS)
