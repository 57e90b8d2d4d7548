"""Hash-based expressions that are deterministic across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, lit, shiftrightunsigned, struct, xxhash64


def uniform_hash(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def set_fingerprint(column: str) -> Column:
    """Aggregate a group's distinct values into an order-independent 128-bit fingerprint without collecting them."""
    return struct(
        *(bit_xor(xxhash64(lit(half), column)).alias(half) for half in ("high", "low"))
    )
