"""One-hash visitor bitmap offsets.

A visitor's offset folds the decimal text of its id, left to right, as
``h = (h * 61 + code(char)) mod bits`` starting from 0. Distinct offsets
count visitors the way a single-hash Bloom bitmap would: collisions can
only make the count smaller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 29
HASH_SEED = 61


def bitmap_offset(user_id: Column | str, bits: int = BITMAP_BITS, seed: int = HASH_SEED) -> Column:
    """Offset of a user id in a bitmap of ``bits`` bits (a JVM-side fold, no UDF)."""
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    chars = F.split(c.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * F.lit(seed) + F.ascii(ch), F.lit(bits).cast("long")),
    )
