"""Per-file load ids as column expressions.

Every row of one file must carry the same random UUID. Instead of generating an
id per file and joining it back to the rows (a shuffle or broadcast of the file
list), the id is a keyed hash of a random per-run seed and the file name: the
same for all rows of a file, different for every file, unpredictable across
runs, and computed in place inside the scan's stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def new_run_seed() -> str:
    """A random seed for one load run."""
    return uuid.uuid4().hex


def _hex16(col: Column) -> Column:
    # Sixteen lowercase hex digits of a 64-bit hash (two's complement for negatives).
    return F.lpad(F.lower(F.hex(col)), 16, "0")


def file_load_id(run_seed: str, file_name: Column) -> Column:
    """Lowercase 36-character version-4 UUID derived from the run seed and file name.

    Two seeded 64-bit xxHash values of ``seed/file`` give the 128 bits; the
    version nibble is set to 4 and the variant to one of 8, 9, a, b.
    """
    keyed = F.concat(F.lit(run_seed + "/"), file_name)
    low = F.xxhash64(F.lit("b"), keyed)
    h = F.concat(_hex16(F.xxhash64(F.lit("a"), keyed)), _hex16(low))
    variant = F.substring(F.lit("89ab"), (F.pmod(low, F.lit(4)) + 1).cast("int"), 1)
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-4"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )
