"""Text of a sensor value as it appears in a document line.

The rule: ``null`` for null, ``nan`` for NaN, otherwise the shortest decimal
that reads back as the same double; positional with at least one fractional
digit when ``1e-4 <= |v| < 1e16`` or ``v == 0`` (``8.0``, ``0.0005``,
``12345678.9``), else mantissa, ``e``, sign and two or more exponent digits
(``1e-05``, ``1.5e-07``, ``1e+16``).

That is exactly the repr of a Python float. The JVM's ``Double.toString`` on
Java 17 is not always the shortest round-trip form (``2e23`` prints as
``1.9999999999999998E23``), so the digits come from an Arrow-batched pandas
UDF. It is a small per-value helper inside a distributed projection. Arrow
finds the same digits, so whole batches are cast there; only values that it
would write in another form go through Python's repr.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.types import StringType

# Python workers may not have this package on their path: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def value_text_py(value: float | None) -> str:
    """Reference implementation of the rule for one Python value."""
    if value is None:
        return "null"
    if math.isnan(value):
        return "nan"
    return repr(float(value))


def number_texts(values: pa.Array) -> pa.Array:
    """The rule for a whole array of doubles."""
    numbers, absent = (x.to_numpy(zero_copy_only=False) for x in (values, values.is_null()))
    size = np.abs(numbers)
    alike = ~absent & ((size == 0) | (size >= 1e-4) & (size < 1e9))  # Arrow writes 1e10 and 0.00001
    texts = pc.cast(values, pa.string())
    texts = pc.if_else(pa.array(numbers == np.floor(numbers)), pc.binary_join_element_wise(texts, ".0", ""), texts)
    others = [value_text_py(v) for v in values.filter(pa.array(~alike)).to_pylist()]
    return pc.replace_with_mask(texts, pa.array(~alike), pa.array(others, pa.string()))


@F.pandas_udf(StringType())
def _value_text_udf(values: pd.Series) -> pd.Series:
    # Arrow hands nulls over as NaN; the caller maps real nulls to "null" first.
    return pd.Series(number_texts(pa.array(values.to_numpy(), from_pandas=False)).to_pylist(), dtype="object")


def value_text(col: Column) -> Column:
    """Document text of a double column; nulls become ``null``."""
    return F.when(col.isNull(), F.lit("null")).otherwise(_value_text_udf(col))
