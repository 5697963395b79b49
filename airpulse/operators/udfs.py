"""Extension point for functions that users write in Python.

Library operators use native expressions. A caller's own function runs here on Arrow
batches: either once per batch on a whole pandas Series, or once per different value. It
never receives a NULL; where the column has one, the result is NULL.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _around_nulls(values: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``compute`` applied to the values that are there, with NULL left in place elsewhere."""
    if values.null_count == len(values):
        return pa.nulls(len(values), pa.null())
    if not values.null_count:
        return compute(values)
    there = values.is_valid().to_numpy(zero_copy_only=False)
    place = pa.array(np.cumsum(there) - 1, mask=~there)
    return compute(values.drop_null()).take(place)


def series_function(fn: Callable[..., pd.Series], return_type: str = "double",
                    **constants) -> Callable[[str | Column], Column]:
    """Turn ``fn(values, **constants)`` on a pandas Series into a function from column to column.

    ``fn`` gets a Series without NULLs, in the column's own type, and returns one of the same
    length; its missing values become NULL.
    """

    @F.arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return _around_nulls(values, lambda there: pa.Array.from_pandas(fn(there.to_pandas(), **constants)))

    return apply


def value_function(fn: Callable, return_type: str = "double", **constants) -> Callable[[str | Column], Column]:
    """Turn a plain ``fn(value, **constants)`` into a function from column to column.

    ``fn`` is called once for each different value of a batch, so equal values give equal
    results and a column with few of them costs few calls. It may return None for NULL.
    """

    def each(there: pa.Array) -> pa.Array:
        different = there.dictionary_encode()
        return pa.array([fn(v, **constants) for v in different.dictionary.to_pylist()]).take(different.indices)

    @F.arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return _around_nulls(values, each)

    return apply
