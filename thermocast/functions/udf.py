"""Arrow UDF support for computations that have no built-in Spark expression."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_nondeterministic_udf(
    func: Callable[..., pa.Array], return_type: str, *cols: Column | str
) -> Column:
    """Apply ``func`` to ``cols`` as a vectorized Arrow UDF.

    The UDF is marked nondeterministic only to stop the optimizer from re-evaluating it in inferred filters.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()(*cols)
