"""Column expressions for embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, lit, size


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check for exactly ``dimensions`` elements, all finite. A null result means invalid."""
    # array_contains returns null rather than false when the array contains a null.
    no_null_or_nan = ~array_contains(vector, lit(math.nan).cast("float"))
    no_infinity = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return (size(vector) == dimensions) & no_null_or_nan & no_infinity
