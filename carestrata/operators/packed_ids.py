"""Pack ids into bytes to reduce shuffle size, since the codec cannot compress random hex digits.

A UUID takes 16 bytes instead of 36, and a token 32 instead of 64. Any other string is prefixed
with padding that makes it longer than both, so packed ids are equal only if the originals are.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    replace,
    substr,
    substring,
    unhex,
    when,
)

_HEX_ID_PATTERN = (
    r"\A(?:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9a-f]{64})\z"
)
_UUID_BYTES = 16
_TOKEN_BYTES = 32
_PADDING = " " * (_TOKEN_BYTES + 1)
# The 1-based byte offset and the length of each UUID group.
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def pack_ids(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Pack the string columns in ``id_cols``. Safe for joins and grouping, but not for sorting."""
    return _convert_string_columns(df, id_cols, _pack_id)


def unpack_ids(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Restore the exact strings that were packed by :func:`pack_ids`."""
    return _convert_string_columns(df, id_cols, _unpack_id)


def _convert_string_columns(
    df: DataFrame, id_cols: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    string_cols = [
        name for name, dtype in df.dtypes if name in id_cols and dtype == "string"
    ]
    return df.withColumns({name: convert(col(name)) for name in string_cols})


def _pack_id(text: Column) -> Column:
    packed = unhex(replace(text, lit("-"))).cast("string")
    return when(text.rlike(_HEX_ID_PATTERN), packed).otherwise(
        concat(lit(_PADDING), text)
    )


def _unpack_id(packed: Column) -> Column:
    raw = packed.cast("binary")
    uuid = concat_ws("-", *(F.hex(substring(raw, *group)) for group in _UUID_GROUPS))
    return (
        when(octet_length(packed) == _UUID_BYTES, lower(uuid))
        .when(octet_length(packed) == _TOKEN_BYTES, lower(F.hex(raw)))
        .otherwise(substr(raw, lit(len(_PADDING) + 1)).cast("string"))
    )
