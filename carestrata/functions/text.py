"""String templating and decoding helpers."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, replace, url_decode


def fill_template(template: str, **values: Column) -> Column:
    """Fill ``{name}`` placeholders from ``values``, falling back to the column with that name.

    Values are inserted verbatim, without escaping. The result is null if any value is null.
    """
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field is not None:
            parts.append(
                (values[field] if field in values else col(field)).cast("string")
            )
    return concat(*parts)


def decode_uri_path(path: Column) -> Column:
    """Decode a percent-encoded path or file name from Spark's file metadata, preserving ``+``."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def get_template_placeholders(template: str) -> set[str]:
    """Return the placeholder names in a template."""
    return {
        field for _, field, _, _ in Formatter().parse(template) if field is not None
    }
