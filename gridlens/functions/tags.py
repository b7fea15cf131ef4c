"""Reading the JSON query tags that dashboard clients attach to queries.

A tag counts only when it parses as a JSON object.  Null, empty, truncated
and free-text tags yield nulls.  Parsing uses Spark's VARIANT type
(``try_parse_json``), which stays on the JVM and never raises on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _object(tag: Column | str) -> Column:
    v = F.try_parse_json(tag)
    return F.when(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), v)


def tag_field(tag: Column | str, name: str) -> Column:
    """The top-level field ``name`` of an object tag, as text (null if absent)."""
    return F.try_variant_get(_object(tag), f"$.{name}", "string")


def tag_field_is_integer(tag: Column | str, name: str) -> Column:
    """True when field ``name`` of an object tag is an integer literal within BIGINT range."""
    field = F.variant_get(_object(tag), f"$.{name}", "variant")
    return F.coalesce(F.schema_of_variant(field) == F.lit("BIGINT"), F.lit(False))
