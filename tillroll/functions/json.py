"""JSON expressions for API response bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import _col


def is_json_object(c: Column | str) -> Column:
    """True when the text is one JSON object; false for arrays, scalars and malformed text."""
    c = _col(c)
    # As the only element of an array: a parser stops after the object, and so misses what follows it.
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone, F.lit(False))


def json_text_fields(c: Column | str, names: Sequence[str]) -> Column:
    """A struct of the object's top-level ``names`` as text.

    JSON strings come back as they are, numbers and booleans as their JSON text, and JSON null
    or a missing key as null. Other keys are ignored.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(_col(c), schema, {"mode": "PERMISSIVE"})
