"""JSON column expressions for landed API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON text whose first non-blank character opens an object.
_OBJECT_START = r"^[ \t\n\r]*\{"


def parses_as_object(body: Column) -> Column:
    """True when the text is exactly one well-formed JSON object, keys repeated or not.

    JSON functions stop behind the first value, so text after the object would
    pass unseen.  Inside an array and inside another object such text shows:
    only white space leaves one element in the first and one key in the second.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))) == 1
    return F.coalesce(body.rlike(_OBJECT_START) & in_array & in_object, F.lit(False))


def is_ok_response(status: Column, body: Column) -> Column:
    """An HTTP 200 answer whose body is one JSON object."""
    return status.eqNullSafe(200) & parses_as_object(body)


def flatten_columns(schema: T.StructType, prefix: str = "") -> list[Column]:
    """Columns that flatten nested structs into dotted names; arrays and maps stay whole.

    ``{"a": {"b": 1}, "c": [1, 2]}`` gives columns ``a.b`` and ``c``.  Names
    are quoted with backticks, since they contain dots.
    """
    out = []
    for field in schema.fields:
        path = f"{prefix}.{field.name}" if prefix else field.name
        if isinstance(field.dataType, T.StructType):
            out.extend(flatten_columns(field.dataType, path))
        else:
            source = ".".join(f"`{part}`" for part in path.split("."))
            out.append(F.col(source).alias(path))
    return out


def flatten(df: DataFrame) -> DataFrame:
    """Flatten every nested struct of ``df`` into dotted top-level columns."""
    return df.select(*flatten_columns(df.schema))
