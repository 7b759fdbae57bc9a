"""JSON property objects for graph vertices and edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_props(**fields: Column) -> Column:
    """A JSON object text from named columns; NULL fields are written as null."""
    return F.to_json(
        F.struct(*[c.alias(name) for name, c in fields.items()]),
        {"ignoreNullFields": "false"},
    )
