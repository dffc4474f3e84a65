"""Helpers for literals that are too large to build element by element."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant-folded array from one JSON literal, avoiding the JVM call that ``lit`` makes per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
