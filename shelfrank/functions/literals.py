"""Array and map literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
