"""Array literals for embedding lookup data in a query plan."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build an array literal from numbers, strings, dicts or datetimes.

    The values are sent to the JVM as a single JSON string and constant-folded there, whereas
    ``lit`` on a list needs one Py4J call and one plan node per element.
    """
    values_json = json.dumps(list(values), default=lambda dt: dt.isoformat())
    return F.from_json(
        F.lit(values_json), ArrayType(element_type), {"mode": "FAILFAST"}
    )
