"""What semi-structured texts hold: the fields of JSON objects and the types they come in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: JSON types by the SQL type of a value; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}

#: A value that parses both inside an array and inside an object has nothing behind its end.
FIELD_TYPES = """
WITH parsed AS (
  SELECT text, CASE WHEN try_parse_json(concat('[', text, ']')) IS NOT NULL AND try_parse_json(concat('{{"value":', text, '}}')) IS NOT NULL
    THEN try_parse_json(text) END AS value
  FROM {rows}
),
typed AS (SELECT text, value, regexp_extract(schema_of_variant(value), '^[A-Z]+', 0) AS kind FROM parsed)
SELECT field.key AS field, regexp_extract(schema_of_variant(field.value), '^[A-Z]+', 0) AS kind
FROM typed, LATERAL variant_explode(value) field WHERE kind = 'OBJECT'
UNION ALL
SELECT NULL, CASE WHEN text IS NULL THEN 'missing' WHEN value IS NULL THEN 'broken' ELSE 'other' END
FROM typed WHERE kind IS NULL OR kind <> 'OBJECT'
"""


def field_types(rows: DataFrame, column: str) -> DataFrame:
    """``(field, json_type, events)``: in how many rows each top-level field has each type.

    Rows without a readable object are counted under a null field: ``missing`` for nulls, ``broken``
    for texts that are not standard JSON or name a field twice, ``other`` for JSON that is no object.
    """
    found = rows.sparkSession.sql(FIELD_TYPES, rows=rows.select(F.col(column).alias("text")))
    names = F.create_map(*[F.lit(part) for pair in JSON_TYPES.items() for part in pair])
    kind = F.when(F.col("field").isNull(), F.col("kind")).otherwise(F.coalesce(names[F.col("kind")], F.lit("number")))
    return found.groupBy("field", kind.alias("json_type")).agg(F.count(F.lit(1)).alias("events"))
