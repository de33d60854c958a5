"""Landed payload lines to records, and their validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsmith.functions.payloads import is_json, json_array_elements, parse_record, record_key, topic_name
from feedsmith.schemas import BATCH_SCHEMAS

REASON_NULL = "null"
REASON_NOT_JSON = "not_json"
REASON_NOT_ARRAY = "not_array"
REASON_EMPTY_ARRAY = "empty_array"
REASON_EMPTY_RECORD = "empty_record"


def explode_records(lines: DataFrame, line: str = "line", topic: str = "topic") -> DataFrame:
    """One row per element of each line holding a JSON array, numbered from 1
    in ``element_no``; the element stays JSON text in ``element`` and its
    post key is read into ``ind``.  Lines that are NULL, not JSON, not an
    array or an empty array give no rows."""
    keep = [c for c in lines.columns if c != line]
    exploded = lines.select(*keep, F.posexplode(json_array_elements(line)).alias("_pos", "element"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("element_no"),
        "element",
        record_key("element", topic_name(topic)).alias("ind"),
    )


def parse_records(elements: DataFrame, schema: StructType, element: str = "element") -> DataFrame:
    """Element texts parsed with ``schema``; the fields replace ``element``."""
    keep = [c for c in elements.columns if c not in (element, "ind")]
    return elements.select(*keep, parse_record(element, schema).alias("_r")).select(*keep, "_r.*")


def line_problem(lines: DataFrame, line: str = "line", topic: str = "topic",
                 schemas: Mapping[str, StructType] = BATCH_SCHEMAS) -> DataFrame:
    """Adds ``reason``: why a line yields no usable record, or NULL when it
    yields at least one.  Reasons: ``null``, ``not_json`` (truncated text
    included), ``not_array`` (a bare object included), ``empty_array``,
    ``empty_record`` (no element is an object holding a field of the line's
    topic)."""
    text = F.col(line)
    elements = json_array_elements(text)
    fields = F.col("_fields")
    field_lists = {name: [f.name for f in s.fields] for name, s in schemas.items()}
    topic_fields = None
    for name, names in field_lists.items():
        arr = F.array(*[F.lit(n) for n in names])
        topic_fields = F.when(topic_name(topic) == name, arr) if topic_fields is None else topic_fields.when(
            topic_name(topic) == name, arr
        )
    usable = F.exists(
        elements,
        lambda e: F.coalesce(
            F.arrays_overlap(F.map_keys(F.from_json(e, "map<string,string>")), fields), F.lit(False)
        ),
    )
    reason = (
        F.when(text.isNull(), F.lit(REASON_NULL))
        .when(~is_json(text), F.lit(REASON_NOT_JSON))
        .when(elements.isNull(), F.lit(REASON_NOT_ARRAY))
        .when(F.size(elements) == 0, F.lit(REASON_EMPTY_ARRAY))
        .when(~F.coalesce(usable, F.lit(False)), F.lit(REASON_EMPTY_RECORD))
    )
    return (
        lines.withColumn("_fields", topic_fields)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def split_malformed(lines: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """``(passed, quarantined)``: lines with at least one usable record,
    unchanged, and the others with their ``reason``.  Every line lands in
    exactly one of the two."""
    tagged = line_problem(lines, **kwargs)
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return passed, quarantined


# Reference SQL (DuckDB) helpers: a field of a JSON element ``e`` read the way
# the decoder reads it for a declared type: a value of another JSON type is
# NULL.
def json_int_sql(field: str, element: str = "e") -> str:
    return (f"CASE WHEN json_type({element}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({element}, '$.{field}') AS INTEGER) END")


def json_double_sql(field: str, element: str = "e") -> str:
    return (f"CASE WHEN json_type({element}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string({element}, '$.{field}') AS DOUBLE) END")


def json_text_sql(field: str, element: str = "e") -> str:
    return (f"CASE WHEN json_type({element}, '$.{field}') = 'VARCHAR' THEN json_extract_string({element}, '$.{field}') END")


def json_date_sql(field: str, element: str = "e") -> str:
    text = f"json_extract_string({element}, '$.{field}')"
    return (f"CASE WHEN json_type({element}, '$.{field}') = 'VARCHAR' "
            f"AND regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?') "
            f"THEN TRY_CAST(substr({text}, 1, 10) AS DATE) END")


def _topic_fields_sql(schemas: Mapping[str, StructType] = BATCH_SCHEMAS) -> str:
    whens = " ".join(
        f"WHEN '{name}' THEN [{', '.join(repr(f.name) for f in s.fields)}]" for name, s in schemas.items()
    )
    return f"CASE regexp_extract(topic, '([^.]*)$', 1) {whens} END"


QUARANTINE_SQL = f"""
SELECT file_path, line_no, topic, reason FROM (
  SELECT file_path, line_no, topic,
    CASE WHEN line IS NULL THEN 'null'
      WHEN NOT json_valid(line) THEN 'not_json'
      WHEN json_type(line::JSON) <> 'ARRAY' THEN 'not_array'
      WHEN json_array_length(line::JSON) = 0 THEN 'empty_array'
      WHEN COALESCE(len(list_filter(json_extract(line::JSON, '$[*]'),
        lambda x: json_type(x) = 'OBJECT' AND len(list_intersect(json_keys(x), {_topic_fields_sql()})) > 0)), 0) = 0
        THEN 'empty_record'
    END AS reason
  FROM landed_line
) AS t WHERE reason IS NOT NULL"""

PARSE_USER_RECORDS_SQL = f"""
SELECT file_path, line_no, element_no, {json_int_sql('ind')} AS ind, {json_text_sql('first_name')} AS first_name,
  {json_text_sql('last_name')} AS last_name, {json_int_sql('age')} AS age, {json_date_sql('date_joined')} AS date_joined
FROM (
  SELECT file_path, line_no, unnest(es) AS e, unnest(range(1, len(es) + 1)) AS element_no
  FROM (
    SELECT file_path, line_no,
      CASE WHEN json_valid(line) AND json_type(line::JSON) = 'ARRAY' THEN json_extract(line::JSON, '$[*]')
        ELSE []::JSON[] END AS es
    FROM landed_line WHERE regexp_extract(topic, '([^.]*)$', 1) = 'user'
  ) AS lines
) AS elements"""
