"""JSON payloads of the feeds.

A payload is a JSON array of records, one object per record, as the
senders post them.  Decoding is done in two steps on purpose: first the
array is split into element texts, then each element is parsed with its
topic's schema.  A bare object is therefore not a payload, and a bad
element does not take the good ones of its array down with it.
Encoding writes every field, NULL as ``null``, and times as ISO text in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from feedsmith.functions.times import parse_local_timestamp

# to_json options: keep NULL fields, ISO local date-time in UTC to the second.
ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def payload_text(data: Column | str) -> Column:
    """Binary payload bytes as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))


# from_json options: standard JSON only; zone-less times are UTC local date-times.
DECODE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "timeZone": "UTC"}


def is_json(text: Column | str) -> Column:
    """Whether the text is exactly one JSON value.

    ``from_json`` stops after the first value it can read.  So the text is put
    where something must follow it, as an array's only element and as a field
    before another one: text left over, or brackets of its own, spoil one of
    the two."""
    t = _col(text)
    alone = F.size(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", DECODE_OPTIONS)) == 1
    followed = F.from_json(F.concat(F.lit('{"value":'), t, F.lit(',"end":1}')), "value string, end int", DECODE_OPTIONS)
    return F.coalesce(alone & (followed["end"] == 1), F.lit(False))


def json_array_elements(text: Column | str) -> Column:
    """The elements of a JSON array as JSON texts, strings with their quotes;
    NULL when the text is not a JSON array (invalid JSON and a bare object
    included)."""
    t = _col(text)
    elements = F.transform(
        F.from_json(t, "array<variant>", DECODE_OPTIONS), lambda v: F.coalesce(F.to_json(v), F.lit("null"))
    )
    # An object that repeats a key has no variant form, but is JSON all the same.
    return F.when(is_json(t), F.coalesce(elements, F.from_json(t, "array<string>", DECODE_OPTIONS)))


def topic_name(topic: Column | str, separator: str = ".") -> Column:
    """The topic proper: the text after the last ``separator`` of a qualified
    name (``<namespace>.geo`` gives ``geo``)."""
    return F.substring_index(_col(topic), separator, -1)


def record_key(element: Column | str, topic: Column | str) -> Column:
    """The post key of a record as a bigint: field ``index`` for the pin
    topic, ``ind`` otherwise; NULL when absent, null or not an integer."""
    e = _col(element)
    return F.when(
        _col(topic) == "pin", F.from_json(e, "index bigint", DECODE_OPTIONS).getField("index")
    ).otherwise(F.from_json(e, "ind bigint", DECODE_OPTIONS).getField("ind"))


_ZONED = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
_DATED = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"


def _typed(value: Column, dtype: DataType) -> Column:
    """A JSON value as ``dtype``; NULL for a value of another JSON type."""
    kind = F.schema_of_variant(value)
    if isinstance(dtype, DoubleType):
        return F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(value, "$", "double"))
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(dtype, TimestampType):
        return F.coalesce(parse_local_timestamp(text), F.when(text.rlike(_ZONED), text.try_cast("timestamp")))
    if isinstance(dtype, DateType):
        return F.when(text.rlike(_DATED), F.substring(text, 1, 10).try_cast("date"))
    return text


def parse_record(element: Column | str, schema: StructType) -> Column:
    """A record parsed with a declared schema.  A field that is missing,
    null or of another JSON type is NULL, the other fields are kept, and
    unknown fields are ignored.  Times without a zone are read as UTC,
    whatever the session time zone."""
    checked = (StringType, DoubleType, TimestampType, DateType)
    loose = StructType([StructField(f.name, VariantType() if isinstance(f.dataType, checked) else f.dataType) for f in schema.fields])
    record = F.from_json(_col(element), loose, DECODE_OPTIONS)
    return F.struct(*[
        (_typed(record[f.name], f.dataType) if isinstance(f.dataType, checked) else record[f.name]).alias(f.name) for f in schema.fields
    ])


def undeclared_fields(element: Column | str, schema: StructType) -> Column:
    """The fields of a record that ``schema`` doesn't declare, as a map from
    name to JSON text; NULL where there are none."""
    fields = F.from_json(_col(element), "map<string,variant>", DECODE_OPTIONS)
    others = F.map_filter(fields, lambda name, _: ~name.isin(schema.names))
    return F.when(F.size(others) > 0, F.transform_values(others, lambda _, value: F.coalesce(F.to_json(value), F.lit("null"))))


def declared_since(undeclared: Column | str, schema: StructType) -> Column:
    """The fields of ``schema`` from what :func:`undeclared_fields` has kept,
    read as :func:`parse_record` would have read them."""
    kept = _col(undeclared)
    pairs = [F.concat(F.to_json(F.lit(name).cast("variant")), F.lit(":"), F.get(F.array(kept[name]), 0)) for name in schema.names]
    return parse_record(F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}")), schema)


def encode_payload(*columns: Column | str) -> Column:
    """A one-record payload: a JSON array holding one object of ``columns``
    by name, NULL written as ``null``."""
    return F.to_json(F.array(F.struct(*columns)), ENCODE_OPTIONS)


def record_array(*columns: Column | str) -> Column:
    """A one-record payload as an array of one struct, for nesting inside an
    envelope without quoting it as a string."""
    return F.array(F.struct(*columns))


def topic_envelope(payload: Column) -> Column:
    """Body of a topic endpoint request: ``{"records":[{"value": payload}]}``
    with the payload array nested, not quoted."""
    body = F.struct(F.array(F.struct(payload.alias("value"))).alias("records"))
    return F.to_json(body, ENCODE_OPTIONS)


def stream_envelope(stream_name: Column, payload: Column, partition_key: Column) -> Column:
    """Body of a stream endpoint request:
    ``{"StreamName": ..., "Data": payload, "PartitionKey": ...}``."""
    body = F.struct(
        stream_name.alias("StreamName"), payload.alias("Data"), partition_key.alias("PartitionKey")
    )
    return F.to_json(body, ENCODE_OPTIONS)
