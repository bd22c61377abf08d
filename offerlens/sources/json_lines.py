"""Parse exported JSON lines into typed records and flag invalid lines for quarantine.

Every parser takes rows of ``line_id, file_name, json_text`` and returns them with a typed
``record`` or a rejection ``reason``. Only rejected rows keep their raw text.
A field of the wrong type becomes null without affecting other fields; unknown fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from offerlens import schema
from offerlens.functions.values import to_exact_long

NOT_AN_OBJECT = "not a JSON object"
NOT_AN_ARRAY = "not a JSON array of objects"
NO_ID = "no id"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_with_checksum(text: Column, depth: int = 0) -> Column:
    """Wrap the text in a JSON array, followed by a checksum object nested in ``depth`` arrays.

    ``from_json`` stops after the first value and ignores trailing content. The checksum detects
    this, because it parses as the second item only if the text is exactly one value.
    """
    checksum_prefix = "," + "[" * depth + '{"_checksum":'
    checksum_suffix = "}" + "]" * depth + "]"
    return F.concat(
        F.lit("["),
        text,
        F.lit(checksum_prefix),
        F.xxhash64(text),
        F.lit(checksum_suffix),
    )


def _unwrap_if_valid(items: Column, text: Column, depth: int = 0) -> Column:
    """Unwrap a parsed :func:`_wrap_with_checksum` array; null unless its checksum matches."""
    checksum_item = F.get(items, 1)
    for _ in range(depth):
        checksum_item = F.get(checksum_item, 0)
    return F.when(checksum_item["_checksum"] == F.xxhash64(text), F.get(items, 0))


def _parse_structure(text: Column, depth: int) -> Column:
    """Parse objects without their fields; null unless they are nested in ``depth`` arrays."""
    wrapper_schema = (
        "array<" * (depth + 1) + "struct<_checksum: bigint>" + ">" * (depth + 1)
    )
    parsed_once = F.array(
        F.from_json(
            _wrap_with_checksum(text, depth), wrapper_schema, _STRICT_JSON_OPTIONS
        )
    )
    return F.transform(parsed_once, lambda items: _unwrap_if_valid(items, text, depth))[
        0
    ]


def is_object(text: Column) -> Column:
    """Return whether the entire text is one well-formed JSON object."""
    return _parse_structure(text, depth=0).isNotNull()


def is_array_of_objects(text: Column) -> Column:
    """Return whether the entire text is one well-formed JSON array containing only objects."""
    only_objects = F.forall(
        _parse_structure(text, depth=1), lambda item: item.isNotNull()
    )
    return F.coalesce(only_objects, F.lit(False))


def extract_array_items(text: Column) -> Column:
    """Return the items of a JSON array as strings."""
    return F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def _parse_record(text: Column, fields: str) -> Column:
    """Parse one object, accepting bigint values written like ``42.0``, which Spark rejects."""
    record = F.from_json(text, fields, _STRICT_JSON_OPTIONS)
    for field in StructType.fromDDL(fields):
        if isinstance(field.dataType, LongType):
            long_value, double_value = (
                F.from_json(text, f"`{field.name}` {data_type}", _STRICT_JSON_OPTIONS)[
                    field.name
                ]
                for data_type in ("bigint", "double")
            )
            record = record.withField(
                field.name, F.coalesce(long_value, to_exact_long(double_value))
            )
    return record


def _with_record(lines: DataFrame, fields: str) -> DataFrame:
    """Add the typed ``record`` column, which is null unless the line is one well-formed object.

    A valid line is parsed once. A line is reparsed only after an error, to distinguish a type
    mismatch from malformed JSON.
    """
    text = F.col("json_text")
    first_pass = F.col("_attempt")
    wrapper_schema = f"items array<struct<{fields}, _checksum bigint>>, flaw string"
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flaw"}
    parsed = F.from_json(
        F.concat(F.lit('{"items":'), _wrap_with_checksum(text), F.lit("}")),
        wrapper_schema,
        options,
    )
    first_pass_record = _unwrap_if_valid(first_pass["items"], text).dropFields(
        "_checksum"
    )
    fallback_record = F.when(is_object(text), _parse_record(text, fields))
    record = F.when(first_pass["flaw"].isNull(), first_pass_record).otherwise(
        fallback_record
    )
    return lines.withColumn("_attempt", parsed).select(
        *lines.columns, record.alias("record")
    )


def _with_rejection_reason(lines: DataFrame, reason: Column) -> DataFrame:
    with_reason = lines.withColumn("reason", reason)
    return with_reason.withColumn(
        "json_text", F.when(F.col("reason").isNotNull(), F.col("json_text"))
    )


def parse_offers(lines: DataFrame) -> DataFrame:
    """Parse JSON arrays of offers into one row per offer or invalid document."""
    text = F.col("json_text")
    is_valid_array = F.col("readable")
    exploded = lines.withColumn("readable", is_array_of_objects(text)).select(
        "line_id",
        "file_name",
        "readable",
        F.posexplode(
            F.when(is_valid_array, extract_array_items(text)).otherwise(F.array(text))
        ).alias("position", "json_text"),
    )
    reason = F.when(~is_valid_array, NOT_AN_ARRAY).when(
        F.col("record.id").isNull(), NO_ID
    )
    parsed = exploded.withColumn("record", _parse_record(text, schema.RAW_OFFER))
    return _with_rejection_reason(parsed, reason).drop("readable")


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Parse one profile per line."""
    record = F.col("record")
    reason = F.when(record.isNull(), NOT_AN_OBJECT).when(record["id"].isNull(), NO_ID)
    return _with_rejection_reason(_with_record(lines, schema.RAW_PROFILE), reason)


def parse_events(lines: DataFrame, fields: str = schema.RAW_EVENT) -> DataFrame:
    """Parse one event per line. Any JSON object is accepted, even an empty one."""
    reason = F.when(F.col("record").isNull(), NOT_AN_OBJECT)
    return _with_rejection_reason(_with_record(lines, fields), reason)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their source, raw text and rejection reason."""
    rejected = parsed.where(F.col("reason").isNotNull())
    return rejected.select("line_id", "file_name", "json_text", "reason")


def _get_latest_records(parsed: DataFrame, order_by: Column) -> DataFrame:
    accepted = parsed.where(F.col("reason").isNull()).withColumn(
        "id", F.col("record.id")
    )
    latest = F.max_by(F.col("record").dropFields("id"), order_by)
    return accepted.groupBy("id").agg(latest.alias("latest")).select("id", "latest.*")


def accepted_offers(parsed: DataFrame) -> DataFrame:
    """Return the raw catalog, deduplicated by ID by keeping the last record in full."""
    return _get_latest_records(parsed, F.struct("line_id", "position"))


def accepted_profiles(parsed: DataFrame) -> DataFrame:
    """Return the raw profiles, deduplicated by ID by keeping the last record in full."""
    return _get_latest_records(parsed, F.col("line_id"))


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Return the raw log. Events are keyed by line ID, so identical lines are not deduplicated."""
    accepted = parsed.where(F.col("reason").isNull())
    return accepted.select(F.col("line_id").alias("record_id"), "record.*", "file_name")
