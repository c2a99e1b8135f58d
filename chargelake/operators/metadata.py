"""Parse the JSON session metadata that records what users requested at plug-in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    expr,
    from_json,
    get,
    greatest,
    lit,
    md5,
    regexp_replace,
    size,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from chargelake.functions.parsing import parse_instant, parse_number
from chargelake.operators.ordered import get_latest_rows

# Spark coerces any JSON value to text when reading it as STRING. To distinguish "7" from 7, every string in a payload,
# including field names, is prefixed with $ before parsing. No other JSON value starts with that character.
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
DOCUMENT_FIELDS = """
    `$sessionUid`: STRING, `$spaceId`: STRING,
    `$connectionTime`: STRING, `$disconnectTime`: STRING, `$doneChargingTime`: STRING,
    `$userInputs`: STRING
"""
INPUT_FIELDS = "`$kwhRequested` STRING, `$minutesAvailable` STRING"
_ENVELOPE_SCHEMA = (
    f"items ARRAY<STRUCT<{DOCUMENT_FIELDS}, seal: STRING>>, damage STRING"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_documents(payloads: DataFrame) -> DataFrame:
    """Parse each JSON payload into a typed row, including its last user input.

    ``is_valid`` is true if the payload is exactly one JSON object; otherwise all parsed fields are null. In
    a valid document, a field that is missing or has the wrong type is null and the others are unaffected.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the payload in an array
    # followed by its own checksum as a sentinel, which is the second element only after one well-formed value.
    checksum = md5("payload")
    prefixed_payload = regexp_replace("payload", _STRING_LITERAL, r'"\$$1')
    envelope = concat(
        lit('{"items":['), prefixed_payload, lit(',{"seal":"'), checksum, lit('"}]}')
    )
    parsed = payloads.withColumn(
        "parsed", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    items = col("parsed.items")
    is_well_formed = (
        col("parsed.damage").isNull()
        & (size(items) == 2)
        & (get(items, 1)["seal"] == checksum)
    )
    documents = parsed.select(
        "doc_id", when(is_well_formed, get(items, 0)).alias("doc")
    )

    doc = col("doc")
    last_input = try_element_at("inputs", lit(-1))
    inputs = from_json(
        when(doc["$userInputs"].startswith("["), doc["$userInputs"]), "array<string>"
    )
    request = from_json(when(last_input.startswith("{"), last_input), INPUT_FIELDS)
    documents = documents.withColumn("inputs", inputs).withColumn("request", request)

    def extract_string_sql(field: str) -> str:
        return f"if(startswith({field}, '$'), substr({field}, 2), NULL)"

    def parse_numeric_field(field: str) -> Column:
        return parse_number(f"coalesce({extract_string_sql(field)}, {field})")

    return documents.select(
        "doc_id",
        doc.isNotNull().alias("is_valid"),
        expr(extract_string_sql("doc.`$sessionUid`")).alias("session_uid"),
        expr(extract_string_sql("doc.`$spaceId`")).alias("space_id"),
        parse_instant(extract_string_sql("doc.`$connectionTime`")).alias(
            "connected_at"
        ),
        parse_instant(extract_string_sql("doc.`$disconnectTime`")).alias(
            "disconnected_at"
        ),
        parse_instant(extract_string_sql("doc.`$doneChargingTime`")).alias(
            "done_charging_at"
        ),
        when(doc.isNotNull(), zeroifnull(array_size("inputs"))).alias("n_inputs"),
        parse_numeric_field("request.`$kwhRequested`").alias("kwh_requested"),
        parse_numeric_field("request.`$minutesAvailable`").alias("minutes_available"),
    )


def request_fulfilment(sessions: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare delivered and requested energy per site and month, using each session's latest document."""
    requested = col("kwh_requested")
    delivered = zeroifnull("energy_delivered_kwh")
    latest_requests = get_latest_rows(
        documents.select("session_uid", "doc_id", requested),
        ["session_uid"],
        ["doc_id"],
    )
    return (
        sessions.join(latest_requests.filter(requested > 0), "session_uid")
        .groupBy("site", trunc("session_dt", "month").alias("month_start"))
        .agg(
            count(lit(1)).alias("sessions"),
            count_if(delivered >= requested).alias("met_sessions"),
            F.sum(requested).alias("requested_kwh"),
            F.sum(delivered).alias("delivered_kwh"),
            F.sum(greatest(requested - delivered, lit(0.0))).alias("shortfall_kwh"),
        )
    )
