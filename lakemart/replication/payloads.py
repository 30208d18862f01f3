"""Parse and flatten JSON responses polled from a crew roster API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import evaluate_once
from lakemart.functions.text import format_record
from lakemart.runtime import repartition_if_small

# Message template, default greeting and fallback values for invalid responses.
MESSAGE = "%s is currently in space flying on the %s! %s"
GREETING = "Hello! :)"
FALLBACK_NUMBER = 12
FALLBACK_TEXT = "unknown"

_PEOPLE = "array<struct<name: string, craft: string>>"
_ENVELOPE_SCHEMA = "reply struct<number: variant, people: array<variant>>, checksum string, fault string"
# Parse strict JSON and lift the parser's limits on value size.
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}


def parse_roster_records(responses: DataFrame) -> DataFrame:
    """Return one row per person in each response, or one fallback row if the response is invalid.

    A valid response has an HTTP status below 400 and its body is a JSON object with an integer
    `number` and an array `people`.
    """
    is_success = F.coalesce(F.col("http_status") < 400, F.lit(False))
    is_valid = is_success & F.isnotnull("number") & F.isnotnull("people")
    fallback = F.struct(
        *(F.lit(FALLBACK_TEXT).alias(field) for field in ("name", "craft"))
    )
    rosters = _with_roster(responses).select(
        "payload_id",
        F.when(is_valid, F.col("number")).otherwise(FALLBACK_NUMBER).alias("number"),
        F.when(is_valid, F.col("people")).otherwise(F.array(fallback)).alias("people"),
        (~is_valid).alias("used_fallback"),
    )
    return rosters.select("*", F.posexplode("people").alias("at", "person")).select(
        "payload_id",
        (F.col("at") + 1).alias("record_no"),
        "number",
        "person.name",
        "person.craft",
        "used_fallback",
    )


def with_messages(records: DataFrame, greeting: str = GREETING) -> DataFrame:
    """Add a `message` column, which is null if `name` or `craft` is null."""
    message = format_record(MESSAGE, F.col("name"), F.col("craft"), F.lit(greeting))
    return records.withColumn("message", message)


def _with_roster(responses: DataFrame) -> DataFrame:
    """Add `number` and `people`, each null unless the body is a single JSON value with that field.

    Other fields are skipped during parsing, so their size doesn't matter. Spark's parser ignores
    trailing content after the first value. To detect it, the body is wrapped in an envelope and
    accepted only if its checksum is parsed back as the next field.
    """
    checksum = F.xxhash64("body").cast("string")
    envelope = F.concat(
        F.lit('{"reply":'), "body", F.lit(',"checksum":"'), checksum, F.lit('"}')
    )
    is_well_formed = (F.col("parsed.checksum") == checksum) & F.isnull("parsed.fault")
    number = F.col("parsed.reply.number")
    roster = F.struct(
        F.when(
            F.schema_of_variant(number) == "BIGINT", number.try_cast("bigint")
        ).alias("number"),
        F.col("parsed.reply.people").try_cast(_PEOPLE).alias("people"),
    )
    return (
        repartition_if_small(responses, "payload_id")
        .withColumn(
            "parsed",
            evaluate_once(F.from_json(envelope, _ENVELOPE_SCHEMA, _JSON_OPTIONS)),
        )
        .select("*", F.inline(F.array(F.when(is_well_formed, roster))))
    )
