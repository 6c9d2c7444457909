"""JSON serialization of rows for the audit archive and the dead-letter table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.config.feeds import Feed
from millrace.functions.conditions import failed_check_names
from millrace.functions.text import concat_key

# Spark's defaults truncate timestamps to milliseconds and accept invalid JSON.
_JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
_JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_payload(columns: Iterable[str]) -> Column:
    """Serialize the columns losslessly to a single-line JSON object."""
    return F.to_json(F.expr(f"struct({', '.join(columns)})"), _JSON_WRITE_OPTIONS)


def from_payload(payload: Column | str, schema: str) -> Column:
    return F.from_json(payload, schema, _JSON_READ_OPTIONS)


def parse_json_fields(payload: str, fields: Iterable[str]) -> Column:
    """Parse fields into a struct of strings; null unless the payload is one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array and followed by a sentinel holding its digest. The payload cannot forge
    its own digest, and the sentinel only parses as the second element if nothing is in between.
    """
    digest = F.md5(payload)
    wrapped_json = F.format_string('[%s,{"_digest":"%s"}]', payload, digest)
    fields_ddl = ", ".join(f"{field}: string" for field in [*fields, "_digest"])
    parsed = from_payload(wrapped_json, f"array<struct<{fields_ddl}>>")

    def extract_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & (F.get(pair, 1)["_digest"] == digest), F.get(pair, 0)
        )

    # Bind the result to a lambda variable so that repeated references parse the JSON only once.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def source_system_column(feed: Feed) -> Column:
    """Return the feed's configured source system, falling back to the ``source_system`` column."""
    return F.lit(feed.source_system) if feed.source_system else F.col("source_system")


def letter(feed: Feed, checks: Mapping[str, str]) -> dict[str, Column]:
    """Build the dead-letter columns for a row that fails validation, with the row as payload."""
    return {
        "source_system": source_system_column(feed),
        "source_table": F.lit(feed.source_table),
        "source_id": concat_key(feed.record_key),
        "payload": to_payload(feed.types),
        "error_message": failed_check_names(checks),
    }
