"""Strict parsers for untrusted strings. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from redress.functions.core import let

# The field is read as a variant because a string type would also accept numbers and arrays.
REQUEST_SCHEMA = "struct<complaint_text: variant>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, returning null for anything else."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def complaint_text(body: Column) -> Column:
    """Extract the ``complaint_text`` string if the body is exactly one JSON object, else null."""
    # Spark stops reading after the first JSON value. To detect trailing content, wrap the body in
    # an array and check that the next element is a sentinel containing the body's checksum.
    checksum = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit("["), body, F.lit(',{"complaint_text":"'), checksum, F.lit('"}]')
    )

    def extract_string(values: Column) -> Column:
        text = F.get(values, 0)
        sentinel = F.get(values, 1)
        is_single_value = sentinel.try_cast("string") == checksum
        return F.when(
            is_single_value & (F.schema_of_variant(text) == "STRING"),
            text.try_cast("string"),
        )

    parsed = F.from_json(wrapped, f"array<{REQUEST_SCHEMA}>", _STRICT_JSON)
    return let(parsed["complaint_text"], extract_string)
