"""General helpers for building expressions."""

from collections.abc import Callable, Iterable, Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped too, or Spark would substitute ``${...}`` inside the literal.
_SQL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced.

    Spark does not eliminate common subexpressions inside filters and array lambdas.
    """
    return F.transform(F.array(value), func)[0]


def call_once(udf: Callable[..., Column], *args: Column | str) -> Column:
    """Call an expensive UDF as nondeterministic so that it is evaluated once per row.

    Spark inlines a deterministic call into every downstream filter and Python UDF that reads it.
    """
    return udf.asNondeterministic()(*args)


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL literals.

    Parsing a long list is much faster than building a column for each value.
    """
    return ", ".join(f"'{value.translate(_SQL_ESCAPES)}'" for value in values)


def look_up(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small, non-empty ``mapping``, returning null if it is absent."""
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), key)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Generate one output row per record, with the records' keys as column names."""
    structs = [
        F.struct(*(value.alias(name) for name, value in r.items())) for r in records
    ]
    return F.inline(F.array(*structs))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def utc_now() -> Column:
    """Return the current UTC timestamp, regardless of the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def to_fraction(value: float) -> Fraction:
    """Convert a float to a fraction via its decimal representation, so 0.3 is exactly 3/10."""
    return Fraction(str(value))


def ratio_exceeds(count: Column, total: Column, threshold: float) -> Column:
    """Check ``count / total > threshold`` in integer arithmetic to avoid floating-point error."""
    return (
        count * to_fraction(threshold).denominator
        > total * to_fraction(threshold).numerator
    )


def ratio_below(count: Column, total: Column, threshold: float) -> Column:
    """Check ``count / total < threshold`` in integer arithmetic to avoid floating-point error."""
    return (
        count * to_fraction(threshold).denominator
        < total * to_fraction(threshold).numerator
    )
