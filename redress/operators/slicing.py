"""Splitting the raw export into numbered slices that slow jobs can process one at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.operators.numbering import with_row_number

SLICE_ROWS = 2_000


def with_slices(complaints_df: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add 0-based ``row_position`` and ``slice_no``, ordered by id and date with nulls last."""
    # Break ties with a row hash so that versions of the same complaint sort deterministically.
    row_hash = F.xxhash64(F.to_json(F.struct(*complaints_df.columns)))
    order_by = [
        F.asc_nulls_last("complaint_id"),
        F.asc_nulls_last("date_received"),
        "_content",
    ]
    numbered_df = with_row_number(
        complaints_df.withColumn("_content", row_hash), order_by, "row_position"
    )
    slice_no = F.expr(f"row_position div {slice_rows}")
    return numbered_df.select(
        "row_position", slice_no.alias("slice_no"), *complaints_df.columns
    )


def take_range(numbered_df: DataFrame, offset: int, length: int) -> DataFrame:
    """Return ``length`` rows of the ``with_slices`` output, starting at position ``offset``."""
    return numbered_df.filter(
        F.col("row_position").between(offset, offset + length - 1)
    )
