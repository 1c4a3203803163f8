"""Join small per-document results back to large text rows with minimal shuffling.

Results below the broadcast limit are broadcast. For larger results, only a Bloom filter of the join
keys is broadcast (about 1% of their size), and only the rows that pass it are shuffled. The filter
has no false negatives, so it affects the cost of a join but not its result.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.operators import partitioning
from redress.sources.workspace import checkpoint

# These settings give a false positive rate of about 1%.
BITS_PER_KEY = 12
_N_HASHES = 3

# The size of a Spark bitmap. All bits for a given key fall within a single page.
_PAGE_BITS = 1 << 15
_PAGE_ROW_BYTES = _PAGE_BITS // 8 + 32


def bloom_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Compute ``left_df.join(right_df, key, how)`` without shuffling rows known to have no match.

    ``key`` must have the same type on both sides. ``right_df`` is read several times and should be
    stored or checkpointed; ``left_df`` is read twice if a non-broadcast join keeps unmatched rows.
    """
    if partitioning.fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), key, how)
    candidates, unmatched = split_by_bloom_filter(left_df, right_df, key)
    joined = candidates.join(right_df, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``left_df`` into rows that may match ``right_df`` on ``key`` and rows that cannot.

    The filter size is capped at the broadcast limit, beyond which the false positive rate rises.
    """
    max_pages = max(partitioning.MAX_BROADCAST_BYTES // _PAGE_ROW_BYTES, 1)
    n_pages = min(right_df.count() * BITS_PER_KEY // _PAGE_BITS + 1, max_pages)
    page = F.pmod(F.xxhash64(key), F.lit(n_pages))
    bits = [
        F.pmod(F.xxhash64(key, F.lit(n)), F.lit(_PAGE_BITS)) for n in range(_N_HASHES)
    ]

    # Repartition first; otherwise every task would shuffle a full bitmap for the few bits it sets.
    page_bits = right_df.select(
        page.alias("_page"), F.array(*bits).alias("bits")
    ).repartition("_page")
    bitmaps = (
        page_bits.select("_page", F.explode("bits").alias("bit"))
        .groupBy("_page")
        .agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    )
    with_bitmap = left_df.withColumn("_page", page).join(
        F.broadcast(checkpoint(bitmaps)), "_page", "left"
    )
    may_match = sum(_get_bit(F.col("_bitmap"), bit) for bit in bits).eqNullSafe(
        _N_HASHES
    )
    return tuple(
        with_bitmap.filter(cond).drop("_page", "_bitmap")
        for cond in (may_match, ~may_match)
    )


def _get_bit(bitmap: Column, position: Column) -> Column:
    byte = F.substr(bitmap, F.shiftright(position, 3).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
