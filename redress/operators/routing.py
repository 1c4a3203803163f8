"""Prediction log operators: assigning complaints to agents and resolving duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.text import sha256_digest
from redress.operators.numbering import with_random_rank, with_row_number
from redress.operators.partitioning import (
    broadcast_if_small,
    skew_aware_join,
    keep_first,
)
from redress.operators.sampling import SEED
from redress.sources.workspace import checkpoint

_POOL_KEYS = ["pool_language", "pool_department"]


def assign_agents(
    log_df: DataFrame, agents_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign each distinct logged complaint to an available agent by language and department.

    Complaints and agents are randomly ranked within their pool and matched round-robin, so
    workloads differ by at most one. ``agent_id`` is null where ``pool_size`` is 0.
    """
    language = F.when(F.col("abuse_free_complaint").isNotNull(), "English").when(
        F.col("abuse_free_complaint_hindi").isNotNull(), "Hindi"
    )
    complaints_df = log_df.select(
        "entity_id",
        language.alias("spoken_language"),
        "department",
        _hash_row(log_df).alias("content"),
    )
    unassigned_df = _with_pool_keys(checkpoint(complaints_df.distinct()))
    ranked_df = with_random_rank(unassigned_df, ["content"], _POOL_KEYS, seed)

    available_df = _with_pool_keys(agents_df.filter("availability")).select(
        *_POOL_KEYS, "agent_id"
    )
    slots_df = checkpoint(
        with_random_rank(available_df, ["agent_id"], _POOL_KEYS, seed)
    )
    pool_sizes_df = slots_df.filter("draw_no = 1").select(
        *_POOL_KEYS, F.col("group_rows").alias("pool_size")
    )
    slots_df = slots_df.select(
        *_POOL_KEYS, (F.col("draw_no") - 1).alias("seat"), "agent_id"
    )

    # If the pool has no agents, fall back to the complaint's rank; null keys would skew the join.
    slot = F.coalesce((F.col("draw_no") - 1) % F.col("pool_size"), "draw_no")
    return (
        ranked_df.join(broadcast_if_small(pool_sizes_df), _POOL_KEYS, "left")
        .withColumn("seat", slot)
        .join(broadcast_if_small(slots_df), [*_POOL_KEYS, "seat"], "left")
        .select("entity_id", "spoken_language", "department", "pool_size", "agent_id")
        .fillna({"pool_size": 0})
    )


def reassign_duplicate_ids(log_df: DataFrame) -> DataFrame:
    """Deduplicate the log and make its ids unique, keeping the original as ``old_entity_id``.

    Among rows that share an id, the first when sorted by all columns keeps it. The others are
    renumbered in that order, starting at the maximum existing id plus one.
    """
    columns = log_df.columns
    first_rows_df = keep_first(log_df, ["entity_id"], n_rows=F.count("*"))
    first_row_hash = _hash_row(log_df).alias("kept")
    duplicate_ids_df = first_rows_df.filter("n_rows > 1").select(
        "entity_id", "n_rows", first_row_hash
    )
    conflicts_df = (
        skew_aware_join(log_df, checkpoint(duplicate_ids_df), ["entity_id"], "n_rows")
        .filter(_hash_row(log_df) != F.col("kept"))
        .select(columns)
        .distinct()
    )
    next_id = (log_df.agg(F.max("entity_id")).first()[0] or 0) + 1
    order_by = [F.asc_nulls_last(name) for name in columns]
    renumbered_df = with_row_number(conflicts_df, order_by, "new_id", next_id)
    combined_df = first_rows_df.select(
        *columns, F.col("entity_id").alias("new_id")
    ).unionByName(renumbered_df)
    non_key_columns = [name for name in columns if name != "entity_id"]
    return combined_df.selectExpr(
        "new_id AS entity_id", "entity_id AS old_entity_id", *non_key_columns
    )


def _hash_row(log_df: DataFrame) -> Column:
    """Return a SHA-256 hash of all the log's columns, for comparing whole rows."""
    return sha256_digest(F.to_json(F.struct(*log_df.columns)))


def _with_pool_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(_POOL_KEYS, [F.lower("spoken_language"), F.lower("department")]))
    )
