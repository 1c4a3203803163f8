"""Standardization, catalog lookups and index encoding for the two routing labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.core import is_true
from redress.operators.numbering import with_running_totals
from redress.operators.partitioning import (
    broadcast_if_small,
    collect_bounded,
    skew_aware_join,
)

TARGETS = ("product", "department")
CATCH_ALL_PRODUCT = "other financial service"

# Each scoring task holds one weight per term and class, which takes 400 MB at this limit.
MAX_CLASSES = 10_000


def require_target(target: str) -> None:
    """Raise unless ``target`` is one of the routing labels."""
    if target not in TARGETS:
        raise ValueError(f"target must be one of {', '.join(TARGETS)}, not {target!r}")


def is_routable(product: Column) -> Column:
    """Return whether the product is non-null and not the catch-all (case-insensitive)."""
    return is_true(F.lower(product) != CATCH_ALL_PRODUCT)


def standardize(complaints: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lowercase both labels, keep routable products and resolve their synonyms non-recursively."""
    synonyms = (
        catalog.filter(F.col("target") == "product")
        .select(F.explode("synonyms").alias("product"), "label")
        .groupBy("product")
        .agg(F.min("label").alias("_standard"))
    )
    routable = complaints.filter(is_routable(F.col("product")))
    lowercased = routable.withColumns({target: F.lower(target) for target in TARGETS})
    joined = lowercased.join(broadcast_if_small(synonyms), "product", "left")
    mapped = joined.withColumn("product", F.coalesce("_standard", "product"))
    return mapped.select(complaints.columns)


def filter_by_catalog(
    complaints: DataFrame, catalog: DataFrame, target: str
) -> DataFrame:
    """Keep complaints whose label for ``target`` is in the catalog."""
    labels = catalog.filter(F.col("target") == target).select(
        F.col("label").alias(target)
    )
    return complaints.join(broadcast_if_small(labels), target, "left_semi")


def get_catalog_labels(catalog: DataFrame, target: str) -> list[str]:
    """Return the catalog's labels for ``target`` in their configured order."""
    labels = catalog.filter(F.col("target") == target).select("label_index", "label")
    return [
        row.label for row in sorted(collect_bounded(labels, MAX_CLASSES, "classes"))
    ]


def count_rows_per_class(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count for each value of ``label_col``, with keys in code point order."""
    return dict(
        sorted(collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes"))
    )


def build_label_index(complaints: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each observed label with ``n_rows``, catalog ``label_index`` and ``sorted_index``."""
    label_counts = _unpivot_targets(complaints).groupBy("target", "label").count()
    ranked = with_running_totals(
        label_counts.withColumn("labels", F.lit(1)), ["target"], ["label"], ["labels"]
    )
    return ranked.join(catalog, ["target", "label"], "left").select(
        "target",
        "label",
        "label_index",
        (F.col("running_labels") - 1).cast("int").alias("sorted_index"),
        F.col("count").alias("n_rows"),
    )


def encode(complaints: DataFrame, label_index: DataFrame) -> DataFrame:
    """Return one row per complaint and target with class indices from ``build_label_index``."""
    labels = _unpivot_targets(complaints)
    encoded = skew_aware_join(
        labels, label_index, ["target", "label"], "n_rows", "left"
    )
    return encoded.select("entity_id", "target", "label", "label_index", "sorted_index")


def with_label_names(df: DataFrame, catalog: DataFrame, **index_cols: str) -> DataFrame:
    """For each ``output_col=index_col``, add the catalog label for the row's target and index."""
    labels = broadcast_if_small(catalog.select("target", "label_index", "label"))
    for output_col, index_col in index_cols.items():
        lookup = labels.toDF("target", index_col, output_col)
        df = df.join(lookup, ["target", index_col], "left").select(
            *df.columns, output_col
        )
    return df


def _unpivot_targets(complaints: DataFrame) -> DataFrame:
    return complaints.unpivot("entity_id", list(TARGETS), "target", "label")
