"""Selecting, balancing and splitting labeled complaints.

Every function works on whole complaints, keyed by a unique ``entity_id``. Splitting before
``one_row_per_language`` keeps a narrative and its translation in the same split.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.core import to_fraction
from redress.operators.language import ENGLISH, HINDI
from redress.operators.numbering import with_random_rank, with_row_number
from redress.operators.partitioning import skew_aware_join
from redress.sources.workspace import checkpoint

SEED = 42
TRAINING_YEARS = (2018, 2020)
HOLDOUT_FRACTION = 0.2
MIN_LABEL_ROWS = 500

# In a small table, a label with this fraction of the rows also meets the minimum size.
MIN_LABEL_FRACTION = 0.05

NARRATIVE_COLUMNS = {ENGLISH: "complaint_english", HINDI: "complaint_hindi"}

_COPIES_PER_RUN = 10_000


def in_years(years: tuple[int, int] = TRAINING_YEARS) -> Column:
    """Whether ``feature_timestamp`` falls within the inclusive range of years."""
    first_year, last_year = years
    timestamp = F.col("feature_timestamp")
    start, end = (
        F.lit(f"{year:04}-01-01").cast("timestamp_ntz")
        for year in (first_year, last_year + 1)
    )
    return (timestamp >= start) & (timestamp < end)


def one_row_per_language(complaints: DataFrame) -> DataFrame:
    """Unpivot the two narrative columns into ``lang`` and ``narrative``, keeping nulls."""
    id_columns = [
        name for name in complaints.columns if name not in NARRATIVE_COLUMNS.values()
    ]
    narratives = [
        F.col(column).alias(lang) for lang, column in NARRATIVE_COLUMNS.items()
    ]
    return complaints.unpivot(id_columns, narratives, "lang", "narrative")


def shuffle_within_labels(
    complaints: DataFrame, label: str, seed: int = SEED
) -> DataFrame:
    """Randomly rank the complaints within each label, adding ``draw_no`` and ``label_rows``."""
    ranked_df = with_random_rank(complaints, ["entity_id"], [label], seed)
    return ranked_df.withColumnRenamed("group_rows", "label_rows")


def undersample(
    complaints: DataFrame, label: str, min_rows: int = MIN_LABEL_ROWS, seed: int = SEED
) -> DataFrame:
    """Drop labels with too few rows and downsample the rest to the smallest remaining label.

    Adds ``draw_no``, ``label_rows`` and ``quota``, the sample size per label.
    """

    def compute_sample_size(label_counts_df: DataFrame) -> int:
        total = label_counts_df.agg(F.sum("group_rows")).first()[0] or 0
        threshold = min(min_rows, math.ceil(total * to_fraction(MIN_LABEL_FRACTION)))
        return (
            label_counts_df.filter(F.col("group_rows") >= threshold)
            .agg(F.min("group_rows"))
            .first()[0]
            or 0
        )

    sampled_df = with_random_rank(
        complaints, ["entity_id"], [label], seed, compute_sample_size
    )
    return sampled_df.withColumnRenamed("group_rows", "label_rows").filter(
        "label_rows >= quota"
    )


def oversample(complaints: DataFrame, label: str, seed: int = SEED) -> DataFrame:
    """Upsample each label to the size of the largest by cycling through its randomly ranked rows.

    Adds ``draw_no``, ``label_rows`` and ``copy_no``, which numbers a complaint's copies from 1.
    """
    max_label_rows = (
        complaints.groupBy(label).count().agg(F.max("count")).first()[0] or 0
    )
    ranked_df = shuffle_within_labels(complaints, label, seed)
    copy_counts_df = ranked_df.withColumn(
        "_copies", F.expr(f"({max_label_rows}L - draw_no) div label_rows + 1")
    )
    # Rows of a rare label need many copies, so spread the work across tasks in chunks.
    chunks_df = copy_counts_df.withColumn(
        "_run", F.expr(f"explode(sequence(1L, _copies, {_COPIES_PER_RUN}))")
    )
    n_partitions = int(complaints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_no = F.expr(
        f"explode(sequence(_run, least(_run + {_COPIES_PER_RUN - 1}, _copies)))"
    )
    return (
        chunks_df.repartition(n_partitions, "entity_id", "_run")
        .withColumn("copy_no", copy_no)
        .withColumn("draw_no", F.expr("draw_no + (copy_no - 1) * label_rows"))
        .drop("_copies", "_run")
    )


def holdout_size(n_rows: Column, share: float = HOLDOUT_FRACTION) -> Column:
    """Return ``n_rows * share``, rounded to the nearest integer."""
    numerator, denominator = to_fraction(share).as_integer_ratio()
    return F.call_function(
        "div", n_rows * (2 * numerator) + denominator, F.lit(2 * denominator)
    )


def assign_split_by_rank(holdout_rows: Column) -> Column:
    """Return ``holdout`` where ``draw_no`` is at most ``holdout_rows``, otherwise ``train``."""
    return F.when(F.col("draw_no") <= holdout_rows, "holdout").otherwise("train")


def stratified_split(
    complaints: DataFrame, label: str, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Hold out ``share`` of each label, adding ``label_rows``, ``holdout_rows`` and ``split``."""
    return (
        shuffle_within_labels(complaints, label, seed)
        .withColumn("holdout_rows", holdout_size(F.col("label_rows"), share))
        .withColumn("split", assign_split_by_rank(F.col("holdout_rows")))
        .drop("draw_no")
    )


def random_split(
    complaints: DataFrame, label: str, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Hold out ``share`` of all rows, rounded up, adding ``n_train`` and ``split``.

    Holdout rows whose label is absent from the training set are marked ``unseen_label``.
    """
    n_rows = complaints.count()
    n_holdout = math.ceil(n_rows * to_fraction(share))
    ranked_df = with_random_rank(complaints, ["entity_id"], [], seed)
    split_df = checkpoint(
        ranked_df.withColumn("split", assign_split_by_rank(F.lit(n_holdout)))
    )
    label_stats_df = split_df.groupBy(label).agg(
        F.count("*").alias("_rows"),
        F.bool_or(F.col("split") == "train").alias("_trained"),
    )
    return skew_aware_join(
        split_df, checkpoint(label_stats_df), [label], "_rows"
    ).select(
        *complaints.columns,
        F.lit(n_rows - n_holdout).cast("long").alias("n_train"),
        F.when(F.col("_trained"), F.col("split"))
        .otherwise("unseen_label")
        .alias("split"),
    )


def positional_split(
    complaints: DataFrame, share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Assign the highest ids to the validation set, adding ``row_position`` and ``split``."""
    n_train = math.floor(complaints.count() * (1 - to_fraction(share)))
    split = F.when(F.col("row_position") < n_train, "train").otherwise("validation")
    return with_row_number(complaints, ["entity_id"], "row_position").withColumn(
        "split", split
    )


def split_train_validation(
    complaints: DataFrame, share: float = HOLDOUT_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Return the train and validation sets of ``positional_split``, shuffling only the ids."""
    validation_ids_df = positional_split(complaints.select("entity_id"), share).filter(
        "split = 'validation'"
    )
    is_training = F.col("entity_id") < F.lit(
        validation_ids_df.agg(F.min("entity_id")).first()[0]
    )
    return complaints.filter(is_training), complaints.filter(~is_training)
