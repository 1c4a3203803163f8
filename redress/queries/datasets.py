"""Queries that balance, split and encode datasets from the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import labels, sampling, sequences
from redress.operators.partitioning import broadcast_if_small, repartition_if_small
from redress.plans import contest, training
from redress.session import map_concurrently
from redress.sources.parquet import read_table, write_parquet
from redress.sources.workspace import new_scratch_path


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build balanced bilingual train and holdout sets for the product and department classifiers."""
    output_dir = new_scratch_path(spark, "training-data")
    labeled = _read_labeled_complaints(spark, data_dir)
    catalog = read_table(spark, data_dir, "label_catalog")

    def prepare_target_split(config: training.TrainingConfig) -> DataFrame:
        examples = training.balanced_examples(labeled, catalog, config)
        split_examples, _ = contest.write_split(
            examples, f"{output_dir}/{config.target}"
        )
        return split_examples

    return DataFrame.union(
        *map_concurrently(spark, prepare_target_split, training.DEFAULT_CONFIGS)
    )


def unpivot_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot complaints from the training years into one labeled row per language."""
    narratives = sampling.one_row_per_language(
        _read_labeled_complaints(spark, data_dir).filter(sampling.in_years())
    )
    return narratives.select("entity_id", "lang", "narrative", *labels.TARGETS)


def undersample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly undersample each product with enough rows to the size of the smallest such product."""
    sampled = sampling.undersample(_read_product_labels(spark, data_dir), "product")
    return sampled.select("product", "draw_no", "label_rows", "entity_id")


def oversample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample each product to the majority class size by repeating its complaints evenly."""
    sampled = sampling.oversample(_read_product_labels(spark, data_dir), "product")
    return sampled.select("product", "draw_no", "label_rows", "entity_id", "copy_no")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complaints 80/20, stratified by product."""
    return sampling.stratified_split(_read_product_labels(spark, data_dir), "product")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complaints 80/20 at random, excluding products unseen in training from the holdout."""
    return sampling.random_split(_read_product_labels(spark, data_dir), "product")


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the first 80% of complaints by ID to training and the rest to validation."""
    return sampling.positional_split(
        _read_labeled_complaints(spark, data_dir).select("entity_id")
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode product and department labels as class indices, in both catalog and sorted order."""
    labeled = _read_labeled_complaints(spark, data_dir)
    label_index = labels.build_label_index(
        labeled, read_table(spark, data_dir, "label_catalog")
    )
    return labels.encode(
        labeled, write_parquet(label_index, new_scratch_path(spark, "label-lists"))
    )


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both narratives as padded token IDs with a product label index for a sequence model."""
    output_dir = new_scratch_path(spark, "sequences")
    narratives = sampling.one_row_per_language(
        repartition_if_small(_read_labeled_complaints(spark, data_dir))
    )
    tokens = sequences.build_token_vocabulary(narratives, "narrative")
    vocabulary = write_parquet(tokens, f"{output_dir}/vocabulary")
    products = read_table(spark, data_dir, "label_catalog").filter(
        F.col("target") == "product"
    )
    product_indices = broadcast_if_small(
        products.select(F.col("label").alias("product"), "label_index")
    )
    encoded = (
        sequences.encode(narratives, ["entity_id", "lang"], "narrative", vocabulary)
        .join(product_indices, "product", "left")
        .select(
            "entity_id",
            "lang",
            "token_ids",
            "attention_mask",
            "n_tokens",
            "label_index",
        )
    )
    return write_parquet(encoded, f"{output_dir}/encoded")


def _read_labeled_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_complaints")


def _read_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labeled_complaints(spark, data_dir).select("entity_id", "product")
