"""Tests for class balancing, dataset splitting and sequence encoding."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from redress.operators import sampling, sequences
from redress.plans.training import TrainingConfig
from redress.queries import datasets, datasets_sql
from tests.helpers import (
    assert_matches_sql,
    collect_column,
    make_df,
    largest_partition_share,
    read_records,
    make_table_df,
)

CLASS_SIZES = {"big": 600, "middle": 103, "small": 40, "tiny": 3, "pair": 2}


@pytest.fixture
def labeled(spark):
    return make_df(
        spark,
        "entity_id long, label string",
        enumerate(Counter(CLASS_SIZES).elements()),
    )


def test_undersample_reduces_classes_to_smallest_eligible_size(labeled):
    sampled_rows = sampling.undersample(labeled, "label").collect()
    assert len({row.entity_id for row in sampled_rows}) == len(sampled_rows)
    assert sorted((row.label, row.label_rows, row.draw_no) for row in sampled_rows) == [
        (label, CLASS_SIZES[label], n)
        for label in ("big", "middle", "small")
        for n in range(1, 41)
    ]
    low_threshold_df = sampling.undersample(labeled, "label", min_rows=3)
    assert Counter(collect_column(low_threshold_df, "label")) == dict.fromkeys(
        list(CLASS_SIZES)[:4], 3
    )


def test_oversample_replicates_rows_evenly(labeled, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_RUN", 7)
    oversampled_df = sampling.oversample(labeled, "label")
    rows = oversampled_df.collect()
    for label, size in CLASS_SIZES.items():
        class_rows = [row for row in rows if row.label == label]
        copy_counts = Counter(row.entity_id for row in class_rows)
        assert sorted(row.draw_no for row in class_rows) == list(range(1, 601))
        assert len(copy_counts) == size and set(copy_counts.values()) <= {
            600 // size,
            -(-600 // size),
        }
        expected_copies = {
            (entity_id, n + 1)
            for entity_id, count in copy_counts.items()
            for n in range(count)
        }
        assert {(row.entity_id, row.copy_no) for row in class_rows} == expected_copies
    assert largest_partition_share(oversampled_df.filter("label = 'pair'")) < 0.3


def test_stratified_split_holds_out_20_percent_per_label(labeled):
    holdout_df = sampling.stratified_split(labeled, "label").filter("split = 'holdout'")
    assert Counter(collect_column(holdout_df, "label")) == {
        "big": 120,
        "middle": 21,
        "small": 8,
        "tiny": 1,
    }


def test_random_split_separates_unseen_labels(spark):
    rows = [(n, "common" if n % 2 else f"own {n}") for n in range(101)]
    split_df = sampling.random_split(
        make_df(spark, "entity_id long, label string", rows), "label"
    )
    split_counts = Counter(
        (row.split, row.label == "common") for row in split_df.collect()
    )
    assert set(collect_column(split_df, "n_train")) == {80}
    assert split_counts["holdout", True] + split_counts["unseen_label", False] == 21
    assert split_counts["train", True] + split_counts["train", False] == 80
    assert split_counts["unseen_label", False] > 0


def test_shuffle_order_depends_only_on_seed(spark, labeled):
    def collect_ranks(df, seed=sampling.SEED):
        shuffled_df = sampling.shuffle_within_labels(df, "label", seed)
        return sorted(shuffled_df.select("entity_id", "draw_no").collect())

    baseline_ranks = collect_ranks(labeled)
    assert abs(np.corrcoef(np.array(baseline_ranks[:600]).T)[0, 1]) < 0.15
    assert collect_ranks(labeled, seed=1) != baseline_ranks
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert (
        collect_ranks(
            make_df(
                other_session, "entity_id long, label string", labeled.collect()[::-1]
            )
        )
        == baseline_ranks
    )


def test_training_period_covers_full_calendar_years(spark):
    timestamps = [
        "2017-12-31T23:59:59",
        "2018-01-01",
        "2020-12-31T23:59:59.999999",
        "2021-01-01",
    ]
    records = [
        {"entity_id": n, "feature_timestamp": datetime.fromisoformat(timestamp)}
        for n, timestamp in enumerate(timestamps)
    ]
    df = make_table_df(spark, "labeled_complaints", records)
    assert collect_column(df.filter(sampling.in_years()), "entity_id") == [1, 2]


def test_validation_split_uses_highest_ids(labeled):
    train_df, validation_df = sampling.split_train_validation(labeled)
    assert sorted(collect_column(train_df, "entity_id")) == list(range(598))
    assert sorted(collect_column(validation_df, "entity_id")) == list(range(598, 748))


def test_training_data_is_balanced_and_keeps_translations_in_same_split(spark, odd_dir):
    source_by_id = {
        row["entity_id"]: row for row in read_records(odd_dir, "labeled_complaints")
    }
    catalog_labels = {row["label"] for row in read_records(odd_dir, "label_catalog")}
    prepared_rows = datasets.prepare_training_data(spark, odd_dir).collect()
    for target in ("product", "department"):
        period_rows = [
            row
            for row in source_by_id.values()
            if 2018 <= row["feature_timestamp"].year <= 2020
        ]
        label_counts = Counter(
            row[target] for row in period_rows if row[target] in catalog_labels
        )
        eligible_counts = {
            label: n
            for label, n in label_counts.items()
            if n >= min(500, label_counts.total() / 20)
        }
        sample_size = min(eligible_counts.values())
        target_rows = [row for row in prepared_rows if row.target == target]

        assert sorted(
            (row.label, row.draw_no, row.lang, row.split) for row in target_rows
        ) == [
            (label, n, lang, "holdout" if n <= (sample_size + 2) // 5 else "train")
            for label in sorted(eligible_counts)
            for n in range(1, sample_size + 1)
            for lang in ("EN", "HI")
        ]
        assert (
            len({(row.entity_id, row.draw_no) for row in target_rows})
            == len(target_rows) // 2
        )
        for row in target_rows:
            source_row = source_by_id[row.entity_id]
            assert source_row in period_rows and source_row[target] == row.label
            assert row.narrative == source_row[sampling.NARRATIVE_COLUMNS[row.lang]]


def test_training_config_rejects_non_routing_target():
    with pytest.raises(ValueError, match="target must be"):
        TrainingConfig("company")


def test_sequences_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(sequences, "MAX_BROADCAST_TOKENS", 20)
    encoded_df = datasets.encode_sequences(spark, odd_dir)
    assert_matches_sql(encoded_df, odd_dir, datasets_sql.TOKEN_SEQUENCES)


@pytest.mark.parametrize("n_broadcast", [1, 100])
def test_encode_maps_out_of_vocabulary_tokens_to_single_id(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(sequences, "MAX_BROADCAST_TOKENS", n_broadcast)
    vocabulary = sequences.build_token_vocabulary(
        make_df(spark, "text string", [("b a, b",)]), "text"
    )
    unseen_df = make_df(spark, "id int, text string", [(1, "a new b b b"), (2, None)])
    assert sorted(
        sequences.encode(unseen_df, ["id"], "text", vocabulary, length=4).collect()
    ) == [
        (1, [2, 3, 1, 1], [1, 1, 1, 1], 5),
        (2, [0, 0, 0, 0], [0, 0, 0, 0], 0),
    ]
