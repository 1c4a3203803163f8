"""Tests for classifiers and encoders: held-out accuracy, persistence and degenerate input."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from redress.kernels.tokens import Tokens
from redress.models import fair, language_id, softmax
from redress.models.candidates import ALGORITHMS, Candidate, load_classifier
from redress.models.naive_bayes import fit_naive_bayes
from redress.models.router import Router
from redress.models.tfidf import Vocabulary
from redress.operators import sampling
from redress.operators.lexicon import Lexicon
from redress.plans import keywords
from redress.queries import curation, modeling, modeling_sql
from redress.sources.csv import read_csv, write_csv
from redress.sources.parquet import read_table
from tests.helpers import (
    assert_matches_sql,
    collect_column,
    make_df,
    read_records,
    make_table_df,
)

EXAMPLE_DDL = "entity_id long, lang string, narrative string, label string"
TOPICS = {
    "cards": "Card fee कार्ड",
    "homes": "mortgage rate मकान",
    "wires": "wire lost पैसा",
}


def examples(spark, topics=TOPICS, rows_per_label=20):
    rows = [
        (f"{text} the n{n}", label)
        for label, text in topics.items()
        for n in range(rows_per_label)
    ]
    return make_df(spark, EXAMPLE_DDL, [(n, "EN", *row) for n, row in enumerate(rows)])


def accuracy_gain_over_baseline(pairs) -> float:
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline."""
    majority_count = max(Counter(label for label, _ in pairs).values())
    return (
        sum(label == prediction for label, prediction in pairs) - majority_count
    ) / len(pairs)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("aBİΣ_1 .\n²कि\U0001f620", max_size=12)), st.booleans()
)
def test_tokenizer_matches_reference_regex(texts, lowercase):
    tokens = Tokens.of(pa.array(texts, pa.string()), lowercase, min_length=2)
    actual = list(
        zip(tokens.rows.tolist(), tokens.spellings.take(tokens.codes).to_pylist())
    )
    normalized = [(text or "").lower() if lowercase else text or "" for text in texts]
    pattern = r"[\p{L}\p{M}\p{Nd}_]{2,}"
    assert actual == [
        (n, t)
        for n, text in enumerate(normalized)
        for t in regex.findall(pattern, text)
    ]


def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_by_code_point(spark):
    texts_df = make_df(spark, "text string", [("zz ZZ zz bb",), ("éé aa a",), (None,)])
    entries = Vocabulary.fit(texts_df, "text", max_terms=3).entries.to_pydict()
    assert entries["term"] == ["aa", "bb", "zz"]
    assert (entries["n_occurrences"], entries["n_documents"]) == ([1, 1, 3], [1, 1, 1])
    assert entries["idf"] == pytest.approx([math.log(4 / 2) + 1] * 3)


def test_naive_bayes_likelihoods_match_mllib(spark):
    train_df = examples(spark)
    vocabulary = Vocabulary.fit(train_df, "narrative")
    model = fit_naive_bayes(train_df, "narrative", "label", vocabulary)
    indexed_df = vocabulary.with_features(train_df, "narrative").withColumn(
        "label", F.expr("entity_id div 20")
    )
    mllib_model = NaiveBayes(smoothing=0.8).fit(indexed_df)
    np.testing.assert_allclose(model.weights.T, mllib_model.theta.toArray())


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_save_and_load_preserves_predictions(spark, tmp_path, algorithm):
    train_df = examples(spark)
    model = Candidate(algorithm).fit(
        train_df, "narrative", "label", Vocabulary.fit(train_df, "narrative")
    )
    model.save(spark, str(tmp_path))
    texts_df = make_df(
        spark, "text string", [(text,) for text in [*TOPICS.values(), "unheard", None]]
    )

    predictions = model.predict(texts_df, "text", "guess").collect()
    assert (
        load_classifier(spark, str(tmp_path))
        .predict(texts_df, "text", "guess")
        .collect()
        == predictions
    )
    assert [row.guess for row in predictions[:3]] == list(TOPICS)
    assert predictions[3].guess == predictions[4].guess in TOPICS


@pytest.mark.parametrize("algorithm", ALGORITHMS)
@pytest.mark.parametrize(
    ("rows", "guess"), [([], None), ([(1, "EN", None, "only")], "only")]
)
def test_training_handles_empty_and_single_row_input(spark, algorithm, rows, guess):
    train_df = make_df(spark, EXAMPLE_DDL, rows)
    vocabulary = Vocabulary.fit(train_df, "narrative")
    model = Candidate(algorithm).fit(train_df, "narrative", "label", vocabulary)
    assert set(
        collect_column(model.predict(examples(spark), "narrative", "guess"), "guess")
    ) == {guess}


def test_router_predicts_only_catalog_labels_and_breaks_ties_by_lowest_index(spark):
    labels_by_target = {"product": ["zeta", "alpha"], "department": ["unused", "other"]}
    entries = [
        {"target": target, "label": label, "label_index": index}
        for target, labels in labels_by_target.items()
        for index, label in enumerate(labels)
    ]
    rows = [
        {
            "complaint_english": "same words",
            "product": product,
            "department": "unlisted",
        }
        for product in ("alpha", "zeta", "unlisted", "unlisted")
    ]
    labeled_df = make_table_df(spark, "labeled_complaints", rows)
    router = Router.fit(labeled_df, make_table_df(spark, "label_catalog", entries))
    routed_df = router.route(
        make_df(spark, "text string", [("same words",), (None,)]), F.col("text")
    )
    assert routed_df.collect() == [("same words", "zeta", "unused"), (None, None, None)]
    assert (
        routed_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )


def test_early_stopping_keeps_best_epoch(spark):
    mislabeled_df = examples(
        spark, dict(zip(TOPICS, reversed(TOPICS.values()))) | {"new": "x"}
    )
    run = softmax.fit_with_early_stopping(
        examples(spark), mislabeled_df, "narrative", "label", epochs=9
    )
    assert [epoch.epoch for epoch in run.history] == [0, 1, 2, 3]
    assert run.history[-1].train_loss < run.history[0].train_loss
    assert (run.best_epoch, run.history[0].n_validation) == (0, 60)
    assert not run.model.weights.any()


def test_loss_starts_at_uniform_baseline_and_decreases(spark, medium_dir):
    labeled_rows = sorted(
        read_records(medium_dir, "labeled_complaints"), key=lambda r: r["entity_id"]
    )
    train_rows = labeled_rows[: len(labeled_rows) * 4 // 5]
    uniform_loss = math.log(len({row["product"] for row in train_rows}))
    initial, *epochs = modeling.training_loss_curve(spark, medium_dir).collect()

    assert initial.n_train == 2 * len(train_rows) and len(epochs) == 2
    assert (initial.train_loss, initial.validation_loss) == pytest.approx(
        (uniform_loss, uniform_loss)
    )
    best_epoch = min(epochs, key=lambda epoch: epoch.validation_loss)
    assert best_epoch.is_best and best_epoch.validation_loss < 0.7 * uniform_loss


def test_boosted_trees_beat_majority_baseline_on_held_out_years(spark, medium_dir):
    rows = modeling.boosted_trees_predict(spark, medium_dir).collect()
    assert (
        accuracy_gain_over_baseline(
            [(row.product, row.predicted_product) for row in rows]
        )
        >= 0.15
    )


def test_boosted_trees_can_split_on_low_ranked_term(spark):
    # Sixty terms per label identify most rows; the remaining rows differ by one low-weight term.
    dominant_terms = {
        label: " ".join(f"{label}{n}" for n in range(60)) for label in ("aa", "bb")
    }
    filler = " ".join(f"same{n}" for n in range(200))
    texts = [(dominant_terms[label], label) for label in dominant_terms] * 40 + [
        (f"{filler} faint", "aa"),
        (filler, "bb"),
    ] * 8
    train_df = make_df(
        spark, EXAMPLE_DDL, [(n, "EN", *row) for n, row in enumerate(texts)]
    )
    candidate = Candidate("boosted_trees", {"n_trees": 2, "depth": 3})
    model = candidate.fit(
        train_df, "narrative", "label", Vocabulary.fit(train_df, "narrative")
    )
    assert (
        model.predict(train_df, "narrative", "guess").where("guess != label").isEmpty()
    )


def test_model_parameters_are_independent_of_shard_count(spark, small_dir, monkeypatch):
    labeled_df = read_table(spark, small_dir, "labeled_complaints")
    train_df, validation_df = map(
        sampling.one_row_per_language, sampling.split_train_validation(labeled_df)
    )
    candidate = Candidate("boosted_trees", {"n_trees": 2, "depth": 2})
    fitted_params = []
    for rows_per_shard in (10**6, 40):
        monkeypatch.setattr(
            "redress.models.examples.MAX_ROWS_PER_SHARD", rows_per_shard
        )
        linear_model = softmax.fit_with_early_stopping(
            train_df, validation_df, "narrative", "product", epochs=1
        ).model
        tree_model = candidate.fit(
            train_df, "narrative", "product", linear_model.vocabulary
        )
        fitted_params.append(
            [linear_model.weights, linear_model.bias, *tree_model.stages[-1]]
        )
    assert fitted_params[0][0].any() and all(map(np.array_equal, *fitted_params))


def test_naive_bayes_weights_support_high_cardinality_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("redress.models.naive_bayes.MAX_CLASSES", 10)
    base_row = {
        "feature_timestamp": datetime(2019, 1, 1),
        "complaint_english": "late fee",
    }
    rows = [{**base_row, "entity_id": n, "product": f"p{n}"} for n in range(1_250)]
    make_table_df(spark, "labeled_complaints", rows).write.parquet(
        f"{tmp_path}/labeled_complaints.parquet"
    )
    weights_pdf = modeling.naive_bayes_weights(spark, str(tmp_path)).toPandas()
    assert len(weights_pdf) == 2_500
    np.testing.assert_allclose(
        weights_pdf[["log_likelihood", "log_prior"]], [np.log([0.5, 0.0008])] * 2_500
    )


def test_fairness_constraint_applies_to_single_row_slice(spark):
    single_row_df = make_df(
        spark, EXAMPLE_DDL, [(999, "EN", TOPICS["cards"] + " lien", "rare")]
    )
    constraint = fair.FairnessConstraint(
        ("label",), plain_epochs=1, constrained_epochs=2
    )
    result = fair.fit_with_fairness_constraint(
        examples(spark).union(single_row_df),
        examples(spark),
        "narrative",
        "label",
        constraint,
    )
    before, after = (
        m.predict(single_row_df, "narrative", "guess").first()
        for m in (result.unconstrained, result.constrained)
    )
    assert (before.guess, after.guess) == ("cards", "rare") and (
        "label",
        "rare",
    ) in result.slice_weights


def test_sharded_training_beats_baseline_in_both_languages(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr("redress.models.examples.MIN_ROWS_PER_SHARD", 200)
    rows = modeling.bilingual_classifier(spark, medium_dir).collect()
    assert all(0.2 <= row.probability <= 1 for row in rows)
    for lang in ("EN", "HI"):
        pairs = [
            (row.department, row.predicted_department)
            for row in rows
            if row.lang == lang
        ]
        assert accuracy_gain_over_baseline(pairs) >= 0.15


def test_saved_models_beat_baseline_on_raw_export(spark, medium_dir):
    catalog_labels = {row["label"] for row in read_records(medium_dir, "label_catalog")}
    scored_df = modeling.score_with_saved_models(spark, medium_dir).where("has_text")
    ground_truth_df = curation.standardize_labels(spark, medium_dir).where(
        "complaint_id > 0"
    )
    rows = scored_df.join(ground_truth_df, "complaint_id").collect()
    for target in ("product", "department"):
        pairs = [
            (row[target], row[f"predicted_{target}"])
            for row in rows
            if row[target] in catalog_labels
        ]
        assert accuracy_gain_over_baseline(pairs) >= 0.15


def test_fairness_constraint_improves_worst_slice_with_minimal_accuracy_loss(
    spark, large_dir
):
    slices_pdf = modeling.fairness_constrained_training(spark, large_dir).toPandas()
    for _, group in slices_pdf.groupby("target"):
        by_language = group[group.slice_column == "lang"]
        assert set(group.slice_column) == {"product", "department", "lang"}
        assert group.constrained_accuracy.min() > group.unconstrained_accuracy.min()
        assert (
            by_language.constrained_accuracy > by_language.unconstrained_accuracy - 0.02
        ).all()


def test_language_detector_is_accurate_on_held_out_documents(spark, odd_dir):
    texts = {row["doc_id"]: row["text"] for row in read_records(odd_dir, "documents")}
    rows = modeling.learn_language_id(spark, odd_dir).collect()
    long_docs = [
        row for row in rows if row.lang and len((texts[row.doc_id] or "").split()) >= 50
    ]
    assert len(rows) == len(texts)
    assert (
        np.mean([row.predicted_lang == row.lang.upper() for row in long_docs]) >= 0.85
    )
    assert {row.predicted_lang for row in rows if texts[row.doc_id] is None} == {None}


def test_held_out_language_detector_avoids_label_leakage(spark, tmp_path):
    rows = [(f"die straße {n}", "de") for n in range(10, 30)] + [
        ("solo parola", "it")
    ] * 2
    docs_df = make_df(spark, "text string, lang string", rows)
    detector, held_out_detector = language_id.fit_language_detectors(
        docs_df, "text", "lang"
    )
    assert "IT" not in collect_column(
        held_out_detector.tag(docs_df, "text"), "predicted_lang"
    )

    detector.save(spark, str(tmp_path))
    inference_df = make_df(
        spark, "complaint string", [("PAROLA",), ("STRASSE",), ("unheard",), (None,)]
    )
    tagged_df = language_id.LanguageDetector.load(spark, str(tmp_path)).tag(
        inference_df, "complaint"
    )
    assert collect_column(tagged_df, "predicted_lang") == ["IT", "DE", None, None]


def test_learned_language_filter_mostly_agrees_with_rule_based_filter(spark, large_dir):
    pdf = curation.screen_with_learned_language(spark, large_dir).toPandas()
    assert not pdf.duplicated(["source", "record_id"]).any()
    assert pdf.kept.equals(pdf.passes_other_rules & pdf.lang.isin(["EN", "HI"]))
    groups = [
        g
        for g in pdf[pdf.passes_other_rules].groupby(["source", "rule_lang"])
        if len(g[1]) >= 20
    ]
    assert len(groups) >= 6
    for (source, rule_lang), group in groups:
        if rule_lang in ("EN", "HI"):
            assert (group.lang == rule_lang).mean() >= 0.95, (source, rule_lang)
        else:
            assert group.kept.mean() <= 0.15, (source, rule_lang)


def test_export_keywords_reads_and_writes_csv(spark, odd_dir, tmp_path):
    write_csv(
        read_table(spark, odd_dir, "labeled_complaints"), f"{tmp_path}/labeled.csv"
    )
    lexicon = Lexicon(read_table(spark, odd_dir, "lexicon"))
    keywords_df = keywords.export_keywords(
        spark, f"{tmp_path}/labeled.csv", f"{tmp_path}/out", lexicon
    )
    assert_matches_sql(keywords_df, odd_dir, modeling_sql.LABEL_KEYWORDS)

    exported_scores = collect_column(
        read_csv(spark, f"{tmp_path}/out/department"), "importance_score"
    )
    unrounded_scores = collect_column(
        keywords_df.where("target = 'department'"), "importance_score"
    )
    assert sorted(exported_scores) == sorted(
        round(score, 4) for score in unrounded_scores
    )
