"""Tests for rank-order language identification against a reference implementation and held-out documents."""

import zlib
from collections import Counter

import pytest
import regex

from redress.llm.language_id import (
    filter_by_language_score,
    learn_profiles,
    predict_language,
)
from redress.llm.queries import identify_languages
from tests.helpers import collect_column, make_df, read_records
from tests.llm.corpus import make_documents_df, with_conflicting_columns

LABELLED_DDL = "doc_id long, text string, lang string"
SENTENCES = {
    "de": "Der Hund und die Katze schlafen nicht, weil die Straße über den Fluss führt.",
    "en": "The dog and the cat are sleeping, while the other one thinks of the river.",
    "hi": "कुत्ता और बिल्ली सो रहे हैं, और नदी के पास कोई नहीं है।",
}


def reference_ngram_profile(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_profiles_and_distances_match_reference(spark, small_dir):
    docs = read_records(small_dir, "documents")[:80]
    rows = [(n, doc["text"], doc["lang"]) for n, doc in enumerate(docs)] + [
        (80, SENTENCES["hi"], "hi")
    ]
    expected = {
        lang: reference_ngram_profile(
            " ".join(text for _, text, label in rows if label == lang), 150
        )
        for lang in {row[2] for row in rows}
    }
    labelled_df = make_df(spark, LABELLED_DDL, rows)
    profiles = learn_profiles(labelled_df, size=150)
    assert profiles.ranked == expected

    for prediction in predict_language(labelled_df, profiles).collect():
        doc_profile = reference_ngram_profile(rows[prediction.doc_id][1], 150)
        distance, lang = min(
            (
                sum(
                    abs(n - lang_profile.index(g)) if g in lang_profile else 150
                    for n, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in expected.items()
        )
        assert prediction[1:] == (
            lang,
            pytest.approx(1 - distance / (150 * len(doc_profile))),
        )


def test_accuracy_on_held_out_documents(spark, large_dir):
    docs = {row["doc_id"]: row for row in read_records(large_dir, "documents")}
    rows = identify_languages(spark, large_dir).collect()
    assert len(rows) == len(docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_handles_edge_case_rows(spark):
    training_rows = [(0, text, lang) for lang, text in SENTENCES.items()] * 2
    training_rows += [
        (0, SENTENCES["en"], "en2"),
        (0, None, "xx"),
        (0, "42", "yy"),
        (0, "unlabelled", None),
    ]
    profiles = learn_profiles(
        with_conflicting_columns(make_df(spark, LABELLED_DDL, training_rows))
    )
    assert list(profiles.ranked) == ["de", "en", "en2", "hi"]

    mostly_hindi = SENTENCES["en"] * 2_000 + SENTENCES["hi"] * 40_000
    texts = [None, "", "12 ²!", "́", "ΩΨ", SENTENCES["en"].upper(), mostly_hindi]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    predictions = predict_language(docs_df, profiles).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 4 + ["de", "en", "hi"]
    assert [row.score for row in predictions[:6]] == [0, 0, 0, 0, 0, 1]
    filtered_df = filter_by_language_score(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns and sorted(
        collect_column(filtered_df, "doc_id")
    ) == [5, 6]


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_words(spark):
    empty_df = make_df(spark, LABELLED_DDL, [])
    docs_df = make_documents_df(spark, ["words", "42"])
    profiles = learn_profiles(empty_df)
    assert predict_language(empty_df, profiles).collect() == []
    assert collect_column(predict_language(docs_df, profiles), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_column(filter_by_language_score(docs_df, profiles), "text") == [
        "words"
    ]
