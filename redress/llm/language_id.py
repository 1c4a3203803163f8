"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a language or a document, most frequent first.
A document's distance from a language is the sum of its n-grams' rank differences between the two
profiles (the out-of-place measure).
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.core import call_once
from redress.llm.kernels.arrays import chunk_slices, concat_ranges
from redress.llm.kernels.letter_grams import (
    count_ngrams,
    to_code_points,
    encode_ngram,
    to_text,
)
from redress.llm.kernels.memory import releasing
from redress.llm.tables import unnest_columns, nest_columns
from redress.operators.partitioning import collect_bounded, repartition_if_small

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Exceeds the number of languages in the world, so more labels mean the wrong column was passed.
MAX_LANGUAGES = 10_000
# This rejects little besides unknown scripts; ``learn_thresholds`` gives stricter thresholds.
MIN_SCORE = 0.15
# A text's score must be closer to the median for its language and length than to zero.
MEDIAN_SCORE_RATIO = 0.5
_LENGTH_CLASSES = 32

# Minimum score per language and text length bucket (1, 2 to 3, 4 to 7, ... characters).
Thresholds = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Profiles:
    """Up to ``size`` n-grams per language in rank order, as plain data that can be saved as JSON."""

    ranked: Mapping[str, Sequence[str]]
    size: int = PROFILE_SIZE


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, text: str = "text", lang: str = "lang"
) -> Profiles:
    """Rank each language's n-grams by frequency over all full texts; the smaller n-gram wins ties.

    Rows with no language or no letters are skipped, duplicate rows count each time, and other columns
    are ignored. Empty input yields no profiles.
    """

    @releasing
    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in chunk_slices(texts):
                    ngrams, counts = count_ngrams(to_code_points(texts[chunk])[0])
                    languages = pa.repeat(language.as_py(), len(ngrams))
                    yield pa.record_batch(
                        {"lang": languages, "gram": ngrams, "n": counts}
                    )

    labelled_df = docs.select(
        docs[lang].cast("string").alias("lang"), docs[text].alias("text")
    )
    counts_df = repartition_if_small(labelled_df.dropna()).mapInArrow(
        count_batch_ngrams, "lang string, gram long, n long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles_df = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
    )
    profile_rows = sorted(collect_bounded(profiles_df, MAX_LANGUAGES, "languages"))
    return Profiles(
        {language: [*map(to_text, ngrams)] for language, ngrams in profile_rows}, size
    )


def detect_language(text: Column | str, profiles: Profiles) -> Column:
    """Return the closest ``lang`` for the full text and a ``score`` of 1 - distance / max distance.

    Ties go to the first language by name. The language is ``und``, with score 0, if the text is null
    or has no letters, or if there are no profiles.
    """
    names = [*sorted(profiles.ranked), UNDETERMINED]
    size = profiles.size
    entries = sorted(
        (encode_ngram(ngram), language_id, rank)
        for language_id, name in enumerate(names[:-1])
        for rank, ngram in enumerate(profiles.ranked[name])
    )
    known_ngrams, language_ids, ranks = (
        np.array(entries, np.int64).reshape(-1, 3).T.copy()
    )

    def find_closest_language(code_points: np.ndarray) -> tuple[int, float]:
        ngrams, counts = count_ngrams(code_points)
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        starts = np.searchsorted(known_ngrams, profile)
        n_entries = np.searchsorted(known_ngrams, profile, "right") - starts
        match_idx = concat_ranges(starts, n_entries)
        rank_diffs = abs(
            ranks[match_idx] - np.repeat(np.arange(len(profile)), n_entries)
        )
        # An n-gram missing from a language's profile gets the maximum penalty, the profile size.
        similarities = np.bincount(
            language_ids[match_idx], size - rank_diffs, minlength=1
        )
        return similarities.argmax(), similarities.max() / (size * len(profile))

    @F.arrow_udf("lang string, score double")
    def detect_language_udf(texts: pa.Array) -> pa.Array:
        predicted_ids = np.full(len(texts), len(names) - 1)
        scores = np.zeros(len(texts))
        for chunk in chunk_slices(texts) if len(known_ngrams) else ():
            code_points, offsets, has_letter = to_code_points(texts[chunk])
            for row in has_letter.nonzero()[0].tolist():
                prediction = find_closest_language(
                    code_points[offsets[row] : offsets[row + 1] + 1]
                )
                predicted_ids[chunk][row], scores[chunk][row] = prediction
        return pa.StructArray.from_arrays(
            [pa.array(names).take(predicted_ids), scores], ["lang", "score"]
        )

    return call_once(detect_language_udf, text)


def predict_language(
    docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``key`` with the ``lang_pred`` and ``score`` of ``detect_language`` on its text.

    Null and duplicate keys pass through, other columns are ignored, and empty input yields no rows.
    """
    texts_df = repartition_if_small(
        docs.select(docs[key].alias("key"), docs[text].alias("text"))
    )
    scored_df = texts_df.select(
        "key", detect_language("text", profiles).alias("verdict")
    )
    return scored_df.select("key", "verdict.*").toDF(key, "lang_pred", "score")


def learn_thresholds(
    docs: DataFrame, profiles: Profiles, text: str = "text", lang: str = "lang"
) -> Thresholds:
    """Learn score thresholds from all texts whose predicted language matches their label.

    Thresholds are based on the median, which is robust to a minority of low-quality labelled texts.
    An empty length bucket uses the nearest non-empty one. No threshold is below ``MIN_SCORE``.
    """
    labelled_df = docs.select(
        docs[lang].cast("string").alias("label"), docs[text].alias("text")
    )
    scored_df = repartition_if_small(labelled_df.dropna()).select(
        "label",
        _length_class("text").alias("length"),
        detect_language("text", profiles).alias("verdict"),
    )
    # Rounding limits the number of distinct scores that the median aggregation must buffer.
    medians_df = (
        scored_df.filter(F.col("verdict.lang") == F.col("label"))
        .groupBy("label", "length")
        .agg(F.median(F.round("verdict.score", 3)))
    )
    medians = {language: {} for language in profiles.ranked}
    for label, length, median in collect_bounded(
        medians_df, MAX_LANGUAGES * _LENGTH_CLASSES, "scores"
    ):
        medians[label][length] = median

    def compute_threshold(bucket_medians: Mapping[int, float], length: int) -> float:
        nearest = min(
            bucket_medians,
            key=lambda b: (abs(b - length), bucket_medians[b]),
            default=None,
        )
        return max(MIN_SCORE, MEDIAN_SCORE_RATIO * bucket_medians.get(nearest, 0))

    return {
        name: [compute_threshold(medians[name], n) for n in range(_LENGTH_CLASSES)]
        for name in medians
    }


def _length_class(text: Column | str) -> Column:
    return F.length(F.bin(F.length(text))) - 1


def filter_by_language_score(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float | Thresholds = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and scores at least ``min_score``.

    ``min_score`` is a global threshold or the result of ``learn_thresholds`` for the same profiles.
    With no profiles, texts cannot be scored, so every text containing a letter is kept.
    """
    if not profiles.ranked:
        return docs.filter(docs[text].rlike(r"\p{L}"))
    df = repartition_if_small(docs)
    scored_df = nest_columns(
        df, verdict=detect_language(df[text], profiles), length=_length_class(df[text])
    )
    score = F.col("verdict.score")
    lang = F.col("verdict.lang")
    if isinstance(min_score, Mapping):
        threshold_map = F.from_json(
            F.lit(json.dumps(dict(min_score))), "map<string, array<double>>"
        )
        min_score = F.get(F.try_element_at(threshold_map, lang), "length")
    return unnest_columns(
        scored_df.filter((lang != UNDETERMINED) & (score >= min_score))
    )
