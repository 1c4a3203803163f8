"""Language detection based on script and stop words."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.core import is_true, let
from redress.functions.text import is_mostly_devanagari, extract_letter_words
from redress.operators.lexicon import Lexicon

ENGLISH = "EN"
HINDI = "HI"
SUPPORTED_LANGUAGES = (ENGLISH, HINDI)


class Detector(Protocol):
    """A trained language detection model."""

    def tag(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add each row's upper-case language code, or null, as ``output_col``."""


# Language is identified either by a lexicon's stop words or by a trained detector.
LanguageIdentifier = Lexicon | Detector


def is_supported(lang: Column) -> Column:
    """Return whether complaints in this language can be routed; false for null."""
    return is_true(lang.isin(*SUPPORTED_LANGUAGES))


def detect_language_by_script(text: Column) -> Column:
    """Return Hindi for mostly Devanagari text, null for null input and English otherwise."""
    return F.when(is_mostly_devanagari(text), HINDI).when(text.isNotNull(), ENGLISH)


def with_language(
    df: DataFrame, text: Column, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``lang``: Hindi for mostly Devanagari text, else the language with the most stop words.

    Ties are broken alphabetically, and text with no stop word matches gets null. If ``identifier``
    is a ``Detector``, it is used instead of all of these rules.
    """
    if not isinstance(identifier, Lexicon):
        return identifier.tag(df, text, "lang")

    def get_most_frequent(langs: Column) -> Column:
        def sort_key(lang: Column) -> Column:
            return F.struct(F.size(F.array_remove(langs, lang)), lang.alias("lang"))

        return F.array_min(F.transform(F.array_distinct(langs), sort_key))["lang"]

    with_matches = identifier.stop_words().with_hits(
        df, extract_letter_words(text), "_stop_words"
    )
    stop_word_lang = let(F.flatten("_stop_words.langs"), get_most_frequent)
    lang = F.when(is_mostly_devanagari(text), HINDI).otherwise(stop_word_lang)
    return with_matches.withColumn("lang", lang).drop("_stop_words")
