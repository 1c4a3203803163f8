"""Word lists and term matching for tokenized text."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from redress.functions.core import to_sql_literals
from redress.operators.partitioning import skew_aware_join
from redress.sources.workspace import checkpoint

MAX_INLINE_TERMS = 50_000

_EMPTY_MATCHES_SQL = (
    "CAST(array() AS array<struct<term: string, langs: array<string>>>)"
)


class WordList:
    """A lookup table of ``term`` and ``lang``; a term may belong to several languages.

    Lists of up to ``MAX_INLINE_TERMS`` entries are inlined into the query plan as a hash set to
    avoid a shuffle. Larger lists stay distributed and are joined.
    """

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries.select("term", "lang").filter(F.col("term") != "")

    def with_hits(self, df: DataFrame, words: Column, name: str) -> DataFrame:
        """Add an array column with one ``(term, langs)`` struct per matching token in ``words``."""
        df = df.withColumn("_words", words)
        if self._inline_hits is None:
            return self._join_hits(df, name)
        return df.withColumn(name, self._inline_hits).drop("_words")

    @cached_property
    def _inline_hits(self) -> Column | None:
        entries = self.entries.take(MAX_INLINE_TERMS + 1)
        if len(entries) > MAX_INLINE_TERMS:
            return None
        return F.expr(_build_matches_sql(entries) if entries else _EMPTY_MATCHES_SQL)

    def _join_hits(self, df: DataFrame, name: str) -> DataFrame:
        indexed = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
        tokens = indexed.select("_row", F.explode("_words").alias("term"))
        term_langs = self.entries.groupBy("term").agg(
            F.collect_set("lang").alias("langs")
        )
        # Keep unmatched words for skew handling, since the most frequent are the hottest join keys.
        term_counts = checkpoint(
            tokens.groupBy("term").count().join(term_langs, "term", "left")
        )
        term_match = F.when(F.col("langs").isNotNull(), F.struct("term", "langs"))
        matches = (
            skew_aware_join(tokens, term_counts, ["term"], "count")
            .groupBy("_row")
            .agg(F.collect_list(term_match).alias(name))
        )
        joined = indexed.drop("_words").join(matches, "_row", "left")
        return joined.withColumn(
            name, F.coalesce(name, F.expr(_EMPTY_MATCHES_SQL))
        ).drop("_row")


def _build_matches_sql(entries: Sequence[Row]) -> str:
    """Build SQL to match the entries against ``_words``; Spark turns IN lists into hash sets."""
    langs_by_term = defaultdict(set)
    terms_by_langs = defaultdict(list)
    for term, lang in entries:
        langs_by_term[term].add(lang)
    for term, langs in langs_by_term.items():
        terms_by_langs[f"array({to_sql_literals(sorted(langs))})"].append(term)

    *groups, (default_langs, _) = sorted(
        terms_by_langs.items(), key=lambda group: -len(group[1])
    )
    branches = [
        f"if(word IN ({to_sql_literals(terms)}), {langs}, NULL)"
        for langs, terms in groups
    ]
    match_sql = f"named_struct('term', word, 'langs', coalesce({', '.join([*branches, default_langs])}))"
    filter_sql = f"filter(coalesce(_words, array()), word -> word IN ({to_sql_literals(langs_by_term)}))"
    return f"transform({filter_sql}, word -> {match_sql})"


class Lexicon:
    """The ``lexicon`` table: stop words and abusive words by language."""

    def __init__(self, table: DataFrame) -> None:
        self._table = table
        self._lists: dict[tuple[str, str | None], WordList] = {}

    def stop_words(self, lang: str | None = None) -> WordList:
        """Return the stop words for ``lang``, or for all languages by default."""
        return self._list("stop", lang)

    def abusive_words(self, lang: str) -> WordList:
        """Return the abusive words for ``lang``."""
        return self._list("abuse", lang)

    def _list(self, kind: str, lang: str | None) -> WordList:
        if (kind, lang) not in self._lists:
            entries = self._table.filter(F.col("kind") == kind)
            if lang is not None:
                entries = entries.filter(F.col("lang") == lang)
            self._lists[kind, lang] = WordList(entries)
        return self._lists[kind, lang]
