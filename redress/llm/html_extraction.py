"""Extract articles from web pages by inferring each host's template.

Based on the equivalence classes of Arasu and Garcia-Molina (2003). A token is an element or text at
a given DOM path, and its occurrence vector holds its count on each of the host's pages. Tokens with
the same vector form a class. Large, frequent classes with a consistent order on every page belong
to the template; they are nested, and the remaining text in their slots is page content.

Vectors are represented by an aggregate hash and never materialized, so a host of any size needs
only a regular aggregation and the raw pages are not shuffled.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from redress.functions.core import call_once
from redress.llm.kernels.markup import parse_page, child_role
from redress.llm.kernels.templates import (
    ROOT,
    Template,
    Token,
    extract_main_text,
    build_template,
    extract_tokens,
)
from redress.llm.tables import store, text_or_empty
from redress.operators.partitioning import skew_aware_join, repartition_if_small
from redress.sources.workspace import checkpoint

_TOKEN = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "tag": pa.string(),
        "position": pa.int32(),
        "count": pa.int32(),
        "prose": pa.int64(),
    }
)
_PAGE = pa.struct({"page": pa.int64(), "tokens": pa.list_(_TOKEN)})
_TEMPLATE = pa.struct(dict.fromkeys(Template._fields, pa.list_(pa.int64())))


@dataclass(frozen=True)
class ClassRule:
    """Minimum support for a frequent class: both ``min_pages`` and ``min_share`` of a host's pages."""

    min_pages: int = 4
    min_share: float = 0.1


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL (scheme optional), or null if it has none."""
    host = F.regexp_extract(F.trim(url), r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def infer_templates(
    pages: DataFrame,
    rule: ClassRule = ClassRule(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return ``n_pages`` and the ``template`` inferred from all pages for each ``host`` with enough.

    Pages are deduplicated on their non-boilerplate text, and pages without such text are excluded.
    """

    @F.arrow_udf(from_arrow_type(_TEMPLATE))
    def build_templates(host_tokens: pa.Array) -> pa.Array:
        templates = [
            build_template([Token(**token) for token in tokens.as_py()])
            for tokens in host_tokens
        ]
        return pa.array([template._asdict() for template in templates], _TEMPLATE)

    occurrences = _distinct_pages(pages, url, html).select(
        "host", "page", F.inline("tokens")
    )
    tokens = checkpoint(_frequent_tokens(occurrences, rule))
    valid_tokens = tokens.join(
        _ordered_classes(occurrences, tokens), ["host", "vector"], "left_semi"
    )
    # A host's frequent token count is bounded by its mean tokens per page divided by ``min_share``.
    hosts = valid_tokens.groupBy("host").agg(
        F.max("support").alias("n_pages"),
        F.collect_list(F.struct(*Token._fields)).alias("tokens"),
    )
    return checkpoint(
        hosts.select("host", "n_pages", build_templates("tokens").alias("template"))
    )


def extract_articles(
    pages: DataFrame,
    templates: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's ``key``, ``url`` and main ``text`` (blocks in order, joined by blank lines).

    ``templates`` are inferred from the pages if not provided. Markup labeled as a menu, ad, comment
    or similar is always excluded. Pages with no host, or whose host has too few pages, fall back to
    extraction from their own structure. Null or empty HTML yields empty text. There is one output
    row per input row, including null or duplicate keys. Other columns are ignored, and empty input
    yields empty output.
    """
    if templates is None:
        templates = infer_templates(pages, url=url, html=html)

    @F.arrow_udf("string")
    def extract(sources: pa.Array, page_templates: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(
                *parse_page(source.as_py()),
                Template(**t.as_py()) if t.is_valid else None
            )
            for source, t in zip(sources, page_templates)
        ]
        return pa.array(texts, pa.string())

    df = repartition_if_small(
        pages.select(pages[key], pages[url], pages[html]).toDF("key", "url", "html")
    )
    df = df.withColumn("host", extract_host("url"))
    return skew_aware_join(df, templates, ["host"], "n_pages", "left").select(
        F.col("key").alias(key),
        F.col("url").alias(url),
        call_once(extract, text_or_empty("html"), "template").alias("text"),
    )


def _distinct_pages(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Return the ``tokens`` for each distinct ``host`` and ``page`` (a hash of the page's text)."""

    @F.arrow_udf(from_arrow_type(_PAGE))
    def tokenize(sources: pa.Array) -> pa.Array:
        def tokenize_page(source: pa.Scalar) -> tuple | None:
            elements, blocks = parse_page(source.as_py())
            content = "\n".join(
                block.text for block in blocks if not block.element.is_chrome
            )
            tokens = [
                token[: _TOKEN.num_fields] for token in extract_tokens(elements, blocks)
            ]
            return (child_role(ROOT, content), tokens) if content else None

        starts = range(0, len(sources), 500)
        return pa.concat_arrays(
            [
                pa.array([*map(tokenize_page, sources[i : i + 500])], _PAGE)
                for i in starts
            ]
        )

    with_host = pages.select(
        extract_host(pages[url]).alias("host"), pages[html].alias("html")
    ).dropna()
    tokenized = repartition_if_small(with_host).select(
        "host", call_once(tokenize, "html").alias("described")
    )
    per_page = (
        tokenized.select("host", "described.*")
        .where("page IS NOT NULL")
        .groupBy("host", "page")
    )
    return store(per_page.agg(F.min("tokens").alias("tokens")), "page-tokens")


def _frequent_tokens(occurrences: DataFrame, rule: ClassRule) -> DataFrame:
    """Return the ``vector``, ``support`` (page count) and totals per ``host`` and frequent ``token``."""
    token_stats = occurrences.groupBy("host", "token", "parent", "tag").agg(
        F.bit_xor(F.xxhash64("page", "count")).alias("vector"),
        F.count("*").alias("support"),
        F.min("position").alias("position"),
        F.sum("count").alias("count"),
        F.sum("prose").alias("prose"),
        (F.min("count") < F.max("count")).alias("repeats"),
    )
    candidates = checkpoint(token_stats.where(F.col("support") >= rule.min_pages))
    page_counts = candidates.where(F.col("token") == ROOT).select(
        "host", F.col("support").alias("n_pages")
    )
    with_page_counts = skew_aware_join(candidates, page_counts, ["host"], "n_pages")
    return with_page_counts.where(F.col("support") >= rule.min_share * F.col("n_pages"))


def _ordered_classes(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return classes that contain markup and whose tokens first occur in the same order on each page."""
    classes = tokens.select("host", "token", "vector", "support")
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", "token")))[
        "token"
    ]
    return (
        skew_aware_join(occurrences, classes, ["host", "token"], "support")
        .groupBy("host", "vector", "page")
        .agg(
            F.xxhash64(ordered_tokens).alias("order"),
            F.count("tag").alias("n_elements"),
        )
        .where("n_elements > 0")
        .groupBy("host", "vector")
        .agg((F.min("order") == F.max("order")).alias("is_ordered"))
        .where("is_ordered")
    )
