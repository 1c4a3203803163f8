"""Tests for template inference and article extraction on synthetic sites with known articles."""

import html
import random
import re

import pytest

from redress.llm import queries
from redress.llm.html_extraction import infer_templates, extract_articles
from tests.helpers import assert_same_rows, collect_column, make_df, read_records
from tests.llm.corpus import generate_random_words, with_conflicting_columns

PAGE_DDL = "page_id long, url string, html string"


def prose(rng: random.Random, n_words: int = 30) -> str:
    return " ".join(generate_random_words(rng, n_words))


def make_page_without_hints(rng: random.Random, blocks: list[str]) -> str:
    """Build a page with no semantic tags or class names; its random comments are often the longest part."""
    comments = "".join(
        f'<div class="k7"><div class="k8">{prose(rng, 2)}</div><p>{prose(rng, 60)}</p></div>'
        for _ in range(rng.randint(0, 6))
    )
    cookie_notice = '<div class="k9">We store small files on your device.</div>' * (
        rng.random() < 0.5
    )
    return (
        f'<body><div class="k1"><a href="/">{prose(rng, 1)}</a></div><div class="k2">'
        f'<div class="k3"><h1>{blocks[0]}</h1>{cookie_notice}<p>{"<p>".join(blocks[1:])}'
        f'<p>Tell your friends about us.</div><div class="k4"><p>{prose(rng, 25)}</div></div>'
        f'<div class="k6">{comments}</div><div class="k5">Printed in our basement.</div>'
    )


def extract_article_texts(
    spark, pages: list[tuple[str | None, str | None]]
) -> list[str]:
    pages_df = make_df(spark, PAGE_DDL, [(n, *page) for n, page in enumerate(pages)])
    return collect_column(extract_articles(pages_df).orderBy("page_id"), "text")


def test_template_removes_boilerplate_without_markup_hints(spark, any_limits):
    rng = random.Random(0)
    articles = [[prose(rng) for _ in range(rng.randint(2, 7))] for _ in range(30)]
    # A line quoted by half the articles, a very short article and a heavily duplicated one are not boilerplate.
    articles = [
        blocks + ["An often quoted line."] * (n % 2)
        for n, blocks in enumerate(articles)
    ]
    articles += [["Short", "Very short."]] + [articles[0]] * 15
    pages = [
        (f"https://Site.example/{n}", make_page_without_hints(rng, a))
        for n, a in enumerate(articles)
    ]
    assert extract_article_texts(spark, pages) == [
        "\n\n".join(blocks) for blocks in articles
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a><h1>{0}</h1><p>{1}<div class=b><p>{2}<p>{3}</div></div><div class=c>{4}</div>",
        "<form><h1>{0}</h1><div class=part><p>{1}</div><div class=c>{4}</div><div class=part><p>{2}<p>{3}",
        "<table><tr><td><a>{4}</a><td><h1>{0}</h1>{1}<br><br>{2}<br> <br>{3}<td>{4}</table>",
        "<div><p>{4}</div><div><h1>{0}</h1><div>{1}</div><div>{2}</div><div>{3}</div></div>",
        "<main><h1>{0}</h1><div class=lead><p>{1}</div><div class=body><p>{2}<p>{3}</div></main><p>{4}",
        "<div class=a><div class=t><h1>{0}</h1></div><div class=b><p>{1}<p>{2}</div>"
        "<section><p>{3}</section><div class=r><p>{4}</div><div class=r><p>{4}</div></div>",
        "<div class=a><h1>{0}</h1><div class=l>{1}</div><div class=b><p>{2}<p>{3}</div></div>{4}",
    ],
    ids=[
        "headline outside",
        "two parts",
        "table",
        "nameless",
        "lead",
        "ending",
        "bare lead",
    ],
)
def test_extracts_articles_from_varied_layouts(spark, layout):
    rng = random.Random(2)
    articles = [[prose(rng, 4), *(prose(rng) for _ in range(3))] for _ in range(5)]
    pages = [
        ("http://site/", layout.format(*blocks, prose(rng, 12))) for blocks in articles
    ]
    assert extract_article_texts(spark, pages) == [
        "\n\n".join(blocks) for blocks in articles
    ]


def test_template_excludes_classes_with_inconsistent_order(spark):
    rng, rows = random.Random(1), []
    for host, step in (("steady", 0), ("shuffled", 2)):
        for n in range(6):
            parts = [
                f'<div class="a"><p>{prose(rng)}</div>',
                '<div class="b">Fixed</div>',
            ]
            rows.append(
                (len(rows), f"http://{host}/", "".join(parts[:: 1 - step * (n % 2)]))
            )
    templates = infer_templates(make_df(spark, PAGE_DDL, rows)).collect()
    assert [(t.host, t.n_pages, len(t.template.fixed)) for t in templates] == [
        ("steady", 6, 1)
    ]


def test_single_page_falls_back_to_markup_heuristics(spark):
    page = """<!DOCTYPE html><title>t</title><style>p{}</style><script>x="</p>"</script>
        <form id=page><div class="has-sidebar"><header>Site</header><nav><a>Home</a></nav>
        <main><article><header><h1>Fish &amp; chips</h1></header><!-- <p>unseen -->
        <p title="a > b">One\n\t<b>bo</b>ld&nbsp;&lt;p&gt; &#233;<br>line <a href=x>link</a>
        <div class="ad-slot">Buy</div><ul><li>first<li>second</ul><ul class=x><li><a>Next</a></ul>
        <p hidden>no<p>1 < 2<br><br>Last<button>Like</button>
        <section id="comments"><p>A made-up reader comment</section></article></main>
        <aside><p>More</aside><form><p>Sign up</form><footer>Legal</footer></div></form>"""
    blocks = [
        "Fish & chips",
        "One bold <p> é line link",
        "first",
        "second",
        "1 < 2",
        "Last",
    ]
    assert (
        extract_article_texts(spark, [("http://one.example", page), (None, page)])
        == ["\n\n".join(blocks)] * 2
    )


def test_extracts_exact_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page in read_records(medium_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.extract_articles(spark, medium_dir).collect(), expected)


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("bare text", "bare text"),
    ]
    cases += [("<div>" * 20_000 + "deep", "deep"), ("<p>cut" + "<a" * 100_000, "cut")]
    cases += [
        ("<p>long" * 50_000, "\n\n".join(["long"] * 50_000)),
        ("&#" + "9" * 5_000, "�"),
    ]
    cases += [("<p>The same page.", "The same page.")] * 5
    rows = [(n % 2 or None, "not a url", source) for n, (source, _) in enumerate(cases)]
    actual = extract_articles(
        with_conflicting_columns(make_df(spark, PAGE_DDL, rows))
    ).collect()
    assert_same_rows(actual, [(*row[:2], text) for row, (_, text) in zip(rows, cases)])
    assert extract_article_texts(spark, []) == []
