"""Tests for main-text extraction on synthetic pages with known content."""

import html
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formtally.llm import main_text, queries
from formtally.llm.html_tokens import parse_page
from formtally.llm.main_text import (
    WORDS,
    TokenWeights,
    best_region,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from formtally.llm.queries import page_main_text
from tests.llm.corpora import words

LONG_TEXT = " ".join(["chatter"] * 80)
ARTICLE_TEXT = "The story has quite a few words in it, as stories do."
MENU_HTML = f"<ul>{'<li><a href=/>Another page</a></li>' * 8}</ul>"

PAGE_CASES = {
    None: "",
    "": "",
    "<nav><a href=/>Home</a></nav><footer>Legal</footer>": "",
    "plain  text,\n1 < 2": "plain text, 1 < 2",
    "<article><h1>A &amp; B</h1><p><b>un<i>clo</i>sed<br>line<p>x&nbsp;&#233;</article>tail": (
        "A & B\n\nunclosed line\n\nx é"
    ),
    '<ARTICLE><script>t="</article>"</script><p title="a>b">One<!-- <p>no -->.</P></ARTICLE>': (
        "One."
    ),
    f"<article><p>One.<div class='ad top'>{LONG_TEXT}</div><p>Two.<form>{LONG_TEXT}</form></article>": (
        "One.\n\nTwo."
    ),
    f"<article><p>Short.</article><section id=comments><article><p>{LONG_TEXT}</article></section>": (
        "Short."
    ),
    f"<header>Site</header><article><header><h1>Title</h1></header><p hidden>{LONG_TEXT}<p>Body": (
        "Title\n\nBody"
    ),
    "<main><ul><li>a<li class=promo>buy<li><a>b</a></ul><table><tr><td>c<td>d</table></main>": (
        "a\n\nb\n\nc\n\nd"
    ),
    "<form><div class=has-sidebar><article><p>Wrapped.</article><aside>More</aside></div></form>": (
        "Wrapped."
    ),
    f"<div><a>Home</a> <a>News</a></div><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div><div><a>Imprint</a></div>": (
        f"{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"
    ),
    f"<p>a &#{'9' * 5000}; &#{'0' * 5000}65;": "a \ufffd A",
    "<!--><svg><title/></svg><script src='a.js'/><article><p>Body.<!-- x --!> End.": "Body. End.",
    f"<div><p>{LONG_TEXT}</div><div role=main><p>Short.</div>": "Short.",
    f"<article><p id=p-5ad3>Body.<div class=cookieBanner>{LONG_TEXT}</div><div id=AD2>{LONG_TEXT}": "Body.",
    (
        "<div class='layout sidebar-right'><article class='post comments-open'><h1>Title</h1>"
        f"<p>Body.</article><div class=sidebar>{LONG_TEXT}</div></div>"
    ): "Title\n\nBody.",
    f"<div class=ad>{LONG_TEXT}<article><h1>Title</h1><p>Body.": "Title\n\nBody.",
    f"<main><h1>Title</h1><div class=related><article><h1>Other</h1>{LONG_TEXT}": "Title",
    f"<section id=comments><article><p>{LONG_TEXT}</article></section>": "",
    "<article>" + "<div><p>deep" * 5000: "\n\n".join(["deep"] * 5000),
    "<article><p>Cut <a href='" + "<!" * 5000: "Cut",
    "<article><h2 id=social-impact>Impact</h2><section id=related-work><p>Work.</section>": (
        "Impact\n\nWork."
    ),
    "<article><p>closed at <span class=share-price>12</span> today<span class=ad>Buy</span>": (
        "closed at 12 today"
    ),
    f"{MENU_HTML}<div class=content-sidebar-wrap><div><p>{ARTICLE_TEXT}</div><div class=sidebar>{LONG_TEXT}": ARTICLE_TEXT,
    f"<body><form>{MENU_HTML}<div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div><footer>{LONG_TEXT}</footer></form>": (
        f"{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"
    ),
    f"<main>{f'<p>{ARTICLE_TEXT}' * 30}</main><article>Read next: cats</article>": (
        "\n\n".join([ARTICLE_TEXT] * 30)
    ),
    f"<div>{f'<p>{ARTICLE_TEXT}' * 3}</div>{MENU_HTML}<article>Read next: cats</article>": (
        "\n\n".join([ARTICLE_TEXT] * 3)
    ),
    f"<article><p>{ARTICLE_TEXT}{MENU_HTML}</article>": ARTICLE_TEXT,
    f"<article><p>{ARTICLE_TEXT}<div id=ad-leaderboard>Buy</div><div id=related-posts>More</div>": ARTICLE_TEXT,
    f"<article><h1>Cats</h1></article><article><h1>Title</h1><p>{ARTICLE_TEXT}": f"Title\n\n{ARTICLE_TEXT}",
    f"<div><h1><a>Site</a></h1><div>Its motto</div><div><p>{ARTICLE_TEXT}</div></div>": ARTICLE_TEXT,
    f"<div><h1>Title</h1><div><p>{ARTICLE_TEXT}<div class=ad-wide>{MENU_HTML}{LONG_TEXT}</div><ul><li>End": (
        f"Title\n\n{ARTICLE_TEXT}\n\nEnd"
    ),
    f"<div>First of equals</div>{MENU_HTML}<div>Second of equals</div>": "First of equals",
}


def generate_unmarked_page(rng):
    """Return a page with no landmarks or class hints, its content offsets, and its main text."""

    def random_line(min_words, max_words):
        return " ".join(words(rng, rng.randint(min_words, max_words)))

    def random_links():
        return "".join(
            f"<li><span>{random_line(1, 4)}</span> <a>{random_line(1, 3)}</a>"
            for _ in range(5)
        )

    blocks = [
        random_line(3, 6),
        *(random_line(1, 40) for _ in range(rng.randint(2, 6))),
        random_line(20, 30),
    ]
    prefix = f"<html><body><div><ul>{random_links()}</ul></div><div>{random_line(3, 8)}</div><div>"
    content = "".join(
        f"<table><tr><td><em>{block}</em></td></tr></table>" for block in blocks
    )
    page = f"{prefix}{content}</div><div>{random_line(3, 8)}</div><ul>{random_links()}</ul></body></html>"
    return page, len(prefix), len(prefix + content), "\n\n".join(blocks)


def generate_mixed_layout_site(rng):
    """Yield ``(page_id, text, html)`` in three layouts. Every fifth page uses an article tag."""
    for page_id in range(150):
        page, start, end, text = generate_unmarked_page(rng)
        layouts = (
            "<table><tr><td>{}</table>",
            "<dl><dd><i>{}</i></dl>",
            "<section>{}</section>",
        )
        content = "".join(map(layouts[page_id % 3].format, text.split("\n\n")))
        content = content if page_id % 5 else f"<article>{content}</article>"
        yield page_id, text, page[:start] + content + page[end:]


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_best_region_finds_earliest_maximum_subarray(scores):
    totals = [
        sum(scores[a:b])
        for a in range(len(scores) + 1)
        for b in range(a, len(scores) + 1)
    ]
    region = best_region(scores)
    assert sum(scores[i] for i in region) == max(totals)
    earlier_subarrays = (scores[a:b] for b in range(region.stop) for a in range(b))
    assert all(sum(subarray) < max(totals) for subarray in earlier_subarrays)


@given(st.text(alphabet="<>/!-='\" pa&#;1", max_size=40))
def test_token_offsets_are_strictly_increasing(page):
    offsets = [token.offset for token in parse_page(page).tokens]
    assert offsets == sorted(set(offsets))


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_text_from_edge_case_pages(spark, sample_tables, trained):
    samples = spark.read.parquet(f"{sample_tables}/pages.parquet")
    weights = fit_weights(label_by_markup(samples)) if trained else TokenWeights()
    pages = spark.createDataFrame(
        [(page, "old") for page in PAGE_CASES], "html string, text string"
    )
    assert dict(extract_main_text(pages, weights).collect()) == PAGE_CASES


def test_trained_weights_generalize_to_unmarked_pages(spark):
    rng = random.Random(1)
    schema = "html string, content_start int, content_end int, wanted string"
    train_rows, test_rows = (
        [generate_unmarked_page(rng) for _ in range(60)] for _ in range(2)
    )
    weights = fit_weights(
        spark.createDataFrame([*train_rows, (None, 0, None, None)], schema)
    )
    assert all(
        (weight > 0) == (name in WORDS) for (_, name), weight in weights.table().items()
    )

    def count_correct(token_weights):
        pages = spark.createDataFrame(test_rows, schema)
        return extract_main_text(pages, token_weights).filter("text = wanted").count()

    assert count_correct(TokenWeights()) < count_correct(weights) == len(test_rows)


def test_report_requires_region_search_and_trained_weights(
    spark, tmp_path, monkeypatch
):
    # Store each page's expected text in the url column.
    pages = spark.createDataFrame(
        generate_mixed_layout_site(random.Random(2)), ["page_id", "url", "html"]
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")

    def count_correct():
        return page_main_text(spark, str(tmp_path)).filter("text = url").count()

    assert count_correct() == 150
    with monkeypatch.context() as patch:
        patch.setattr(queries, "fit_weights", lambda labelled_pages: TokenWeights())
        assert count_correct() < 75
    monkeypatch.setattr(main_text, "best_region", lambda scores: range(len(scores)))
    monkeypatch.setattr(main_text, "LEAST_SCORE", -math.inf)
    assert count_correct() == 0


def test_label_tag_does_not_leak_into_training(spark):
    def fit_token_counts(tag):
        page = f"{MENU_HTML}<{tag:7}><p>{ARTICLE_TEXT}</{tag:7}>"
        rows = [(page, len(MENU_HTML) + 1, len(page) - 10)]
        schema = "html string, content_start int, content_end int"
        return fit_weights(spark.createDataFrame(rows, schema).coalesce(1)).counts

    assert fit_token_counts("article") == fit_token_counts("div")


def test_labels_require_one_closed_article_and_use_code_point_offsets(spark):
    texts = [
        "🏭🏭<article>🏭</article>",
        "<article>open",
        "<article>a</article><article>b</article>",
    ]
    pages = spark.createDataFrame([(text,) for text in [*texts, None]], "html string")
    assert label_by_markup(pages).collect() == [(texts[0], 3, 12)]


def test_report_contains_every_sample_article(spark, medium_tables):
    expected = set()
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (re.sub("<.*?>", "", block) for block in article.split("<p>"))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert set(page_main_text(spark, medium_tables).collect()) == expected


def test_report_preserves_null_and_duplicate_pages(spark, tmp_path):
    rows = [(1, "u", "<p>Twice 🏭.", "x")] * 2 + [(None, None, None, None)]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, n_chars string"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    row_counts = Counter(map(tuple, page_main_text(spark, str(tmp_path)).collect()))
    assert row_counts == {(1, "u", "Twice 🏭.", 8): 2, (None, None, "", 0): 1}


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Deliberately corrupted for the test.
    pages = spark.sql(
        "SELECT concat('<article>a', string(X'FF'), 'b</article>') AS html"
    )
    extracted = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    assert extracted.select("text").collect() == [("a\ufffdb",)]


def test_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert extract_main_text(pages, fit_weights(label_by_markup(pages))).collect() == []
