"""Main text of pages: hand-written pages, cuts against all labellings, and pages without named roles."""

import itertools
import random
import re

import pytest

from ridegrid.llm import page_text
from ridegrid.session import ship_package

PAGES = "page_id bigint, url string, html string, text string, trait int"


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def texts(spark, htmls):
    rows = [(k, f"https://site.example/{k}", html, "other", k) for k, html in enumerate(htmls)]
    found = page_text.page_texts(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()
    assert [r.n_chars for r in found] == [len(r.text) for r in found]
    return [r.text for r in found]


def test_article_without_what_stands_around_it(spark):
    # A made-up page with every kind of boilerplate.
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><header><h1>Site</h1></header>
      <nav><ul><li><a href="/">Home</a></ul></nav><form action="/"><p>Search the site</form>
      <div class="cookie-notice"><p>We use cookies.</div><main><article><header><h1>A&amp;B &copy; title</h1></header><p>First
      line,<br>second&nbsp;one &lt;b&gt;.<p><b>Bold</b> and <a href="x">linked</a> text.<div class="ad"><p>Buy now.</div><ul><li>One<li>Two</ul>
      <script>var p = "</p><p>no</p>";</script><!-- <p>hidden</p> --></article><section id="comments"><article><p>Nice post!</article></section></main>
      <aside><p>Related stories are here.</p></aside><footer>All rights reserved.</footer></body></html>"""
    assert texts(spark, [page]) == ["A&B © title\nFirst line, second one <b>.\nBold and linked text.\nOne\nTwo"]


def test_odd_pages(spark):
    long = "<article>" + "".join(f"<p>Line {k}</p>" for k in range(20000)) + "</article>"
    found = texts(spark, [None, "", " \n ", "<nav>only</nav>", "<article><p>unclosed &amp", "<article><p>a</article>", "<article><p>a</article>", "</p></div><", long])
    assert found[:7] == ["", "", "", "", "unclosed &", "a", "a"]
    assert found[8] == "\n".join(f"Line {k}" for k in range(20000))
    assert page_text.page_texts(spark.createDataFrame([], PAGES)).collect() == []


def test_cut_is_cheapest_of_all_labellings():
    for seed in range(300):
        drawn = random.Random(seed)
        n = drawn.randint(1, 8)
        costs = [drawn.choice([-3, -2, -1, 0, 0.5, 1, 2]) for _ in range(n)]
        ties = [(drawn.randrange(n), drawn.randrange(n), drawn.choice([0.5, 1, 2])) for _ in range(drawn.randint(0, 14))]

        def cost(labels):
            return (sum(c if c > 0 and not x else -c if c < 0 and x else 0 for c, x in zip(costs, labels))
                    + sum(w for a, b, w in ties if labels[a] != labels[b]))

        assert cost(page_text.cheapest_labels(costs, ties)) == pytest.approx(min(map(cost, itertools.product((0, 1), repeat=n))))


def test_learns_to_read_pages_without_named_roles(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    known = {r.page_id: r.text.split("\n") for r in page_text.page_texts(pages).collect()}
    says = page_text.learned_traits(pages.where("page_id % 2 = 0"))
    right = wrong = missed = 0
    for page in pages.where("page_id % 2 = 1").collect():
        plain = re.sub(r"<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", page.html)
        found, expected = page_text.main_blocks(page_text.BlockReader().read(plain), says), known[page.page_id]
        right += len(set(found) & set(expected))
        wrong += len(set(found) - set(expected))
        missed += len(set(expected) - set(found))
    assert right > 500 and wrong + missed < 0.02 * right
