"""Main text of pages: written-out pages, and minimum cuts against all labellings."""

import itertools
import os
import random

import pytest

from haveli.llm.html_extraction import blocks_of, costs, extract_main_text, main_text, minimum_cut, train


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randrange(1, 8)
        source, sink = ([rng.randrange(9) for _ in range(n)] for _ in "ab")
        edges = [(a, b, rng.randrange(5)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def price(kept):
            own = sum(b if k else a for a, b, k in zip(source, sink, kept))
            return own + sum(c for a, b, c in edges if kept[a] != kept[b])

        assert price(minimum_cut(source, sink, edges)) == min(map(price, itertools.product([False, True], repeat=n)))


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="wrap"><article><header><h1>Head &amp; title</h1><p>by someone</p></header>
<p>First <b>para\n graph</b>&nbsp;x<br>next<p>Second &#233;<!-- no --><script>var t="</p>";</script>
<aside>See also</aside><p class="ad">Buy</p><ul><li>one</li><li>two</ul><form>Mail <input></form></article>
<div id="comments"><p>A long reader comment that looks like prose, with many words in it.</p></div></div>
<div class="sidebar">More</div><footer>Imprint</footer></body></html>"""


@pytest.mark.parametrize(
    "page, text",
    [
        (PAGE, "Head & title\n\nFirst para graph x next\n\nSecond é\n\none\n\ntwo"),
        (None, ""),
        ("", ""),
        ("<p", ""),
        ("<div></div></p></div></nav>", ""),
        ("<article><p>One<button>Share</p><p>Two</p><svg><text>x<p>Three</p></article>", "One\n\nTwo\n\nThree"),
        ("<article><select><option>x<p>One</p><b><button>y</b> two<button>z</button></article>", "One\n\ntwo"),
        ("<head><title>t</title><body><article>One<button><p>no</p></button> two</article>", "One two"),
        ("<article>a < b &lt;c&gt;</article>", "a < b <c>"),
        ("<body><nav>Menu</nav><p>" + "Plain prose without an article. " * 9 + "</p></body>", ("Plain prose without an article. " * 9).strip()),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


def test_table(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "pages.parquet"))
    assert extract_main_text(pages).count() == pages.count()
    assert extract_main_text(pages.limit(0)).count() == 0
    assert len(train(pages)) == 6 and train(pages.limit(0)) == train(pages.where("html IS NULL"))


@pytest.mark.parametrize(
    "before, after",
    [
        ('<div class="content with-sidebar">', "</div>"),
        ('<div class="layout-with-header">', "</div>"),
        ('<div class="page-header-wrap">', "</div>"),
        ('<form id="aspnet" action="/">', "</form>"),
    ],
)
def test_what_wraps_an_article_does_not_condemn_it(before, after):
    article = "<article><h1>Head</h1><h2 id='search'>One</h2><p>Text.</p><h2 id='advertising-costs'>Two</h2></article>"
    comments = "<div id='comments'><article class='comment'><p>I agree with all of it, and at length.</p></article></div>"
    page = f"<body>{before}<nav>Menu</nav>{article}<div class='sidebar'>More</div>{comments}{after}</body>"
    assert main_text(page) == "Head\n\nOne\n\nText.\n\nTwo"


def test_neighbours_change_what_a_block_is_called():
    prose = "The river rose in spring and fell again before the summer came. " * 3
    page = f"<body><div><p>{prose}</p><p>Why</p><p>{prose}</p></div><ul><li><a href='/'>Home</a><li><a href='/b'>Boats</a></ul></body>"
    alone = [a > b for a, b in (costs(block, False) for block in blocks_of(page))]
    assert alone == [True, False, True, False, False]
    assert main_text(page).split("\n\n") == [prose.strip(), "Why", prose.strip()]
