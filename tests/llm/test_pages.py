"""Main text of made up pages."""

import random

import pytest

from specflow.llm import pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad"><div>Buy</div> now</div>
{}<aside>Side</aside><div id="comments"><p>First!</p></div><footer>&copy; site</footer></body></html>"""


def test_article_without_its_surroundings():
    html = PAGE.format("<article><h1>A &amp; B</h1><p><b>One\n  two<br>three<p>caf&eacute;&nbsp;x &lt;p&gt;</p><form>mail</form>"
                       "<div class='share-buttons'>Share</div><div class=\"shared\">kept</div><ul><li>i<li>ii</ul><p hidden>no</p></article>")
    assert pages.text_blocks(html) == ["A & B", "One two three", "café x <p>", "kept", "i", "ii"]


def test_odd_markup():
    assert pages.text_blocks(None) == pages.text_blocks("") == pages.text_blocks("<script>x") == []
    assert pages.text_blocks("a < b and <3 <p title='>'>c") == ["a < b and <3", "c"]
    assert pages.text_blocks("<nav>menu left open<article><p>text</article>") == ["text"]
    assert pages.text_blocks("<div role='main'><div>a</div>b</div><div>c</div>") == ["a", "b"]


def test_common_subsequence_is_longest():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        in_a, in_b = pages.shared_lines(a, b)
        assert [a[i] for i in sorted(in_a)] == [b[j] for j in sorted(in_b)] and len(in_a) == best[-1][-1]


def test_pages_without_an_article_lose_lines_they_share(make):
    def page(*lines):
        return "<body>" + "".join(f"<div>{x}</div>" for x in lines) + "</body>"

    rows = [(1, "http://a.example/x/1", page("Top", "one", "Bottom"), 1), (2, "http://a.example/x/2?q", page("Top", "two", "Bottom"), 1),
            (3, "http://a.example/y", page("Top", "three"), 1), (4, "http://b.example/", page("Top", "alone"), 1), (5, None, None, 1),
            (6, "http://a.example/x/1", PAGE.format("<article><p>Top</p></article>"), 1), (6, "http://a.example/x/1", PAGE.format("<main>Top</main>"), 1)]
    got = pages.main_text(make(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, "one"), (2, "two"), (3, "three"), (4, "Top\n\nalone"), (5, ""), (6, "Top"), (6, "Top")]


def test_copies_of_a_page_keep_their_text(make):
    def page(*lines):
        return "<body>" + "".join(f"<div>{x}</div>" for x in lines) + "</body>"

    rows = [(1, "http://a.example/1", page("Top", "one")), (2, "http://a.example/2", page("Top", "one")), (2, "http://a.example/2", page("Top", "one")),
            (3, "http://a.example/3", page("Top", "three")), (4, "http://a.example/4", page("Top", "one")),
            (5, "http://b.example/1", page("Top", "alone")), (6, "http://b.example/2", page("Top", "alone"))]
    got = pages.main_text(make(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, "one"), (2, "one"), (2, "one"), (3, "three"), (4, "one"), (5, "Top\n\nalone"), (6, "Top\n\nalone")]


def test_pages_with_an_article_are_compared_too(make):
    def page(title, article):  # made up for the test
        return f"<body><div>Top</div><article><h1>{title}</h1><p>{article}</p></article><p>Bottom</p></body>"

    rows = make([(1, "http://a.example/1", page("News", "one")), (2, "http://a.example/2", page("News", "two")),
                 (3, "http://b.example/1", "<!-- <main> --><p>Top<p>three"), (4, "http://b.example/2", "<!-- <main> --><p>Top<p>four")],
                "page_id long, url string, html string")
    shared = pages.shared_with_neighbours(pages.body_lines(rows)).collect()
    assert sorted(r.shared for r in shared) == [[0], [0], [0, 1, 3], [0, 1, 3]]
    assert sorted((r.page_id, r.text) for r in pages.main_text(rows).collect()) == [(1, "News\n\none"), (2, "News\n\ntwo"), (3, "three"), (4, "four")]


def test_empty_table(make):
    assert pages.main_text(make([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("html, blocks", [  # pages made up for the test
    ('<main><p>Text</p></main><div id="comments"><article class="comment-body">First!</article></div>', ["Text"]),
    ('<aside><article class="teaser">Related story</article></aside><article>Text</article>', ["Text"]),
    ('<article><p>One</p><p class="ad">Buy<p>Two<p>Three</article>', ["One", "Two", "Three"]),
    ('<article><ul><li class="ad">x<li>y</ul><p>z</p></article>', ["y", "z"]),
    ('<article><ul><li class="ad">x<ul><li>deep</li></ul></li><li>y</ul><table><tr><td class="ad">a<td>b</table>z</article>', ["y", "b", "z"]),
    ('<article><h2 class="section-header">Methods</h2>a<h2 id="comments">Comments on the method</h2>b</article>', ["Methods", "a", "Comments on the method", "b"]),
    ('<article><header><h1>Ti<b>t</b>le</h1><p>By A.</p><nav>menu</nav></header><p>Text</p></article>', ["Title", "Text"]),
    ("<article></article><p>outside</p>", []),
    ('<form id="page"><article>Text</article></form>', ["Text"]),
    ('<div class="menu">open<article>Text</article>', ["Text"]),
    ('<nav><p>one</nav><article><p>Text<div class="share"><p>share</div><p>more</article>', ["Text", "more"]),
])
def test_blocks_of_ordinary_markup(html, blocks):
    assert pages.text_blocks(html) == blocks
