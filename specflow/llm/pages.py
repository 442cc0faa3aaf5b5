"""Main text of web pages, from markup and from the difference to a neighbouring page.

Markup leaves out scripts, menus, headers, footers, sidebars, notices, adverts, forms and
reader comments. The lines that remain still have those that a site repeats. Every page is
paired with the page next to it when the pages of a host are sorted by URL path; both are
aligned by their longest common subsequence of lines, and the lines they share are deleted.
Pages of a host with the same lines count as one page there, as a copy would take the whole
text away. Pages that mark an article have another layout than those that don't, so each
kind is paired with its own.

Neighbours may also share lines of their articles, such as a common heading. Where a page marks
its article, the mark then corrects the difference: shared lines inside are put back, and what
is left outside goes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.tables import attach_by_key, stored
from specflow.operators.ordering import rank_within

ARTICLE = re.compile(r"<(article|main)[\s>/]|role\s*=\s*[\"']?main\b", re.I)  # a page with this marks its article

#: A comment, an element whose content is no markup, or a tag with its name and attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody tfoot thead tr ul""".split())
SPACED = frozenset("br td th img input wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = frozenset("nav header footer aside form button select menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose end tag may be missing, and the start tags that end them.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"}, "optgroup": {"optgroup"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"},
            "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "tfoot": {"tbody"}}
SIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|comments?|replies|disqus|sidebar|nav\w*|menu|breadcrumbs?"
    r"|header|footer|masthead|share|sharing|social|related|newsletter|subscribe|signup|popup|modal|skip)(?:$|[\s_-])", re.I)
NAMED = re.compile(r"\b(class|id|role|style|aria-hidden)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())


def _is_side(name: str, attributes: str) -> bool:
    """Whether an element is no part of the main text."""
    if name in LEFT_OUT:
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    if re.search(r"(?:^|\s)hidden(?:\s|=|/|$)", re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes), re.I):
        return True
    for kind, *values in NAMED.findall(attributes):
        kind, value = kind.lower(), next(filter(None, values), "")
        if (kind in ("class", "id") and name not in HEADINGS and SIDE.search(value) or kind == "role" and value.lower() in SIDE_ROLES
                or kind == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I)
                or kind == "aria-hidden" and value.lower() == "true"):
            return True
    return False


def _ended(tags: list[re.Match]) -> set[int]:
    """Where the start tags stand whose element has an end tag."""
    waiting: dict[str, list[int]] = {}
    found = set()
    for m in tags:
        name = (m[3] or "").lower()
        if name and not m[2]:
            waiting.setdefault(name, []).append(m.start())
        elif waiting.get(name):
            found.add(waiting[name].pop())
    return found


def text_blocks(html: str | None) -> list[str]:
    """Blocks of the article, or of the whole body where no article is marked."""
    return [text for text, article in page_lines(html) if article is not False]


def page_lines(html: str | None) -> list[tuple[str, bool | None]]:
    """Blocks of the whole body in page order, each with whether it stands in the article, or None
    where no article is marked.

    What is left out stays so to its end, articles in it included (comments and teasers are often
    marked as such), but for ``main``, forms around a whole page, and elements that never end. Of an
    article's header only the headings are kept.
    """
    marked = ARTICLE.search(html or "") is not None
    found: list[tuple[str, bool]] = []  # with whether it stands in an article
    parts: list[str] = []
    inside, side, depth, last = [], None, 0, 0  # open article tags; the element left out and its depth
    tags, title, opened, endless = list(MARKUP.finditer(html or "")), False, False, False
    ended = _ended(tags) if marked else set()

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, bool(inside)))
        parts.clear()

    for m in tags:
        if (side is None or title) and m.start() > last:
            parts.append(html[last:m.start()])
        last = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        starts = not m[2]
        article = name in ("article", "main") or bool(inside) and name == inside[-1][0] or marked and starts and re.search(r"role\s*=\s*[\"']?main\b", m[4])
        reopened = starts and not inside and (name == "main" or name == "article" and (endless or side == "form"))
        if side in ENDED_BY and not reopened:
            if starts and not depth and name in ENDED_BY[side] or not starts and not depth and name in BLOCKS and name not in ENDED_BY:
                side = None  # its end tag was left out
            else:
                if name == side and not starts and not depth:
                    side = None
                elif name in BLOCKS and name not in ENDED_BY and name not in EMPTY:
                    depth += 1 if starts else -1
                continue
        elif side is not None and not reopened:
            if name == side and not m[4].rstrip().endswith("/"):
                depth += 1 if starts else -1
                side = side if depth else None
            if title or side == "header" and inside and name in HEADINGS:
                title = starts and name in HEADINGS or title and name not in HEADINGS and side is not None
                if name in BLOCKS:
                    close()
            continue
        side = None
        if name in BLOCKS:
            close()
        elif name in SPACED:
            parts.append(" ")
        if starts and name not in EMPTY and _is_side(name, m[4]):
            if not m[4].rstrip().endswith("/"):
                side, depth, endless = name, int(name not in ENDED_BY), m.start() not in ended
        elif article and starts:
            opened = True
            if inside and name == inside[-1][0] and name not in ("article", "main"):
                inside[-1][1] += 1
            else:
                inside.append([name, 1])
        elif article and inside and name == inside[-1][0]:
            inside[-1][1] -= 1
            if not inside[-1][1]:
                inside.pop()
    if side is None and html:
        parts.append(html[last:])
    close()
    return [(text, article if opened else None) for text, article in found]


def shared_lines(a: Sequence, b: Sequence) -> tuple[set[int], set[int]]:
    """Positions, in either list, of a longest common subsequence.

    Only lines that both lists have are aligned.
    """
    common = set(a).intersection(b)
    at_a, at_b = ([i for i, line in enumerate(lines) if line in common] for lines in (a, b))
    in_a, in_b = _aligned([a[i] for i in at_a], [b[i] for i in at_b])
    return {at_a[i] for i in in_a}, {at_b[i] for i in in_b}


def _aligned(a: list, b: list) -> tuple[set[int], set[int]]:
    """Positions of a longest common subsequence.

    Rows of the usual table are kept as integers with a bit per line of ``b``, which is 0
    where the row's length grows (Hyyrö's bit-parallel algorithm).
    """
    places: dict = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        v = rows[-1]
        u = v & places.get(line, 0)
        rows.append((v + u | v - u) & full)
    i, j, in_a, in_b = len(a), len(b), set(), set()
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            in_a.add(i), in_b.add(j)
    return in_a, in_b


def _shared(pages: list[np.ndarray]) -> list[list[int]]:
    """Places of the lines that each of two or three neighbouring pages shares with a neighbour."""
    lines = [page.tolist() for page in pages]
    shared: list[set[int]] = [set() for _ in lines]
    for k in range(1, len(lines)):
        before, after = shared_lines(lines[k - 1], lines[k])
        shared[k - 1] |= before
        shared[k] |= after
    return [sorted(x) for x in shared]


def body_lines(pages: DataFrame) -> DataFrame:
    """``(page_id, url, path, blocks, site, lines)`` for every page, stored: the lines of its body, its host and
    kind as ``site``, and in ``lines`` a digest that tells different pages of a site apart."""
    @F.pandas_udf("array<struct<line string, article boolean>>")
    def blocks(html: pd.Series) -> pd.Series:
        return html.map(lambda h: [{"line": line, "article": article} for line, article in page_lines(h)])

    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 0)
    host, path = (F.regexp_extract(address, r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)(.*)$", k) for k in (1, 2))
    rows = pages.select("page_id", "url", F.lower(host).alias("host"), path.alias("path"), blocks(F.coalesce("html", F.lit(""))).alias("blocks"))
    marked = F.exists("blocks", lambda block: block.article.isNotNull())
    return stored(rows.select("page_id", "url", "path", "blocks", F.struct("host", F.coalesce(marked, F.lit(False)).alias("marked")).alias("site"),
                              F.sha2(F.concat_ws("\n", "blocks.line"), 256).alias("lines")), "page-lines")  # no line holds a line break


def shared_with_neighbours(rows: DataFrame) -> DataFrame:
    """``(site, lines, shared)`` for every different page of ``body_lines``: the places of the lines it shares.

    Neighbours are compared by the hashes of their lines; the texts themselves are not shuffled.
    """
    @F.pandas_udf("array<array<int>>")
    def compare(neighbours: pd.Series) -> pd.Series:
        return neighbours.map(_shared)

    hashes = F.transform("blocks.line", lambda line: F.xxhash64(line))
    first = rows.groupBy("site", "lines").agg(F.min("path").alias("path"), F.first(hashes).alias("hashes"))
    placed = rank_within(first, ["site"], ["path", "lines"], pos_col="at", size_col="n")
    # pages 0 and 1 of a site, 2 and 3, and so on; an odd last page joins the pair before it
    pair = F.least(F.floor(F.col("at") / 2), F.greatest(F.floor(F.col("n") / 2) - 1, F.lit(0)))
    pages = placed.groupBy("site", pair.alias("pair")).agg(F.sort_array(F.collect_list(F.struct("at", "lines", "hashes"))).alias("pages"))
    found = pages.select("site", F.col("pages.lines").alias("lines"), compare("pages.hashes").alias("shared"))
    return found.select("site", F.inline(F.arrays_zip("lines", "shared")))


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    Blocks stand in page order with an empty line between them. Character references are
    decoded, and white space inside a block is one space. A page without text, or with a null
    html, gets an empty string. Further columns are ignored; rows may repeat.
    """
    rows = body_lines(pages)
    shared = stored(shared_with_neighbours(rows), "shared-lines")
    compared = attach_by_key(rows, shared, ["site", "lines"], F.size("shared") * 4 + 120, "inner")
    left = F.filter("blocks", lambda block, i: F.coalesce(block.article, ~F.array_contains("shared", i)))
    return compared.select("page_id", "url", F.array_join(F.transform(left, lambda block: block.line), "\n\n").alias("text"))
