"""The main text of web pages, with site-wide templates found by a style tree.

A page is read into blocks of text, each with the path of elements that hold it. Elements that
name themselves as menus, footers, adverts and the like are left out at once. For the rest, the pages of a host are laid over each other: where one path holds the same text on
nearly all pages, and its parent the same elements, both entropies are near 0 and the branch is
part of the template. Where texts differ from page to page the entropy is near 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import join_small, map_rows, settled

#: Branches below this importance are template; hosts with fewer pages have none.
LEAST_IMPORTANCE, LEAST_PAGES = 0.1, 4

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S
)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=[\s/]|$)", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text for readers; no tags count before their end.
_RAW = frozenset("script style title textarea noscript template iframe svg object select".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
_DROPPED = frozenset("head nav aside footer menu dialog button fieldset".split())
_DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
#: Classes and ids that tell what a block is for, whole or before a hyphen, as in comment-list. Behind one they often
#: mean something else, as in has-sidebar.
_DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disqus"
    " footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies"
    " respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_PAGE_ONLY = frozenset(["header", "masthead"])  # inside an article, a header has its title


def _key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def blocks(html: str) -> list[tuple[str, str, bool]]:
    """The page's blocks in order: path of elements, text, and whether an article holds it.

    Elements that never hold main text are left out. Those that only a class, id or role speaks
    against keep their articles if the page has no other. End tags close what is open inside their
    element; without an open one they are ignored.
    """
    found: list[tuple[str, str, bool]] = []
    doubtful: list[tuple[int, tuple[str, str, bool]]] = []  # by place in found
    pieces: list[str] = []
    stack = [("", "", False, False, False)]  # name, path, dropped, in an article, dropped by name alone
    at = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        _, path, dropped, article, named = stack[-1]
        if text and named and article and not dropped:
            doubtful.append((len(found), (path, text, False)))
        elif text and not named and not dropped:
            found.append((path, text, article))

    # Behind the last ">" no tag ends, so none is looked for: many open ones would each be read to the end.
    last = html.rfind(">") + 1
    while tag := _TAG.search(html, at, last):
        if not stack[-1][2]:
            pieces.append(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                at = len(html)
            continue
        name = tag[2].lower()
        if name == "br":
            pieces.append(" ")
        if name in _BLOCK:
            end_block()
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name in _RAW:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name not in _VOID:
            if name in _BLOCK:  # closes a paragraph that is still open
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in _BLOCK:
                        if stack[k][0] == "p" or stack[k][0] == name == "li":
                            del stack[k:]
                        break
            _, path, dropped, article, named = stack[-1]
            style, names, hidden = _style(tag[3]) if tag[3] and not dropped else ("", frozenset(), False)
            article = article or name in ("article", "main")
            dropped = dropped or hidden or name in _DROPPED or name == "header" and not article
            if name in _BLOCK:
                named = named or bool(names & _DROPPED_NAMES) or not article and bool(names & _PAGE_ONLY)
            if name in ("body", "html", "main"):
                dropped = named = False
            stack.append((name, f"{path}/{name}{style}" if name in _BLOCK else path, dropped, article, named))
    if not stack[-1][2]:
        pieces.append(html[at:].partition("<!--")[0])
    end_block()
    if doubtful and not any(article for _, _, article in found):
        for place, block in reversed(doubtful):
            found.insert(place, block)
    return found


def _style(attributes: str) -> tuple[str, frozenset[str], bool]:
    """The element's look, its class, what it says it is for, and whether it is hidden."""
    names: set[str] = set()
    look, hidden = "", False
    for m in _ATTRIBUTE.finditer(attributes):
        kind, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if kind in ("class", "id"):
            names.update(value.split(), (n.partition("-")[0] for n in value.split() if n.partition("-")[0] in _DROPPED_NAMES))
            look += f".{value}" if kind == "class" else ""
        elif kind == "role":
            names.update({"nav"} if value in _DROPPED_ROLES else ())
        elif kind == "hidden" or kind == "aria-hidden" and value == "true" or "display:none" in value.replace(" ", ""):
            hidden = True
    return look, frozenset(names), hidden


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The page's main text without branches of the site's ``template``; blocks are parted by an empty line.

    Where articles hold at least half of the text only they count; else they are teasers beside it.
    """
    found = [b for b in blocks(html) if not template or _key(b[0]) not in template]
    inside = sum(len(text) for _, text, article in found if article)
    if 2 * inside >= sum(len(text) for _, text, _ in found):
        found = [b for b in found if b[2]] or found
    return "\n\n".join(text for _, text, _ in found)


def _pages(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return pages.select("page_id", "url", F.lower(host).alias("host"), F.coalesce("html", F.lit("")).alias("html"))


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: keys of the paths that are template on a host's pages.

    Each page gives a path's text and its parent's elements once. The entropy of either over
    the host's pages, divided by the greatest possible, is the importance; the higher counts.
    Pages with the same text count as one, so that many copies of a page don't look like a template.
    """

    def rows(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            for host, html in zip(batch["host"], batch["html"], strict=True):
                texts: dict[str, list[str]] = {}
                children: dict[str, list[str]] = {}
                found = blocks(html)
                page = _key("\n".join(text for _, text, _ in found))
                for path, text, _ in found:
                    texts.setdefault(path, []).append(text)
                    children.setdefault(path.rpartition("/")[0], []).append(path)
                for path, own in texts.items():
                    yield host, page, _key(path), _key("\n".join(own)), _key("\n".join(children[path.rpartition("/")[0]]))

    seen = map_rows(_pages(pages).filter("host != ''").select("host", "html"), rows,
                    "host string, page long, path long, content long, presentation long").dropDuplicates(["host", "page", "path"])
    importance = None
    for node in ("content", "presentation"):
        n = seen.groupBy("host", "path", node).agg(F.count("*").alias("n")).groupBy("host", "path").agg(
            F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("order")
        )
        entropy = 1 - F.try_divide("order", F.col("pages") * F.log("pages"))
        n = n.filter(F.col("pages") >= LEAST_PAGES).filter(entropy < LEAST_IMPORTANCE).select("host", "path")
        importance = n if importance is None else importance.join(n, ["host", "path"], "left_semi")
    return settled(importance.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("template")))


def extracted(pages: DataFrame) -> DataFrame:
    """One row for each row of ``pages``: ``page_id, url, text, n_chars``.

    A null page is empty and gives an empty text. Pages without a readable host belong to no site.
    """

    def rows(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            for page_id, url, html, template in zip(*(batch[c] for c in ("page_id", "url", "html", "template")), strict=True):
                text = main_text(html, frozenset(template or ()))
                yield page_id, url, text, len(text)

    sites = join_small(_pages(pages), site_templates(pages), ["host"])
    return map_rows(sites.select("page_id", "url", "html", "template"), rows,
                    f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long", 512)
