"""Main text of web pages, by the template that the pages of a host share.

A page is a row of tags and texts.  Tags that occur equally often on the same
pages of a host form an equivalence class; classes that occur once on every
page they are on, in one order, are what the host's template wrote.  Nested
into each other they divide a page into slots.  The article is the article or main
element that holds the slot with the most running text, or more text than it;
without one, that slot, widened to the outermost element that adds running
text.  Menus, adverts, forms and other furniture inside or outside are left
out, as are texts around the article that the template itself repeats.

Occurrence vectors are never gathered: a class is known by the sum of keyed
page numbers over its tokens' occurrences, which Spark adds up in parts, so a
host may hold any share of all pages."""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import stored

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Parts in which the tokens of one host are compared with its number of pages.
HOST_PARTS = 64
#: Elements that can hold a whole article.
HOLDERS = {"article", "main", "section", "div", "td", "body", "html"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", *RAW}
#: Words in a class, id or role that mark furniture.
FURNITURE_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|masthead|cookies?|consent"
    r"|notice|alert|popup|modal|comments?|replies|respond|disqus|share|social|related|recommended|newsletter|subscribe|login|search\w*"
    r"|complementary|contentinfo)(?![a-z])", re.I
)
#: Furniture that has texts of its own, by tag or words: it wraps the main text
#: only if next to nothing stands outside furniture.
OWN_TEXTS = {"nav", "header", "footer", "aside", "button", "select", "menu"}
OWN_TEXT_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|comments?|replies|respond|disqus"
    r"|related|recommended|newsletter|complementary|contentinfo)(?![a-z])", re.I
)
#: What closes an element whose end tag was left out.
CLOSES_P = {"p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article", "blockquote", "pre", "form", "hr", "header", "footer", "nav", "aside", "main"}


def parse(page: str) -> list[tuple]:
    """Tokens of a page in order: (``"open"``, name, path, furniture),
    (``"close"``, name, path, ...) and (``"text"``, text, path, ...).  The path
    names an element by its ancestors' tags and classes; furniture is the
    number (from 1) of the token that opens the innermost piece of furniture
    around it, 0 outside."""
    out, stack, at = [], [], 0

    def text(raw: str) -> None:
        if raw:
            out.append(("text", html.unescape(raw), stack[-1][1] if stack else "", stack[-1][2] if stack else 0))

    def close(depth: int) -> None:
        while len(stack) > depth:
            name, path, furniture = stack.pop()
            out.append(("close", name, path, furniture))

    while m := TOKEN.search(page, at):
        text(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None and not (name in INLINE and any(s[0] in HOLDERS for s in stack[depth:])):
                close(depth)
            continue
        if name in CLOSES_P:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == "p" or stack[i][0] in HOLDERS), None)
            if depth is not None and stack[depth][0] == "p":
                close(depth)
        elif name == "li" and stack and stack[-1][0] == "li":
            close(len(stack) - 1)
        marks = " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(m[3])) if m[3] else ""
        own = name in FURNITURE or marks != "" and name not in ("body", "html", "article", "main") and bool(FURNITURE_WORDS.search(marks))
        if name == "header" and any(s[0] == "article" for s in stack) and not FURNITURE_WORDS.search(marks):
            own = False  # an article's own heading
        furniture = len(out) + 1 if own else stack[-1][2] if stack else 0
        path = f"{stack[-1][1] if stack else ''}/{name}{'.' + marks if marks else ''}"
        out.append(("open", name, path, furniture))
        if name in VOID:
            continue
        stack.append((name, path, furniture))
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            close(len(stack) - 1)
    text(page[at:])
    close(0)
    return out


def blocks_of(tokens: list[tuple]) -> Iterator[tuple[int, str, int, bool]]:
    """Index, text and furniture of each block of running text, and whether
    all of it is links.  Texts in and outside a piece of furniture never join."""
    parts: dict[int, list] = {}
    links = 0
    for i, (kind, value, _, furniture) in enumerate([*tokens, ("open", "div", "", 0)]):
        if kind == "text":
            part = parts.setdefault(furniture, [i, True, []])
            part[1] = part[1] and (links > 0 or value.isspace())
            part[2].append(value)
        elif value == "br":
            for part in parts.values():
                part[2].append(" ")
        elif value == "a":
            links += 1 if kind == "open" else -1
        elif value not in INLINE:
            for of, (first, linked, texts) in parts.items():
                if line := " ".join("".join(texts).split()):
                    yield first, line, of, linked
            parts = {}


def wrappers(tokens: list[tuple], lines: list[tuple]) -> set[int]:
    """Furniture (by number) that only wraps the main text: where no article
    element outside furniture holds text, what is around the largest article or
    main element inside; without any, what holds most of the page's running text.
    ``lines``: index, text, furniture, whether all links, whether repeated."""
    pieces, bodies, opened = {}, [], []
    for i, (kind, name, path, furniture) in enumerate(tokens):
        if kind == "open" and name not in VOID:
            opened.append(i)
        elif kind == "close":
            first = opened.pop()
            if furniture == first + 1:
                around = tokens[opened[-1]][3] if opened else 0
                pieces[furniture] = around, name in OWN_TEXTS or bool(OWN_TEXT_WORDS.search(path[len(tokens[opened[-1]][2]) if opened else 0 :]))
            elif name in ("article", "main"):
                bodies.append((first, i, name, furniture))
    held: dict[int, int] = {0: 0}
    for _, line, furniture, linked, repeated in lines:
        held[furniture] = held.get(furniture, 0) + (0 if linked or repeated else len(line))

    def chain(furniture: int) -> list[int]:
        out = []
        while furniture:
            out.append(furniture)
            furniture = pieces[furniture][0]
        return out

    def size(body: tuple) -> int:
        return sum(len(line) for i, line, furniture, _, repeated in lines if body[0] < i < body[1] and furniture == body[3] and not repeated)

    found = {kind: sorted(((size(x), x[3]) for x in bodies if x[2] == kind), reverse=True) for kind in ("article", "main")}
    if any(n and not furniture for n, furniture in found["article"]):
        return set()
    texts = sorted(((n, furniture) for furniture, n in held.items() if furniture), reverse=True)
    for own_texts, times in ((False, 2), (True, 10)):
        for of_bodies, candidates in ((True, found["article"]), (True, found["main"]), (False, texts)):
            for n, furniture in candidates:
                around = chain(furniture)
                if n and any(pieces[x][1] for x in around) == own_texts and n > (0 if of_bodies and not own_texts else times) * held[0]:
                    return set(around)
    return set()


def holders_of(tokens: list[tuple], shown: set[int]) -> list[tuple[int, int, str]]:
    """First and last token and name of the elements that can hold an article,
    inner ones first; of those in furniture only what is ``shown``."""
    opened, out = [], []
    for i, (kind, name, _, furniture) in enumerate(tokens):
        if kind == "open" and name not in VOID:
            opened.append(i)
        elif kind == "close":
            first = opened.pop()
            if name in HOLDERS and furniture in shown:
                out.append((first, i, name))
    return out


def outermost(elements: list[tuple[int, int, str]], name: str) -> list[tuple[int, int]]:
    """Spans of the elements called ``name`` that lie in no other such one."""
    out: list[tuple[int, int]] = []
    for first, end, found in sorted(elements):
        if found == name and (not out or first > out[-1][1]):
            out.append((first, end))
    return out


def _token(kind: str, value: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{kind}{value}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def occurrences(page: str) -> list[tuple[int, int, bool, float]]:
    """Token, number of occurrences, whether it is a text, and where it first
    stands (0 to 1), for each token that a template may have written."""
    tokens = parse(page)
    found: dict[tuple[str, str], list] = {}
    marks = [(i, "<", path) for i, (kind, _, path, _) in enumerate(tokens) if kind == "open"]
    for i, kind, value in marks + [(i, "~" if furniture else "=", line) for i, line, furniture, _ in blocks_of(tokens)]:
        found.setdefault((kind, value), [0, i / len(tokens)])[0] += 1
    return [(_token(*x), n, x[0] != "<", at) for x, (n, at) in found.items()]


def extract(page: str, template: dict[int, int]) -> str:
    """The main text of ``page``.  ``template``: tokens that the host's
    template writes, with their order."""
    tokens = parse(page)
    found = [(*x, _token("~" if x[2] else "=", x[1]) in template) for x in blocks_of(tokens)]
    shown = {0}
    if any(furniture for _, _, furniture, *_ in found):
        shown |= wrappers(tokens, found)
    lines = [(i, line, repeated, linked) for i, line, furniture, linked, repeated in found if furniture in shown]
    if not lines:
        return ""
    # Slots lie between template tags that keep the template's order.
    orders = {path: template.get(_token("<", path), -1) for path in {path for kind, _, path, _ in tokens if kind == "open"}}
    borders, last = set(), -1
    for i, (kind, _, path, _) in enumerate(tokens):
        if kind == "open" and orders[path] > last:
            borders.add(i)
            last = orders[path]
    starts = sorted(borders)
    slots: dict[int, list[int]] = {}
    for i, line, repeated, _ in lines:
        found = slots.setdefault(bisect_left(starts, i), [0, i])
        found[0] += 0 if repeated else len(line)
    most, inside = max(slots.values(), key=lambda s: s[0])
    places = [i for i, *_ in lines]
    sums = list(accumulate((0 if repeated else len(line) for _, line, repeated, _ in lines), initial=0))
    plain = list(accumulate((0 if repeated or linked else len(line) for _, line, repeated, linked in lines), initial=0))

    def held(span: tuple[int, int], sums: list[int] = sums) -> int:
        return sums[bisect_left(places, span[1])] - sums[bisect_left(places, span[0])]

    elements = holders_of(tokens, shown)
    core = region = None
    articles = outermost(elements, "article")
    for found in (articles, outermost(elements, "main")):
        around = [x for x in found if x[0] < inside < x[1] and (len(found) == 1 or x[0] in borders)]
        largest = max(found, key=held, default=None)
        if around or largest and held(largest) >= most > 0:
            core = region = around[0] if around else largest
            break
    if core and core in articles and len(articles) == 1:
        # A main element may hold the heading of its only article.
        region = next((x for x in outermost(elements, "main") if x[0] < core[0] < x[1]), core)
    if not core:
        # The innermost template element around that slot that can hold an article.
        around = [(first, end, name) for first, end, name in elements if first < inside < end]
        core = next(((first, end) for first, end, name in around if first in borders and name not in ("body", "html")), (0, 0))
        region = core if core[1] else (-1, len(tokens))
        for first, end, _ in around:
            if first < region[0] and held((first, end), plain) > held(region, plain):
                region = first, end
    return "\n".join(line for i, line, repeated, _ in lines if region[0] < i < region[1] and (core[0] < i < core[1] or not repeated))


def main_texts(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: page_id, url, and text, the article's blocks joined
    by line breaks.

    A host's template is made of the classes of tokens that stand once on at
    least ``min_share`` of its different pages.  Texts can belong to it only on
    hosts with ``min_pages`` different pages.  Pages without a readable host
    form one host.  A NULL or empty page gives an empty text; repeated rows
    are extracted each; other columns are ignored."""
    @F.pandas_udf("array<struct<token long, n int, is_text boolean, place double>>")
    def count_tokens(htmls: pd.Series) -> pd.Series:
        names = ("token", "n", "is_text", "place")
        return pd.Series([[dict(zip(names, x)) for x in occurrences(p or "")] for p in htmls])

    @F.pandas_udf("string")
    def extracted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, templates in batches:
            yield pd.Series([extract(p or "", {} if t is None else {int(x): i for i, x in enumerate(t)}) for p, t in zip(htmls, templates)])

    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    seen = stored(
        rows.where("html <> ''").select("host", F.xxhash64("html").alias("page"), count_tokens("html").alias("tokens")), "page-tokens"
    )
    sizes = seen.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    once = seen.select("host", "page", F.inline("tokens")).dropDuplicates(["host", "page", "token"])
    vectors = once.groupBy("host", "token", "is_text").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("on_pages"), F.max("n").alias("most"), F.avg("place").alias("place")
    )
    # One host may hold most tokens, so its number of pages is handed out by parts.
    part = F.pmod("token", F.lit(HOST_PARTS)).cast("int")
    sizes = sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    frequent = vectors.where("most = 1").withColumn("part", part).join(sizes, ["host", "part"]).where(
        (F.col("on_pages") >= min_share * F.col("pages")) & (~F.col("is_text") | (F.col("pages") >= min_pages))
    )
    classes = frequent.groupBy("host", "vector", "on_pages").agg(F.collect_list(F.struct("place", "token")).alias("members"))
    templates = stored(
        classes.where(F.size("members") > 1).groupBy("host")
        .agg(F.sort_array(F.flatten(F.collect_list("members")))["token"].alias("template")),
        "page-templates",
    )
    return rows.join(templates, "host", "left").select("page_id", "url", F.coalesce(extracted("html", "template"), F.lit("")).alias("text"))
