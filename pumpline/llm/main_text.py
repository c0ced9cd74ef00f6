"""Main text of web pages by tag-path ratios.

Text nodes are grouped by their root-to-leaf tag path. Paths whose nodes hold
much text and punctuation carry the article; links, menus and captions do not.
The ratios are smoothed along the page, fused and thresholded; the smallest
container of all selected nodes and of their heading is the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.llm.word_hashing import small_batches

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
PUNCTUATION = re.compile(r"[.,;:!?…。、，]")
SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg xmp".split())
#: Elements outside the article by their tag, or by a word in their class, id or role. These may also wrap a whole page.
WRAPPERS = frozenset(
    "head nav form menu dialog button select object canvas video audio modal navbar navigation popup search sidebar toolbar widget".split()
)
#: The same for elements with sentences of their own, which say nothing about where the article is.
ASIDES = frozenset(
    "header footer aside ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments commentlist consent cookie "
    "cookies disqus masthead newsletter notice notices promo promotion related replies respond share sharing social sponsor sponsored "
    "subscribe complementary contentinfo".split()
)
TAGS = frozenset("head nav header footer aside form menu dialog button select object canvas video audio".split())
ASIDE_WORDS = (WRAPPERS | ASIDES) - (TAGS - {"header", "footer", "nav", "menu"})
#: Words that leave the meaning of a class name such as ``site-footer`` as it is.
FILLERS = frozenset("site global top bottom left right primary secondary list area box bar block wrapper container inner links buttons posts".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("html body main article section div td table tbody tr center [root]".split())
LIMITS = CONTAINERS | TAGS | {"ul", "ol", "dl", "select"}
#: Start tags that end an open element of the same group.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}


def aside_kind(name: str, attributes: str, in_article: bool) -> int:
    """2 for an element with its own sentences outside the article, 1 for one that may wrap a page, 0 for others.

    A class name counts if all its parts do: ``cookie-notice``, but not
    ``has-sidebar``. The header of an article belongs to it.
    """
    words, kind = {name} & TAGS, 0
    for key, *values in ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        key, value = key.lower(), "".join(values).lower()
        if key in ("class", "id", "role") and name not in ("html", "body", "article", "main"):
            for parts in (set(re.findall(r"[a-z]+", whole)) for whole in value.split()):
                if parts <= ASIDE_WORDS | FILLERS:
                    words |= parts & ASIDE_WORDS
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
            kind = 1
    if in_article:
        words.discard("header")
    return 2 if words & ASIDES else 1 if words else kind


def text_nodes(html: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, str, int, int]]]:
    """Text nodes as (element, block, text), and the elements as (parent, name, number of its tag path, aside kind).

    A block number changes wherever a block element or a line break stands.
    """
    elements, paths = [(-1, "[root]", 0, 0)], {}
    # The depths at which elements of each name are open, and those of elements that closing does not reach through.
    open_elements, depths, limits = [0], defaultdict(list), [0]
    nodes, block, at, last_tag = [], 0, 0, html.rfind(">") + 1

    def close(depth: int) -> None:
        for element in open_elements[depth:]:
            depths[elements[element][1]].pop()
        del open_elements[depth:]
        while limits[-1] >= depth:
            limits.pop()

    while at < len(html):
        tag = TOKEN.search(html, at, last_tag)
        end = tag.start() if tag else len(html)
        if end > at:
            nodes.append((open_elements[-1], block, html[at:end]))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        block += name not in INLINE
        if tag[1]:
            if depths[name]:
                close(depths[name][-1])
        elif name not in VOID:
            closed = ENDS.get(name, "").split() if name in ENDS else ["p"] if name not in INLINE else []
            depth = max((depths[c][-1] for c in closed if depths[c]), default=0)
            if depth and depth >= limits[-1]:
                close(depth)
            if name in RAW:
                end_tag = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
                at = end_tag.end() if end_tag else len(html)
                continue
            parent = open_elements[-1]
            path = paths.setdefault((elements[parent][2], name), len(paths) + 1)
            in_article = bool(depths["article"] or depths["main"])
            elements.append((parent, name, path, aside_kind(name, tag[3], in_article)))
            depths[name].append(len(open_elements))
            if name in LIMITS:
                limits.append(len(open_elements))
            open_elements.append(len(elements) - 1)
    return nodes, elements


def article_weights(nodes: list[tuple[int, int, str]], elements: list[tuple[int, str, int, int]]) -> list[int]:
    """The text length of each node whose smoothed tag-path ratios reach the threshold, 0 for others.

    Smoothing keeps short lines between paragraphs, but also lifts the menu or footer next to them. So
    a section counts only if one of its tag paths reaches the threshold by itself.
    """
    sizes = [len(text.strip()) for _, _, text in nodes]
    lengths, marks, counts = Counter(), Counter(), Counter()
    paths = [elements[element][2] for element, _, _ in nodes]
    for path, size, (_, _, text) in zip(paths, sizes, nodes, strict=True):
        lengths[path] += size
        marks[path] += len(PUNCTUATION.findall(text))
        counts[path] += 1
    ratios = np.array([[lengths[p] / counts[p], marks[p] / counts[p]] for p in paths])
    padded = np.concatenate((ratios[:1], ratios, ratios[-1:]))
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    fused = smooth[:, 0] * (smooth[:, 1] + 0.1)
    least = min(fused.std(), fused.max())
    section = [0] * len(elements)
    for element, (parent, name, _, _) in enumerate(elements[1:], 1):
        section[element] = element if name in CONTAINERS else section[parent]
    sections = np.array([section[element] for element, _, _ in nodes])
    alone = ratios[:, 0] * (ratios[:, 1] + 0.1) >= least
    chosen = np.isin(sections, sections[alone]) if alone.any() else True
    return np.where((fused >= least) & chosen, sizes, 0).tolist()


def sums_inside(nodes: list[tuple[int, int, str]], values: list[int], elements: list[tuple[int, str, int, int]]) -> list[int]:
    """For each element, the sum of the values of all nodes in it."""
    sums = [0] * len(elements)
    for (element, _, _), value in zip(nodes, values, strict=True):
        sums[element] += value
    for element in range(len(elements) - 1, 0, -1):
        sums[elements[element][0]] += sums[element]
    return sums


def hidden_elements(nodes: list[tuple[int, int, str]], elements: list[tuple[int, str, int, int]]) -> list[bool]:
    """Whether each element is, or lies in, an aside.

    One that holds most of the article-like text and of the punctuation is none,
    if it may wrap a page or if no sentence stands outside all asides.
    """
    marks = [len(PUNCTUATION.findall(text)) for _, _, text in nodes]
    aside = [False] * len(elements)
    for element, (parent, _, _, kind) in enumerate(elements[1:], 1):
        aside[element] = kind > 0 or aside[parent]
    if not any(aside):
        return aside
    outside = any(count and not aside[element] for (element, _, _), count in zip(nodes, marks, strict=True))
    held, marked = (sums_inside(nodes, values, elements) for values in (article_weights(nodes, elements), marks))
    hidden = [False] * len(elements)
    for element, (parent, _, _, kind) in enumerate(elements[1:], 1):
        most = 2 * held[element] > held[0] and 2 * marked[element] > marked[0]
        hidden[element] = hidden[parent] or kind > 0 and not (most and (kind == 1 or not outside))
    return hidden


def article_element(nodes: list[tuple[int, int, str]], elements: list[tuple[int, str, int, int]]) -> int:
    """The smallest container of all article-like text and of the heading above it."""
    weights = article_weights(nodes, elements)
    level = [7] * len(elements)
    for element, (parent, name, _, _) in enumerate(elements[1:], 1):
        level[element] = int(name[1]) if name in HEADINGS else level[parent]

    def container() -> tuple[int, list[bool]]:
        inside = sums_inside(nodes, weights, elements)
        # Elements that hold everything lie in each other, and inner ones have higher numbers.
        found = max(e for e, held in enumerate(inside) if held == inside[0])
        while elements[found][1] not in CONTAINERS:
            found = elements[found][0]
        around = found
        while around > 0 and elements[around][1] not in ("article", "main"):
            around = elements[around][0]
        found = around or found
        return found, within(found, elements)

    found, belongs = container()
    first = next(k for k, (element, _, _) in enumerate(nodes) if belongs[element])
    highest = min((level[element] for element, _, _ in nodes if belongs[element]), default=7)
    above = min(((level[element], -k) for k, (element, _, _) in enumerate(nodes[:first])), default=(7, 0))
    if above[0] < highest:
        weights[-above[1]] += 1
        found, _ = container()
    return found


def within(outer: int, elements: list[tuple[int, str, int, int]]) -> list[bool]:
    """Whether each element is ``outer`` or lies in it."""
    belongs = [outer == 0] + [False] * (len(elements) - 1)
    for element in range(1, len(elements)):
        belongs[element] = element == outer or belongs[elements[element][0]]
    return belongs


def main_text(html: str) -> str:
    """The article's text: blocks in page order, joined by one space."""
    nodes, elements = text_nodes(html)
    nodes = [(element, block, unescape(text)) for element, block, text in nodes]
    filled = [node for node in nodes if node[2].strip()]
    if not filled:
        return ""
    hidden = hidden_elements(filled, elements)
    filled = [node for node in filled if not hidden[node[0]]]
    if not filled:
        return ""
    belongs = within(article_element(filled, elements), elements)
    pieces, last = [], None
    for element, block, text in nodes:
        if belongs[element] and not hidden[element]:
            pieces.append(text if block == last else " " + text)
            last = block
    return SPACE.sub(" ", "".join(pieces)).strip()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Character references are decoded and white space is collapsed. A null or
    empty page, or one without text outside menus and the like, gives an empty
    text. Repeated rows give repeated results; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = [main_text(html or "").encode("utf-8", "replace").decode() for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
