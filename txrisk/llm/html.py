"""Main text of web pages by two passes of block rules.

A page is cut into text blocks at its block-level tags. The first pass judges each block by
itself, from the part of the page it stands in, the share of its characters inside links, its
length, and the share of stop words among its words: running prose is full of them, menus and
notices are not. Short blocks outside marked-up articles are left open. The second pass gives
every open block the label of its nearest decided neighbours.

Class names and forms are only hints at page furniture, as layouts use them around whole pages
too: an article inside counts all the same, and where a page has no main text outside such
elements, the outermost of them are looked into.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read, steps, with_fields

#: Frequent function words of the languages the rules cover.
STOP_WORDS = frozenset(
    # English
    "a about after all also an and are as at be been but by can could do for from had has have he her his how i if in into "
    "is it its more no not of on one or our she so than that the their them there they this to was we were what when which "
    "who will with would you your "
    # German
    "aber als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat im ist mit nach "
    "nicht noch oder sein sich sie sind und von vor war wie wird zu zum zur über "
    # French
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui "
    "sa se ses son sur un une vous à été "
    # Spanish
    "al con como del el ella entre era esta este fue ha hay las lo los muy más no para pero por se sin sobre su sus una y ya".split()
)
#: The attributes of a tag; a quote only encloses a value right after an equals sign.
ATTRIBUTES = r"(?:[^<>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+"
#: Elements whose content is never text. Scripts and styles without an end go on to the end of the
#: page; of the others only the text up to the next tag goes.
SILENT = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(noscript|template|svg|iframe|object|title|select|textarea|math)\b{ATTRIBUTES}>(?:.*?</\2\s*>|[^<]*)"
    rf"|<option\b{ATTRIBUTES}>[^<]*|<![^>]*>|<\?[^>]*>",
    re.S | re.I,
)
TAG = re.compile(rf"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})>")
UNFINISHED_TAG = re.compile(r"</?[a-zA-Z][^<>]*\Z")
WORD = re.compile(r"[^\W\d_]+")
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements around page furniture, and words in class names, ids and roles that mark it.
FURNITURE = frozenset("nav footer aside button dialog menu".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice "
    "notices pager pagination popup promo promoted promotion recommended related replies reply respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
ARTICLE = frozenset("article main".split())
#: Elements that open or close a block, and those of them that can enclose others.
ENCLOSING = frozenset(
    "article aside blockquote body button details dialog div dl fieldset figure footer form header html main menu nav ol "
    "section table tbody td th thead tr ul".split()
)
BLOCK = ENCLOSING | frozenset("address caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary title".split())

#: Thresholds of the first pass: link density, characters, and stop-word density. Long blocks
#: need fewer stop words.
MOST_LINKS, ALL_LINKS, SHORT, LONG, FEW_STOP_WORDS, MANY_STOP_WORDS = 0.33, 0.9, 70, 200, 0.15, 0.30


class Block(NamedTuple):
    text: str
    linked: int
    furniture: bool
    #: Elements around the block, up to its article, that hint at page furniture.
    hints: int
    article: bool


def blocks_of(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, white space inside a block turned into one space."""
    page = SILENT.sub(" ", page)
    stack: list[tuple[str, bool, int, bool]] = []
    text: list[str] = []
    linked, links, at = 0, 0, 0

    def block() -> Iterator[Block]:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            _, furniture, hints, article = stack[-1] if stack else ("", False, 0, False)
            yield Block(joined, linked, furniture, hints, article)

    for tag in TAG.finditer(page):
        piece = page[at : tag.start()]
        text.append(piece)
        linked += len(piece.strip()) if links else 0
        at = tag.end()
        closes, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name == "a":
            links = 0 if closes else 1
        elif name == "br":
            text.append(" ")
        elif name in BLOCK:
            yield from block()
            text, linked = [], 0
            if name not in ENCLOSING:
                continue
            if closes:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if depth is not None:
                    del stack[depth:]
            elif not attributes.endswith("/"):
                _, furniture, hints, article = stack[-1] if stack else ("", False, 0, False)
                words = {w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower())}
                marked = name == "form" or not words.isdisjoint(FURNITURE_WORDS)
                if name in ARTICLE:
                    # A comment can be marked up as an article as well; both names tell.
                    hints = hints if marked else 0
                elif name not in ("body", "html"):
                    hints += marked
                furniture = furniture or name in FURNITURE or (name == "header" and not article)
                stack.append((name, furniture, hints, article or name in ARTICLE))
    text.append(UNFINISHED_TAG.sub("", page[at:]))
    yield from block()


def link_share(block: Block) -> float:
    return block.linked / len(block.text)


def first_pass(block: Block, in_list: bool = False) -> bool | None:
    """True for main text, False for the rest of the page, None if the block alone can't tell.

    ``in_list`` says that a block next to it consists of links. Inside an article only lists of
    links are ruled out at once: a single link can be a paragraph of its own there.
    """
    if link_share(block) > MOST_LINKS:
        return None if block.article and not in_list else False
    words = WORD.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
    if len(block.text) < SHORT:
        return None
    if stops >= (FEW_STOP_WORDS if len(block.text) >= LONG else MANY_STOP_WORDS):
        return True
    # Without links it may as well be a table, code or a language that the list doesn't cover.
    return None if stops >= FEW_STOP_WORDS or block.article or not block.linked else False


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Open blocks take the label of the nearest decided block; at equal distance, or without
    any decided block, they count as main text if one of the nearest does."""
    before, after = [], []
    for seen, order in ((before, range(len(labels))), (after, range(len(labels) - 1, -1, -1))):
        nearest = None
        for i in order:
            nearest = (i, labels[i]) if labels[i] is not None else nearest
            seen.append(nearest)
    after.reverse()
    found = []
    for i, (left, right) in enumerate(zip(before, after)):
        near = [(abs(i - side[0]), not side[1]) for side in (left, right) if side]
        found.append(not min(near)[1] if near else True)
    return found


def has_article(blocks: list[Block], labels: list[bool | None]) -> bool:
    return any(b.article and label is not False for b, label in zip(blocks, labels))


def judged(blocks: list[Block]) -> list[bool | None]:
    """The labels of the first pass. Where a page marks its article, open blocks outside are not part of it."""
    lists = [False, *(link_share(b) > ALL_LINKS for b in blocks), False]
    labels = [first_pass(b, lists[i + 1] and (lists[i] or lists[i + 2])) for i, b in enumerate(blocks)]
    marked = has_article(blocks, labels)
    return [False if marked and label is None and not b.article else label for b, label in zip(blocks, labels)]


def main_text(page: str) -> str:
    """The main text of one page: its blocks joined by line ends; empty if there is none.

    Page furniture is left out before the passes, so it has no say in what stands beside it.
    """
    found = [b for b in blocks_of(page) if not b.furniture]
    blocks = [b for b in found if not b.hints]
    labels = judged(blocks)
    for hints in sorted({b.hints for b in found if b.hints}):
        if True in labels or has_article(blocks, labels):
            break
        inside = [b for b in found if b.hints <= hints]
        if True in judged(inside):
            blocks, labels = inside, judged(inside)
    return "\n".join(b.text for b, kept in zip(blocks, second_pass(labels)) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of the column ``html``, and drops ``html``.

    A null or empty page, or one without main text, gives the empty text. An existing column
    ``text`` is replaced; all other columns pass through.
    """
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "html"):
                texts = pa.array([main_text(p or "") for p in part.column("html").to_pylist()], pa.string())
                rest = part.drop_columns(["html"])
                yield pa.RecordBatch.from_arrays([*rest.columns, texts], names=[*rest.schema.names, "text"])

    return pages.mapInArrow(run, with_fields(pages.drop("html"), text="string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, ready to be added to a corpus of documents."""
    texts = extract_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
