"""Main text of web pages by block rules in two passes.

A page is cut into blocks of text at block-level tags. If it has an article
element, the article is what lies in it. Else the first pass decides each
block by link density, length and the density of stop words, as far as the
page's language has any here. Short blocks that these leave open take the
verdict of the nearest decided block.
Menus, forms, adverts, comments and the like are known by their tags, classes
and ids and never become blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.words import slices
from quarry.sources.tables import read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i if in is it its not of on or she that the their
they this to was we were which will with you
aber auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nicht noch nur
oder sich sie sind und von war wie wir zu zum zur
au aux avec ce ces dans de du elle en est et il ils la le les leur mais ne nous ou par pas pour qui que sa se ses son
sont sur un une vous
al como con del el ella ellos entre esta este fue ha las lo los más no para pero por porque si sin sobre su sus también
una y ya
""".split())

_DROPPED = "script|style|noscript|template|svg|math|head|title|iframe|object|select|textarea|button|canvas|audio|video"
_RAW = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>",
                  re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_NAMES = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr br td th input".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CHROME = frozenset([*_DROPPED.split("|"), "nav", "footer", "aside", "form", "menu", "dialog"])
# Parts of class names, ids and roles that mark what surrounds an article.
_CHROME_NAMES = frozenset("""
ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification
pagination popup promo promotion recommended related replies respond search share sharing sidebar signup social
sponsor sponsored subscribe toolbar widget
""".split())
# These say so only at the start of a name: "share-buttons", not "market-share".
_LEADING_NAMES = frozenset("alert discussion notice promotion search share social".split())
_PARAGRAPHS = frozenset("p li dt dd option".split())
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd".split())

MAX_LINKS, SHORT, STOPS = 0.5, 70, 0.2
# Pages with a smaller share of known stop words are in some other language.
KNOWN_LANGUAGE = 0.05


@dataclass
class Block:
    """One run of text without a block-level tag."""

    text: str
    linked: int
    within_article: bool
    verdict: bool | None = None


@dataclass
class _Open:
    name: str
    hidden: bool
    article: bool


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def end_block(self, article: bool) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(text, self.linked, article))
        self.parts, self.linked = [], 0


def _names_chrome(name: str, value: str, article: bool) -> bool:
    """Whether a class, id or role marks what surrounds an article. Text within
    one needs a name that says nothing else."""
    for part in value.split():
        if article and (name in _TEXT_TAGS or name in _INLINE):
            if part.lower() in _CHROME_NAMES - _LEADING_NAMES:
                return True
        elif any(w.lower() in _CHROME_NAMES and (i == 0 or w.lower() not in _LEADING_NAMES)
                 for i, w in enumerate(_NAMES.findall(part))):
            return True
    return False


def _is_chrome(name: str, attributes: str, article: bool) -> bool:
    if name in _CHROME or (name == "header" and not article):
        return True
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or (key == "aria-hidden" and value.lower() == "true"):
            return True
        if key == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                return True
        elif name not in ("html", "body", "article", "main"):
            if _names_chrome(name, value, article):
                return True
            if not article and "header" in value.lower():
                return True
    return False


def page_blocks(html: str) -> list[Block]:
    """Cut a page into blocks, leaving out what its markup tells apart."""
    html = _RAW.sub(" ", html)
    page, stack = _Page(), [_Open("", False, False)]
    at, link, breaks = 0, False, 0
    for tag in _TAG.finditer(html):
        text = html[at:tag.start()]
        at = tag.end()
        if text and not stack[-1].hidden:
            page.parts.append(text)
            if link:
                page.linked += len(text.strip())
            breaks = breaks if text.isspace() else 0
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name == "br":
            breaks += 1
            page.parts.append(" ")
            if breaks > 1:
                page.end_block(stack[-1].article)
            continue
        if name == "a":
            link = not closing
        if name in _INLINE:
            page.parts.append(" " if name in ("td", "th", "img", "input") else "")
            if name in _VOID or (not closing and not attributes):
                continue
        else:
            page.end_block(stack[-1].article)
            link = link and name not in _PARAGRAPHS
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
        elif name not in _VOID:
            if name not in _INLINE and stack[-1].name in _PARAGRAPHS and (stack[-1].name == "p" or stack[-1].name == name):
                stack.pop()
            over = stack[-1]
            article = over.article or name in ("article", "main")
            if name not in _INLINE or _is_chrome(name, attributes, article):
                stack.append(_Open(name, over.hidden or _is_chrome(name, attributes, article), article))
    if not stack[-1].hidden:
        page.parts.append(html[at:])
    page.end_block(stack[-1].article)
    return page.blocks


def _stop_words(text: str) -> tuple[int, int]:
    """Number of stop words and of all words."""
    words = [w.strip(".,;:!?\"'()[]*#%$&|").lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words), len(words)


def _decide(block: Block, known_language: bool) -> bool | None:
    # In the article's own element, markup alone tells what is not text.
    if block.within_article:
        return True
    if block.linked > MAX_LINKS * len(block.text):
        return False
    if len(block.text) < SHORT:
        return None
    stops, words = _stop_words(block.text)
    return stops >= STOPS * words or not known_language


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = page_blocks(html)
    if any(b.within_article for b in blocks):
        blocks = [b for b in blocks if b.within_article]
    stops, words = _stop_words(" ".join(b.text for b in blocks if not b.within_article))
    verdicts = [_decide(b, stops >= KNOWN_LANGUAGE * words) for b in blocks]
    decided = [i for i, v in enumerate(verdicts) if v is not None]
    kept, after = [], 0
    for i, block in enumerate(blocks):
        verdict = verdicts[i]
        if verdict is None:
            while after < len(decided) and decided[after] < i:
                after += 1
            near = decided[max(0, after - 1):after + 1]
            closest = min((abs(j - i) for j in near), default=0)
            # Of two equally near blocks one of the article is enough.
            verdict = any(verdicts[j] for j in near if abs(j - i) == closest)
        if verdict:
            kept.append(block.text)
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def extract_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Returns ``row`` (a struct of the other columns of the input) and ``text``.
    Null and empty pages and pages without an article have an empty text.
    Repeated pages are extracted one by one.
    """
    others = [c for c in pages.columns if c != html_column]
    rows = pages.select(F.struct(*others).alias("row"), F.col(html_column).alias("html"))
    return rows.mapInArrow(_extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_pages(read_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
