"""The main text of web pages, by two passes of rules over their blocks.

The first pass decides a block by its share of stop words, its length and its share of link text, and by
what the page's own markup says about it. Short blocks often stay open. In the second pass each open
block takes the decision of the nearest decided one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares and lengths (characters) that decide a block in the first pass.
MOST_LINKED = 0.5
LEAST_STOP_WORDS = 0.1
LEAST_LENGTH = 70

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their there
they this to was we were which will with you
aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer es für hat ich im ist
mit nach nicht noch nur oder sich sie sind so über um und uns von vor war wie wird zu zum zur
au aux avec ce ces cette comme dans de du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus pour
que qui sa se ses son sont sur un une vous
al como con del desde donde el ella ellos era es esta este fue ha hay las lo los más me mi muy no nos o para pero por
porque se sin sobre su sus también te tiene una y ya
""".split())

#: Elements that never hold an article's text, and words in class or id that mark such parts.
ASIDE_ELEMENTS = frozenset("nav footer aside form button dialog menu".split())
ASIDE_WORDS = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus
footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion related
replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
""".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
INLINE_ELEMENTS = frozenset("""
a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup
time tt u var wbr
""".split())
#: Elements without an end tag or whose end tag is often left out; they hold no other blocks.
FLAT_ELEMENTS = frozenset("""
area base col dd dt embed h1 h2 h3 h4 h5 h6 hr input li link meta option p param source tbody td tfoot th thead tr track
""".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(?:svg|math)(?=[\s/])[^>]*/>
    | <(?P<raw>script|style|title|template|noscript|svg|iframe|select|textarea)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:\s(?:[^<>"']|"[^"]*"|'[^']*')*+)?)/?>
    | </?[a-z!?][^<>]*(?:>|\Z)
    """, re.I | re.S | re.X)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    aside: bool
    article: bool


def _marked_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name, class, role or id says that it's no main text.

    In an article, ids are anchors made from headings: there only an id that is one such word counts, and none of a heading.
    """
    if name in ASIDE_ELEMENTS or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        for value in (m[2] or m[3] or m[4] or "").lower().split():
            words = re.split(r"[^a-z]+", value)
            if in_article and m[1].lower() == "id" and (len(words) > 1 or name in HEADINGS):
                continue
            if m[1].lower() == "role":
                if value in ASIDE_ROLES:
                    return True
            elif words[-1] in ASIDE_WORDS and words[0] not in ("with", "has", "no") or words[0] in ASIDE_WORDS:
                return True
    return False


def split_blocks(html: str) -> list[Block]:
    """The page's texts between block elements, in page order."""
    blocks: list[Block] = []
    within = [("", False, False)]  # open elements: name, inside an aside, inside an article
    unclosed = Counter()  # how many of them have each name
    flat = False  # the present paragraph or heading is itself marked as an aside
    parts: list[str] = []
    linked, link_from = 0, None

    def close() -> None:
        nonlocal parts, linked, link_from
        if link_from is not None:
            linked += sum(map(len, parts[link_from:]))
            link_from = 0
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(Block(text, min(linked, len(text)), flat or within[-1][1], within[-1][2]))
        parts, linked = [], 0

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "a":
            if link_from is not None:
                linked += sum(map(len, parts[link_from:]))
            link_from = None if m["end"] else len(parts)
        elif name == "br":
            parts.append(" ")
        elif name and name not in INLINE_ELEMENTS:
            close()
            flat = False
            if name in FLAT_ELEMENTS:
                flat = not m["end"] and _marked_aside(name, m["attributes"], within[-1][2])
            elif not m["end"]:
                _, aside, article = within[-1]
                aside = aside or _marked_aside(name, m["attributes"], article)
                within.append((name, aside, article or name in ("article", "main")))
                unclosed[name] += 1
            elif unclosed[name]:
                closed = None
                while closed != name:
                    closed = within.pop()[0]
                    unclosed[closed] -= 1
    parts.append(html[at:])
    close()
    return blocks


def decide(blocks: list[Block]) -> list[bool]:
    """Whether each block belongs to the main text.

    Where a page marks its article, only blocks in it can, also whole paragraphs that are links. An open block between two equally near
    decisions takes the favourable one, and open blocks of a page without any decision are main text.
    """
    marked = any(b.article and not b.aside for b in blocks)
    verdicts: list[bool | None] = []
    for b in blocks:
        words = _WORD.findall(b.text.lower())
        stops = sum(w in STOP_WORDS for w in words)
        prose = len(b.text) >= LEAST_LENGTH and stops >= LEAST_STOP_WORDS * len(words) > 0
        linked = b.linked > MOST_LINKED * len(b.text) and not (prose and b.article)
        verdicts.append(False if b.aside or linked or (marked and not b.article) else True if prose else None)

    asked = [k for k, b in enumerate(blocks) if not marked or (b.article and not b.aside)]  # neighbours in the article
    nearest = {k: (len(blocks) + 1, True) for k in asked}
    for order in (asked, asked[::-1]):
        distance, verdict = len(blocks) + 1, True
        for k in order:
            distance += 1
            if verdicts[k] is not None:
                distance, verdict = 0, verdicts[k]
            if distance < nearest[k][0] or (distance == nearest[k][0] and verdict):
                nearest[k] = (distance, verdict)
    return [nearest[k][1] if v is None else v for k, v in enumerate(verdicts)]


def main_text(html: str | None) -> str:
    """The main text's blocks, with single spaces inside and an empty line between them."""
    blocks = split_blocks(html or "")
    return "\n\n".join(b.text for b, main in zip(blocks, decide(blocks)) if main)


def extract_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``df`` with the main text of each page in the column ``text`` (replaced if there is one).

    Null and empty pages, and pages without main text, give an empty text. Every page is judged by
    itself and as a whole, so repeated rows repeat their text.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return df.withColumn(text, F.arrow_udf(extract, "string").asNondeterministic()(F.col(html)))
