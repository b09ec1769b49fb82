"""The main text of web pages, by two passes of rules over text blocks.

A page is cut into blocks at every tag that starts a new line; those in menus,
footers, adverts and the like are left out. The first pass decides what it can
from a block's length, share of link text and density of stop words. The second gives each short block left over the
label of its nearest decided neighbours.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodflow.sources.tables import read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that it was for on are with as be by at this have from or an not "
    "der die das und ist nicht ein eine den von zu mit des auf im dem als auch es "
    "le la les et est un une du dans que qui pour pas sur au par il elle "
    "el los las y es una en por para con no se del lo su al más".split())
LONG, SHORT = 200, 70
DENSE, SPARSE = 0.3, 0.1
MAX_LINKS = 0.5

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
MAIN = frozenset(["article", "main"])
BOILERPLATE = frozenset("nav footer aside form menu dialog button select head svg object".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Names, as parts of a class or id, of what surrounds an article.
NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|"
                   r"side-?bar|comments?|replies|menu|nav\w*|breadcrumbs?|footer|share|social|related|newsletter|"
                   r"subscribe)(?:$|[\s_-])", re.IGNORECASE)
# Classes that describe a layout ("no-sidebar") rather than the element.
LAYOUT = re.compile(r"(?:no|not|without|has|with)[_-]", re.IGNORECASE)
# A quote opens a value only after "="; a tag that never closes takes the rest
# of the page. So each character is read once, however broken the page is.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"
                 r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|(\S++)))?+")


@dataclass
class Block:
    """A run of text: inside an article or not, inside boilerplate or not."""

    main: bool
    around: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _surrounds(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds menus, adverts or the like."""
    if tag in BOILERPLATE or (tag == "header" and not in_main):
        return True
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden":
            found = tag not in MAIN
        elif name == "role":
            found = value.lower() in ROLES
        else:
            names = [v for v in value.split() if NAMES.search(v) and not LAYOUT.match(v)] if name in ("class", "id") else []
            # An article is one whatever its class, but a reader's comment can be marked up as an article, too.
            found = bool(names) and (tag not in MAIN or any("comment" in v.lower() for v in names))
        if found and tag not in ("html", "body"):
            return True
    return False


def split_blocks(html: str) -> list[Block]:
    """The text blocks of a page, in order, without scripts, styles and comments."""
    blocks, at, links = [Block(False, False)], 0, 0
    main = skip = 0
    skipped = ""

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            blocks[-1].linked += len(text) if links else 0

    while (found := TAG.search(html, at)) is not None:
        add(unescape(html[at:found.start()]))
        at, (closing, tag, attributes) = found.end(), found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                blocks[-1].parts.append(" ")
            continue
        if skip:
            skip += (tag == skipped and tag not in VOID) * (-1 if closing else 1)
        elif not closing and tag not in VOID and _surrounds(tag, attributes, main > 0):
            skip, skipped = 1, tag
        if tag in MAIN and not skip:
            main = max(0, main + (-1 if closing else 1))
        links = 0
        blocks.append(Block(main > 0, skip > 0))
    add(unescape(html[at:]))
    return blocks


def _density(text: str) -> float:
    """The share of stop words among a text's words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / max(1, len(words))


def _first_pass(text: str, block: Block, known_language: bool) -> bool | None:
    """True for main text, False for anything else, None if it is too short to tell."""
    if block.linked > MAX_LINKS * len(text):
        return False
    if block.main:
        return True
    if not known_language:
        return True if len(text) >= SHORT else None
    density = _density(text)
    if len(text) >= SHORT and density >= DENSE:
        return True
    return False if len(text) >= LONG and density < SPARSE else None


def main_text(html: str | None) -> str:
    """The blocks of main text, one to a line; empty for null or empty pages.

    An article element vouches for all of its blocks but menus and the like.
    Elsewhere a short block goes with the nearest decided ones, with main text
    if those on both sides are as near, and counts as main text on a page that
    decides nothing.
    """
    blocks = [(text, b) for b in split_blocks(html or "")
              if not b.around and (text := " ".join("".join(b.parts).split()))]
    # On a page in another language stop words tell nothing; length and links have to do.
    known_language = _density(" ".join(text for text, _ in blocks)) >= SPARSE / 2
    labels = [_first_pass(text, b, known_language) for text, b in blocks]
    nearest = [[(len(labels), True)] * len(labels) for _ in range(2)]
    for side, order in zip(nearest, (range(len(labels)), reversed(range(len(labels))))):
        distance, label = len(labels), True
        for i in order:
            distance, label = (0, labels[i]) if labels[i] is not None else (distance + 1, label)
            side[i] = (distance, label)
    keep = [min(a, b, key=lambda x: (x[0], not x[1]))[1] for a, b in zip(*nearest)]
    return "\n".join(text for (text, _), k in zip(blocks, keep) if k)


@F.pandas_udf(StringType())
def extract(html: pd.Series) -> pd.Series:
    """``main_text`` of a column of pages."""
    return html.map(main_text, na_action=None)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", extract("html").alias("text"))
                 .withColumn("n_chars", F.length("text").cast("long")))
