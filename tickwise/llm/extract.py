"""Main text of web pages by two-pass block rules.

The first pass judges each block of a page by where it stands and by its stop
words, length and links.  Blocks too short to judge, such as headings and one-word
paragraphs, then take the label of the nearest decided block."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in is it that for on with as was at by be this are from or an not have has but they he she you we his her
der die das und in zu den mit von ist im ein eine nicht auf für auch dem des als sich es an er sie wir so aus bei nach
le la les de des et un une en est que qui dans pour sur par au aux avec ne pas ce il elle nous vous plus du son sa
el los las del y que en un una por con para es se no lo su al como más pero sus le ya o este
""".split())

DROPPED = "script|style|noscript|template|svg|math|iframe|object|canvas|select|textarea|button|title"
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td
tfoot th thead tr ul""".split())
SECTIONS = frozenset("""article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav
ol section table td ul""".split())
ASIDE = frozenset("aside dialog fieldset footer form menu nav".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Class, id and role names are hints.  One tells of something beside an article if it is made
# of these words alone, or of these and words that only say where or what kind of box it is:
# `share-buttons` does, `market-share` and `side-effects` do not.
ASIDE_WORD = re.compile(
    r"(?:ad|advert|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|cookie|consent|gdpr|notice|popup|modal|"
    r"overlay|newsletter|subscribe|subscription|signup|login|search|nav|navbar|navigation|menu|breadcrumb|sidebar|side|aside|"
    r"widget|related|recommended|share|sharing|social|footer|masthead|siteheader|topbar|toolbar|pagination|pager|comment|"
    r"commentlist|disqus|replies|respond|complementary|contentinfo)s?", re.I)
BOX_WORD = re.compile(
    r"\d*|(?:area|article|bar|block|body|bottom|box|button|card|col|column|container|desktop|entry|footer|form|global|google|group|"
    r"header|holder|icon|inner|item|js|layout|left|link|list|main|message|mobile|module|outer|page|panel|pane|post|primary|region|"
    r"right|row|secondary|section|site|slot|sticky|story|text|thread|title|top|unit|user|wp|wrap|wrapper|zone)s?", re.I)
WHOLE_NAMES = frozenset(("site-header", "skip-link"))
# A name that starts so tells what a page has elsewhere.
STATES = frozenset("has with without no is not show hide".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
# Of the words above, what often outweighs the article that it belongs to; any name with one counts.
REPLIES = re.compile(r"comment|disqus|replies|respond|related|recommended", re.I)
HIDDEN = re.compile(r"""\shidden(?:[\s=/>]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAMES = re.compile(r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<drop>{DROPPED})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=drop)\s*>|\Z)"
    r"|<(?P<end>/)?(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.I | re.S)

LONG, SHORT = 200, 70          # characters
MANY_LINKS, FEW_STOPS, MANY_STOPS = 0.5, 0.05, 0.15
MOST, ELSEWHERE = 0.5, 0.25
DEEPEST = 512                   # sections inside each other; deeper ones stand side by side, as in browsers
# What a section says about the text in it.
PLAIN, UNSEEN, BESIDE, WRAPPER, THREAD, MAIN, ARTICLE, LISTED = range(8)


@dataclass
class Block:
    """A run of text between block tags."""

    section: tuple[int, ...]        # the sections around it, outermost first
    aside: bool                     # inside something that stands beside the article
    article: int                    # 2 inside an article element, 1 inside a main element only
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _hints(attributes: str, ids: bool) -> tuple[list[str], bool]:
    """The names in a tag that tell of something beside an article, and whether
    another name says that it holds the article."""
    names = [n for kind, value in NAMES.findall(attributes) if ids or kind.lower() != "id"
             for n in value.strip("\"'").lower().split()]
    found = []
    for name in names:
        parts = re.split("[-_]+", name)
        known = [p for p in parts if ASIDE_WORD.fullmatch(p)]
        if name in WHOLE_NAMES or known and parts[0] not in STATES and (
                any(map(REPLIES.match, known)) or all(p in known or BOX_WORD.fullmatch(p) for p in parts)):
            found.append(name)
    return found, not CONTENT_NAMES.isdisjoint(names)


def _without_open_end(page: str) -> str:
    """A page without a tag that its end cuts off.  Nothing after the last > can be a tag."""
    cut = re.compile("<[a-zA-Z/!?]").search(page, page.rfind(">") + 1)
    return page[:cut.start()] if cut else page


def blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in page order."""
    page = _without_open_end(page)
    found: list[Block] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]            # tag, number, article
    sections = [(0, PLAIN)]                                     # the number of the section around it, kind
    link, now = False, None
    for m in TOKEN.finditer(page):
        text, tag = m["text"], m["tag"]
        if text is not None:
            if now is None:
                now = Block(tuple(s[1] for s in stack), False, stack[-1][2])
                found.append(now)
            now.parts.append(text)
            if link:
                now.linked += len(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in ("html", "head"):     # what a head may hold shows no text, and anything else ends it
            now = None
            continue
        if tag == "a":
            link = not m["end"]
        elif tag == "br" and now is not None:
            now.parts.append(" ")
        if tag in BLOCKS:
            now, link = None, False
        rest = m["rest"]
        hidden, names, holds_article = False, [], False
        if rest and not m["end"]:
            hidden = bool(HIDDEN.search(rest))
            # Beside sections, an id is only a place to link to.
            names, holds_article = _hints(rest, ids=tag in SECTIONS)
        marked = hidden or bool(names)
        if tag not in SECTIONS and not (marked and tag not in VOID):
            if m["end"] and any(s[0] == tag for s in stack):        # a marked element such as a span
                del stack[max(i for i, s in enumerate(stack) if s[0] == tag):]
                now = None
            continue
        if m["end"]:
            open_ = [i for i, s in enumerate(stack) if s[0] == tag]
            if open_:
                del stack[open_[-1]:]
        elif not rest.endswith("/"):
            if tag == stack[-1][0] == "td" or len(stack) > DEEPEST:     # a cell ends where the next one starts
                stack.pop()
            _, around, article = stack[-1]
            article = max(article, {"main": 1, "article": 2}.get(tag, 0))
            if tag == "main":
                kind = MAIN
            elif tag == "article":
                kind = LISTED if marked else ARTICLE
            elif tag == "body":
                kind = PLAIN
            elif hidden:
                kind = UNSEEN
            # A header of the page stands beside the article, one inside it may hold its title.
            elif tag in ASIDE and tag != "form" or tag == "header" and not article:
                kind = BESIDE
            elif marked or tag == "form":
                kind = THREAD if any(map(REPLIES.search, names)) and not holds_article else WRAPPER
            else:
                kind = PLAIN
            stack.append((tag, len(sections), article))
            sections.append((around, kind))
            now = None
    for b in found:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    found = [b for b in found if b.text]
    aside = _asides(found, sections)
    for b in found:
        b.aside = aside[b.section[-1]]
    return found


def _asides(found: list[Block], sections: list[tuple[int, int]]) -> list[bool]:
    """Whether each section stands beside the article.

    Marks hold for all that is inside, but some only name the layout of a wrapper
    around the article.  So a main element is never beside it, and a form or a named
    wrapper is not if it holds most of the page's text.  Neither is an article that
    is the only one in such a wrapper; more of them are a list of teasers or comments.
    The last two hold unless an article outside of all marks has a fair share of the text.
    """
    marks = (UNSEEN, BESIDE, WRAPPER, THREAD)
    size, articles = [0] * len(sections), [0] * len(sections)
    marked = [False] * len(sections)
    for n, (around, kind) in enumerate(sections):
        marked[n] = kind != MAIN and (marked[around] or kind in marks)
    elsewhere = 0
    for b in found:
        own = max(len(b.text) - b.linked, 0)
        size[b.section[-1]] += own
        elsewhere += own * (b.article > 0 and not marked[b.section[-1]])
    for n in range(len(sections) - 1, 0, -1):
        around, kind = sections[n]
        size[around] += size[n]
        articles[around] += 1 if kind in (ARTICLE, LISTED) else articles[n]
    beside = [0] * len(sections)        # the outermost section that puts this one beside the article
    for n, (around, kind) in enumerate(sections[1:], 1):
        alone = elsewhere < ELSEWHERE * size[n]
        beside[n] = beside[around]
        outer = sections[beside[n]][1]
        if outer == UNSEEN:
            continue
        if kind == MAIN or kind == ARTICLE and outer == WRAPPER and articles[beside[n]] == 1 and alone:
            beside[n] = 0
        elif kind == UNSEEN or not beside[n] and (
                kind in (BESIDE, THREAD) or kind == WRAPPER and not (alone and size[n] > MOST * size[0])):
            beside[n] = n
    return [n > 0 for n in beside]


def judge(block: Block) -> bool | None:
    """Whether a block is main text; None if it is too short or too mixed to tell."""
    if block.aside:
        return False
    size = len(block.text)
    if block.linked > MANY_LINKS * size:
        # In an article, links may be a linked paragraph or its references.
        return None if block.article == 2 or block.article and size < SHORT else False
    words = block.text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    if size >= SHORT and stops >= MANY_STOPS or size >= LONG and (stops >= FEW_STOPS or block.article):
        return True
    return None


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none.

    An undecided block takes the label of the nearest decided one, where those that
    share more of its surrounding sections count as nearer, then those fewer blocks
    away, then main text.  What stands beside an article tells nothing about its
    neighbours.  If nothing is decided as main text, all that does not
    stand beside an article is kept.
    """
    found = blocks(page or "")
    labels = [judge(b) for b in found]
    if True not in labels:
        return "\n".join(b.text for b in found if not b.aside)
    before = _nearest(found, labels, range(len(found)))
    after = _nearest(found, labels, range(len(found) - 1, -1, -1))
    keep = [max(x for x in (before[i], after[i]) if x)[2] if label is None else label for i, label in enumerate(labels)]
    return "\n".join(b.text for b, k in zip(found, keep) if k)


def _nearest(found: list[Block], labels: list[bool | None], order: range) -> list[tuple[int, int, bool] | None]:
    """For each undecided block the best decided one passed so far: shared sections,
    minus the distance, and the label.  Only the last decided block of each section
    can be the best, so few are compared."""
    out: list[tuple[int, int, bool] | None] = [None] * len(found)
    last: dict[int, tuple[int, bool]] = {}      # section number: place and label of the last decided block in it
    for i in order:
        if found[i].aside:
            continue
        if labels[i] is not None:
            last.update(dict.fromkeys(found[i].section, (i, labels[i])))
        else:
            for depth in range(len(found[i].section) - 1, -1, -1):
                if near := last.get(found[i].section[depth]):
                    out[i] = (depth, -abs(near[0] - i), near[1])
                    break
    return out


@F.pandas_udf(StringType())
def _main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text)


def extracted(page: Column) -> Column:
    """Main text of an HTML column; null and empty pages give an empty text."""
    return _main_text(F.coalesce(page, F.lit("")))
