"""The main text of raw web pages, by rules over blocks in two passes.

A page is cut into blocks at the tags that start a new line. The first pass decides each block
from where it stands or, outside of articles and of what is marked as something else, from its
share of stop words, its length and its share of linked text. Short
blocks without a clear sign stay open; the second pass gives them the decision of the nearest
decided block, the one after if two are equally near, since headings belong to what follows.

Stop words are known for English, German, French and Spanish. Where most of the long text has too
few of them, the page counts as written in another language, and long blocks are main text unless
they are linked.

A null page, or one without main text, gives the empty string. Unclosed and stray tags are
read as browsers do: an element ends at the latest with the one around it, and a tag that never
ends takes in the rest of the page. Time grows in proportion to a page's length.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, declarations, elements whose content is never text, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|canvas|textarea|select|title)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.I | re.S)
# Tags inside a line of text; every other tag starts a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "nobr q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold blocks, and those of them that never hold the main text.
HOLDERS = set("article aside blockquote body button details dialog div dl fieldset figure footer "
              "form header main menu nav ol section table td th tr ul".split())
ASIDE = set("aside button dialog footer form menu nav".split())
# Words in a class, id or role that mark what surrounds an article. Wrappers of whole pages have
# such names too, as in ``content-sidebar-wrap``; they are known by the article in them.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|"
    r"contentinfo|cookies?|discussion|disqus|footer|gdpr|login|masthead|menu|modal|nav\w*|"
    r"newsletter|notice|pagination|popup|promo\w*|recommended|related|replies|respond|share|"
    r"sharing|sidebar|sign-?up|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none""", re.I)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = set("""
    a an and are as at be but by for from has have he in is it not of on or she that the they
    this to was were which will with you
    aber als auch auf das dem den der des die ein eine er es für im in ist mit nicht sich sie
    sind und von war wie wird zu
    au aux avec ce ces dans de des du elle en est et il la le les mais ne nous par pas pour que
    qui se sont sur un une vous
    al como con del el ella en era es esta la las lo los más no para pero por que se su sus un
    una y
    """.split())
WORD = re.compile(r"[^\W\d_]+")
# Chinese, Japanese and Korean characters; one says as much as three letters.
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")

LONG = 140          # characters from which a block can be main text on its own
STOP_SHARE = 0.15   # of a running text's words at least
LINK_SHARE = 0.5    # of a menu's characters at least
MAIN, OTHER, OPEN = True, False, None


def _blocks(page: str) -> list[tuple[str, int, bool | None]]:
    """Each block's text, its linked characters and what its place says about it."""
    blocks: list[tuple[str, int, int]] = []
    # Of every holder: what it says itself, the number of the one around it, and whether nothing
    # in it can be main text. The first stands for the page.
    own: list[bool | None] = [OPEN]
    around, barred = [0], [False]
    holders: list[tuple[str, int]] = []  # the open ones, and of them those ...
    opened: Counter[str] = Counter()     # by name,
    inside: list[str] = []               # that hold main text,
    marked: list[int] = []               # that only their names mark as something else
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, linked, holders[-1][1] if holders else 0))
        parts.clear()
        linked = 0

    for tag in MARKUP.finditer(page):
        text, at = page[at:tag.start()], tag.end()
        parts.append(text)
        linked += len(text) * in_link
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag[2]
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if name not in HOLDERS:
            continue
        if tag[2]:
            if opened[name]:
                held = None
                while held != name:
                    held, i = holders.pop()
                    opened[held] -= 1
                    if own[i] is MAIN:
                        inside.pop()
                    if marked and marked[-1] == i:
                        marked.pop()
            continue
        outer, new = holders[-1][1] if holders else 0, len(own)
        marks = " ".join(m[1].strip("\"'") for m in NAMED.finditer(tag[4]))
        # An article's own classes also hold its topics, as in ``category-social``.
        named = name not in ("body", "main") and any(
            name != "article" or word[0][0] not in "-_" for word in ASIDE_WORDS.finditer(marks))
        never = bool(barred[outer] or name in ASIDE or name == "header" and not inside
                     or HIDDEN.search(tag[4]))
        place = OTHER if never or named else OPEN
        if named and not never:
            marked.append(new)
        # Articles in a marked part of another article are comments on it or related ones.
        elif not never and (name == "main" or name == "article"
                            and not (marked and "article" in inside)):
            place = MAIN
            inside.append(name)
            for i in marked:
                own[i] = OPEN
            marked.clear()
        own.append(place)
        around.append(outer)
        barred.append(never)
        holders.append((name, new))
        opened[name] += 1
    parts.append(page[at:])
    close()
    for i, outer in enumerate(around):
        if own[i] is OPEN:
            own[i] = own[outer]
    return [(text, linked, own[i]) for text, linked, i in blocks]


def _has_stop_words(text: str) -> bool:
    words = WORD.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) >= STOP_SHARE * len(words)


def _decided(blocks: list[tuple[str, int, bool | None]]) -> list[bool | None]:
    """The first pass: what each block is, as far as it can be told without its neighbours."""
    found, running = [], {}
    for i, (text, linked, place) in enumerate(blocks):
        if place is OPEN and linked >= LINK_SHARE * len(text):
            place = OTHER
        elif place is OPEN and len(text) + 2 * len(WIDE.findall(text)) >= LONG:
            running[i] = _has_stop_words(text)
        found.append(place)
    known = sum(len(blocks[i][0]) * (1 if own else -1) for i, own in running.items()) >= 0
    for i, own in running.items():
        found[i] = own or not known
    return found


def main_text(page: str | None) -> str:
    """The page's main blocks in order, one a line."""
    blocks = _blocks(page or "")
    first = _decided(blocks)
    near: list[tuple[float, bool]] = [(float("inf"), False)] * len(blocks)
    for order in (reversed(range(len(blocks))), range(len(blocks))):
        distance, label = float("inf"), False
        for i in order:
            distance, label = (0, first[i]) if first[i] is not OPEN else (distance + 1, label)
            if distance < near[i][0]:
                near[i] = distance, label
    return "\n".join(text for (text, _, _), (_, label) in zip(blocks, near) if label)


def extract_main_text(page: Column) -> Column:
    """The main text (``string``) of a column of HTML pages."""
    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extracted(page)
