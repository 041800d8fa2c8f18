"""The main text of web pages, by tag-path ratios.

Every text of a page hangs at a path of tags from the root. Texts at the same path are
of one kind: their length and punctuation, set against how many pieces they come in,
tell prose from menus. The ratios are smoothed over neighbouring paths, fused into one
score, and cut at a threshold that each page sets itself. Paths above it are the content
and show which element holds the article. The headings, lists, tables and quotes of that element belong to
it, however short. Loose text in a box of its own has to pass by its own ratio, also there.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Start, end and other tags with quoted attributes, comments, and doctypes.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<[!?][^>]*>"
                 r"|<(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)"
                 r"(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's own words.
ASIDE = {"nav", "footer", "aside", "form", "head", "button", "select", "menu", "dialog", "svg",
         "template", "object", "canvas", "audio", "video"} | RAW
BLOCKS = set("""address article aside blockquote body center dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
# Names that sites give to the parts around an article.
AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?"
                    r"|consent|disqus|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promo"
                    r"|related|replies|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:$|[\s_-])",
                    re.I)
# Elements that are never around the article, whatever their names say: sites also name the page's
# state there, such as has-sidebar or comments-open.
HOLDERS = {"html", "body", "main", "article"}
# Elements that may hold an article's paragraphs, lists and tables together.
CONTAINERS = HOLDERS | {"div", "section", "td", "center"}
# Elements that only group others: text right in one of them is no paragraph, item or cell.
BOXES = {"div", "section", "center"}
# Start tags that end an open element of these names, up to the nearest of the others.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
PUNCTUATION = re.compile(r"[.,;!?…。、，؟।]")


class Element:
    """An open tag: its step in tag paths, and whether it or only its name says that it is around."""

    def __init__(self, name: str, around: bool, named: bool):
        self.name, self.around, self.named = name, around, named
        self.step = name if name in BLOCKS else ""


class Block:
    """One run of text between block tags, with the elements that it lies in."""

    def __init__(self, inside: tuple[Element, ...]):
        self.inside, self.parts, self.linked, self.words = inside, [], 0, ""
        self.path = tuple(e.step for e in inside if e.step)

    @property
    def around(self) -> bool:
        return any(e.around or e.named for e in self.inside)


def blocks(page: str) -> list[Block]:
    """The page's blocks in order."""
    stack: list[Element] = []
    out = [Block(())]

    def turn() -> None:
        out.append(Block(tuple(stack)))

    def text(raw: str) -> None:
        if raw:
            raw = html.unescape(raw)
            out[-1].parts.append(raw)
            if any(e.name == "a" for e in stack):
                out[-1].linked += len(raw.strip())

    def close(names: set[str], stop: set[str]) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k].name in names:
                del stack[k:]
                return
            if stack[k].name in stop:
                return

    at = 0
    while tag := TAG.search(page, at):
        text(page[at:tag.start()])
        at = tag.end()
        if tag["data"]:
            text(tag["data"])
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if tag["close"]:
            if any(e.name == name for e in stack):
                close({name}, set())
        elif name not in VOID:
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if name in BLOCKS:
                close({"p"}, {"article", "body", "div", "li", "section", "td", "table", "button"})
            if name in ENDS:
                close(*ENDS[name])
            marks = " ".join(m.strip("\"'") for m in MARKS.findall(tag["rest"]))
            around = (name in ASIDE or bool(HIDDEN.search(tag["rest"]))
                      or name == "header" and not any(e.name in ("article", "main") for e in stack))
            stack.append(Element(name, around, name not in HOLDERS and bool(AROUND.search(marks))))
        elif name in ("br", "wbr"):
            if name == "br":
                text(" ")
            continue
        if name in BLOCKS:
            turn()
    text(page[at:])
    for block in out:
        block.words = " ".join("".join(block.parts).split())
    return [b for b in out if b.words]


def held(found: list[Block]) -> dict[Element, int]:
    """Characters outside links in every element."""
    sizes: dict[Element, int] = defaultdict(int)
    for block in found:
        for element in block.inside:
            sizes[element] += max(0, len(block.words) - block.linked)
    return sizes


def home(found: list[Block]) -> Element | None:
    """The outermost article, or else main, element with more than half of the text."""
    sizes = held(found)
    half = sum(max(0, len(b.words) - b.linked) for b in found) / 2
    return next((e for name in ("article", "main") for e in sizes if e.name == name and sizes[e] > half), None)


def overrule_names(found: list[Block]) -> None:
    """Clear the names of elements that hold most of the text and the article with it.

    Long reader comments may also hold most of a page's text, but not its first-level
    heading or, on a page without one, its article element.
    """
    if not any(e.named for b in found for e in b.inside):
        return
    own = [b for b in found if not any(e.around for e in b.inside)]
    sizes, seat = held(own), home(own)
    half = sum(max(0, len(b.words) - b.linked) for b in own) / 2
    marked = ([b for b in own if any(e.name == "h1" for e in b.inside)]
              or [b for b in own if seat in b.inside][:1])
    for element, size in sizes.items():
        if element.named and size > half and (not marked or any(element in b.inside for b in marked)):
            element.named = False


def container(prose: list[Block]) -> Element | None:
    """The article or main element of the prose, else the innermost one with nearly all of it.

    None stands for the whole page.
    """
    sizes = held(prose)
    most = 0.9 * sum(max(0, len(b.words) - b.linked) for b in prose)
    around_all = [e for e in sizes if e.name in CONTAINERS and sizes[e] >= most]
    return home(prose) or (around_all[-1] if around_all else None)


def path_ratio(chars: float, marks: float, n: float) -> float:
    """How much the ``n`` blocks at one path read like prose: long, and with punctuation."""
    return ((chars / n) * (1 + marks / n)) ** 0.5


def extract(page: str) -> str:
    """The article's blocks, white space within each made single, joined by empty lines."""
    found = blocks(page)
    overrule_names(found)
    inner = [(b, b.words) for b in found if not b.around]
    if not inner:
        return ""
    # per path: characters outside links, punctuation, and the number of blocks
    sums: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block, words in inner:
        path = sums[block.path]
        path[0] += max(0, len(words) - block.linked)
        path[1] += len(PUNCTUATION.findall(words)) * (block.linked < len(words) / 2)
        path[2] += 1
    ratio = {path: path_ratio(*own) for path, own in sums.items()}
    # paths under the same parent support each other, so a heading stands with its paragraphs
    family: dict[tuple[str, ...], float] = defaultdict(float)
    for path, value in ratio.items():
        family[path[:-1]] = max(family[path[:-1]], value)
    fused = {path: (value + family[path[:-1]]) / 2 for path, value in ratio.items()}
    best = max(fused.values())
    threshold = best / 4
    whole = container([b for b, _ in inner if fused[b.path] >= threshold])

    def content(block: Block) -> bool:
        if whole is not None and whole not in block.inside:
            return fused[block.path] >= threshold
        holder = next((e for e in reversed(block.inside) if e.step), None)
        if holder is not None and holder is not whole and holder.name in BOXES:
            # nothing speaks for loose text but its own ratio
            return ratio[block.path] >= best / 2
        return True

    return "\n\n".join(words for block, words in inner if block.linked < len(words) and content(block))


def main_text(page: Column) -> Column:
    """The article in an HTML page: no markup, menus, adverts, forms or reader comments.

    Null and empty pages, and pages without an article, give an empty text.
    """
    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.fillna("").map(extract)

    return article(page)
