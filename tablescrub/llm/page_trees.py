"""Reading HTML into a light tree, and which parts of it are never main text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

MAX_DEPTH = 250  # elements nested deeper are placed beside each other, as browsers do

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)            # comment
    |<[!?][^>]*(?:>|\Z)              # declaration
    |<(/?)([a-zA-Z][^\s/>]*)         # start or end tag, with
    ((?:[^>"']++|"[^"]*"|'[^']*')*+(?=>)|[^>]*)(?:>|\Z)  # attributes""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup; none of it is main text.
RAW = set("iframe noembed noframes noscript script style textarea title xmp".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag of their own end where one of these starts, unless a container lies between.
_ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = set("ul ol menu dl table select".split())

# Parts of a page that are never its main text, by element, by landmark role, and by words in class names and ids.
_ASIDE_TAGS = set("aside audio button canvas datalist dialog footer map menu nav object search select svg template video".split())
_ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search status toolbar tooltip".split())
_ASIDE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification overlay pager "
    "pagination popup promo promoted recommended related replies reply respond share sharing sidebar signup skyscraper social "
    "sponsor sponsored subscribe subscription toolbar topbar widget widgets".split()
)
_NEGATIONS = {"has", "no", "with", "without"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_ARTICLES = {"article", "main"}


@dataclass(slots=True)
class Element:
    tag: str
    attributes: str = ""
    kids: list[Element | str] = field(default_factory=list)
    aside: bool = False  # left out of the main text, with all it holds
    landmark: str = ""


def parse(html: str) -> Element:
    """The elements and decoded texts of a page. Missing and stray end tags are
    put right; comments and everything that is not markup are left out."""
    stack, at = [Element("html")], 0

    def close(tags: set[str], stop: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                del stack[k:]
                return
            if stack[k].tag in stop:
                return

    while at < len(html):
        start = html.find("<", at)
        found = _TAG.match(html, start) if start >= 0 else None
        end = start if found else html.find("<", start + 1) if start >= 0 else len(html)
        end = len(html) if end < 0 else end
        if end > at:
            piece = html[at:end]
            stack[-1].kids.append(unescape(piece) if "&" in piece else piece)
        at = found.end() if found else end
        if not found or not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close({tag}, set() if tag in BLOCKS else BLOCKS)
        elif tag in RAW:
            closing = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
            at = closing.start() if closing else len(html)
        elif tag not in ("html", "body", "head"):
            if tag in BLOCKS:
                close({"p"}, _CONTAINERS | {"td", "th", "button"})
            if tag in _ENDED_BY:
                close(_ENDED_BY[tag], _CONTAINERS)
            element = Element(tag, found[3])
            stack[-1].kids.append(element)
            if tag not in VOID and len(stack) < MAX_DEPTH:
                stack.append(element)
    return stack[0]


def _looks_aside(element: Element, inside: bool) -> bool:
    header = element.tag == "header"
    if element.tag in _ASIDE_TAGS or element.tag == "form" or header and not inside:
        return True
    if not element.attributes.strip():
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(element.attributes)}
    element.landmark = "main" if values.get("role") == "main" else element.landmark
    if "hidden" in values or values.get("aria-hidden") == "true" or _HIDDEN.search(values.get("style", "")):
        return True
    if values.get("role") in _ASIDE_ROLES:
        return True
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = [w.lower() for w in _WORD.findall(name)]
        for before, word in zip([""] + words, words):
            if before not in _NEGATIONS and (word in _ASIDE_WORDS or word == "header" and not inside):
                return True
    return False


def mark_asides(element: Element, inside: bool = False) -> set[str]:
    """Mark what is not main text; returns the landmarks left inside.

    Menus, adverts, comments and the like go by what their markup calls them.
    An element that holds the article itself stays, whatever it is called, as
    does the header of an article.
    """
    element.landmark = element.tag if element.tag in _ARTICLES else ""
    looks = _looks_aside(element, inside)
    found: set[str] = set()
    for kid in element.kids:
        if isinstance(kid, Element):
            found |= mark_asides(kid, inside or bool(element.landmark))
    element.aside = looks and not found
    return set() if element.aside else found | {element.landmark} - {""}


def is_menu(element: Element) -> bool:
    """Whether an element holds several links and no other text."""
    links = 0
    rest = [element]
    while rest:
        for kid in rest.pop().kids:
            if isinstance(kid, str):
                if kid.strip():
                    return False
            elif kid.tag == "a":
                links += 1
            elif not kid.aside:
                rest.append(kid)
    return links > 1
