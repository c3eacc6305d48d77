"""Parse a web page into an element tree, flag boilerplate, and score candidate content containers.

The parser tolerates malformed HTML, including unclosed and unmatched tags, and runs in time linear
in the page size regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from itertools import groupby
from operator import itemgetter

# HTML tags grouped by how the parser handles them.
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_CONTAINER_TAGS = frozenset("body main article section div td".split())
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside menu dialog button select svg object video audio".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th
    thead tr ul""".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in a class, id or ARIA role that suggest boilerplate rather than main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)

_MARKUP_RE = re.compile(
    rf"""<(?:
        ({_SKIPPED_TAGS_PATTERN})(?=[\s/>]) (?:[^<]++|<(?!/\1[\s/>]))*+ [^>]*+>?
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORDS_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_ID_RE = re.compile(r"[^\W_]*?\d[^\W_]*|([^\W_]+)")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")

# Fraction of a container's score propagated to its parent, which favors the innermost container.
_PARENT_SCORE_FACTOR = 0.5
# Score multiplier for an article element and for the title's container; outweighs one level of decay.
_LANDMARK_BONUS = 2.5
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
_SIBLING_SHARE = 0.25


class Element:
    """An HTML element. Its counts cover the whole subtree once the outline is built."""

    prose = linked = links = weight = title = 0
    is_furniture = is_suspect = has_landmark = owns_title = False
    names = ""

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.in_link = parent is not None and parent.in_link
        self.in_article = tag == "article" or parent is not None and parent.in_article
        self.in_content = (
            tag in ("article", "main") or parent is not None and parent.in_content
        )
        if tag in _BOILERPLATE_TAGS:
            self.is_furniture = True
        elif tag == "form" or tag == "header" and not self.in_content:
            self.is_suspect = True

    def read_attributes(self, raw_attrs: str) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        if self.tag == "a" and "href" in attrs:
            self.in_link, self.links = True, 1
        if (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE_RE.search(attrs["style"])
        ):
            self.is_furniture = True
        if labels := [attrs[name] for name in ("class", "id", "role") if name in attrs]:
            self.names = labels[0]
            words = {word.lower() for word in _NAME_WORDS_RE.findall(" ".join(labels))}
            if (
                words & _BOILERPLATE_KEYWORDS
                or "header" in words
                and not self.in_content
            ):
                self.is_suspect = True

    @property
    def step(self) -> str:
        """Path segment: the tag and sorted classes, with tokens containing a digit replaced by ``#``."""
        names = _GENERATED_ID_RE.sub(lambda match: match[1] or "#", self.names.lower())
        return ".".join([self.tag, *sorted(set(names.split()))])

    @property
    def score(self) -> float:
        return self.weight * _LANDMARK_BONUS ** (
            (self.tag == "article") + self.owns_title
        )


class PageOutline:
    """A parsed page: its elements and text nodes in document order."""

    def __init__(self, html: str | None):
        self.elements = [Element("body", None)]
        self.pieces: list[tuple[int, Element, str]] = []
        self._read(
            _OVERSIZED_CHAR_REF_RE.sub("\ufffd", (html or "").removeprefix("\ufeff"))
        )
        self._mark_furniture()
        self._weigh()

    def best_path(self) -> str | None:
        """Return the path to the highest-scoring container. Ties go to the innermost or last one."""
        candidates = (
            e
            for e in reversed(self.elements)
            if e.weight > 0 and e.tag in _CONTAINER_TAGS
        )
        element = max(candidates, key=lambda e: e.score, default=None)
        segments = []
        while element is not None:
            segments.append(element.step)
            element = element.parent
        return " ".join(reversed(segments)) or None

    def text_at(self, path: str) -> str:
        """Extract the text blocks from the containers that match ``path``.

        Containers without a class, id or role must reach ``_SIBLING_SHARE`` of the best match's score.
        """
        segments = path.split(" ")
        depths: dict[Element | None, int] = {None: 0}
        for element in self.elements:
            depth = depths.get(element.parent, len(segments))
            if (
                depth < len(segments)
                and not element.is_furniture
                and element.step == segments[depth]
            ):
                depths[element] = depth + 1
        matches = [
            element for element, depth in depths.items() if depth == len(segments)
        ]
        min_score = _SIBLING_SHARE * max(
            (element.score for element in matches), default=0
        )
        return (
            self._text_in([e for e in matches if e.names or e.score >= min_score])
            if min_score
            else ""
        )

    def _text_in(self, containers: Sequence[Element]) -> str:
        included = set(containers)
        for element in self.elements:
            if element.parent in included and not element.is_furniture:
                included.add(element)
        blocks = groupby(
            (node for node in self.pieces if node[1] in included), itemgetter(0)
        )
        texts = (
            " ".join("".join(node[2] for node in nodes).split()) for _, nodes in blocks
        )
        return "\n\n".join(filter(None, texts))

    def _read(self, html: str) -> None:
        current = self.elements[0]
        block_id = 0
        open_tags = Counter()

        def close_tag(element: Element, tag: str) -> Element:
            while True:
                open_tags[element.tag] -= 1
                if element.tag == tag:
                    return element.parent
                element = element.parent

        tokens = iter([None] * 4 + _MARKUP_RE.split(html))
        for _, closing, tag, attributes, text in zip(*[tokens] * 5):
            if tag and (tag := tag.lower()) not in _IMPLIED_TAGS:
                block_id += tag in _BLOCK_TAGS
                if tag in _VOID_TAGS:
                    text = f" {text}" if tag == "br" else text
                elif closing:
                    current = close_tag(current, tag) if open_tags[tag] else current
                elif tag in _BLOCK_TAGS or not attributes.endswith(('"/', "'/", " /")):
                    while tag in _CLOSED_BY.get(current.block.tag, ()):
                        current = close_tag(current, current.block.tag)
                    self.elements.append(current := Element(tag, current))
                    open_tags[tag] += 1
                    if attributes:
                        current.read_attributes(attributes)
            if text:
                self.pieces.append((block_id, current, text := unescape(text)))
                if current.in_link:
                    current.linked += len(text.strip())
                else:
                    current.weight = current.prose = current.prose + len(text.strip())

    def _mark_furniture(self) -> None:
        """Flag boilerplate elements. Suspected boilerplate is kept if it wraps the main content."""
        body, *descendants = self.elements
        for element in reversed(descendants):
            parent = element.parent
            parent.prose += element.prose
            parent.linked += element.linked
            parent.links += element.links
            parent.has_landmark |= element.has_landmark or element.tag in ("h1", "main")
        for element in descendants:
            if element.parent.is_furniture:
                element.is_furniture = True
            elif element.is_suspect:
                is_large = 2 * element.prose > body.prose and element.tag != "header"
                wraps_content = element.has_landmark and (
                    is_large or element.tag in ("article", "main")
                )
                element.is_furniture |= not wraps_content
            elif element.links >= _MENU_LINKS and element.tag in (
                "ul",
                "ol",
                "div",
                "table",
            ):
                is_menu = element.linked > _MENU_LINK_SHARE * (
                    element.linked + element.prose
                )
                element.is_furniture |= is_menu and not element.has_landmark

    def _weigh(self) -> None:
        """Weight each element by its non-link, non-boilerplate text length, decayed by nesting depth.

        A title is assigned to the innermost container that is an article or whose other text
        outweighs the title.
        """
        for element in reversed(self.elements[1:]):
            if element.is_furniture:
                element.weight = 0
                continue
            title_weight = element.weight if element.tag == "h1" else element.title
            is_subsection = element.tag == "section" or element.parent.in_article
            is_standalone = element.tag in _CONTAINER_TAGS and not is_subsection
            has_body_text = (
                element.tag == "article" or element.weight > 2 * title_weight
            )
            element.owns_title = is_standalone and has_body_text and title_weight > 0
            decay = _PARENT_SCORE_FACTOR if is_standalone else 1
            element.parent.weight += decay * element.weight
            element.parent.title += 0 if element.owns_title else decay * title_weight
