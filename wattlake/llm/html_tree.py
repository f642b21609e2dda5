"""Parse possibly malformed HTML into elements and text runs in a single, non-recursive pass."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from wattlake.session import register_module_by_value

register_module_by_value(__name__)

# Element categories from the HTML standard. Any non-inline tag starts a new text block.
FORMATTING_TAGS = frozenset(
    "abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
INLINE_TAGS = FORMATTING_TAGS.union(
    "a audio button canvas embed iframe img input label link math meta noscript object optgroup option picture "
    "select source svg template track video wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements, in addition to <p>, that each start tag implicitly closes because their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}

# On a truncated page, every alternative matches to the end of the input, so nothing is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | [!?][^>]*+>?
           | (?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)(?=[\s>])[^>]*+>?|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with fields that content scoring populates from the text in its subtree.

    ``own_points`` is the score from its own paragraphs, and ``peak_points`` is the maximum ``own_points`` in its subtree.
    """

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    in_link: bool = False
    in_article: bool = False
    in_code: bool = False
    dropped: bool = False
    has_landmark: bool = False
    holds_paragraph: bool = False
    holds_headed_text: bool = False
    kept: bool = False
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    points: float = 0
    own_points: float = 0
    peak_points: float = 0


class TextRun(NamedTuple):
    """Decoded text between two tags. Runs that share a ``block`` id form one text block in the block-level element ``box``."""

    block: int
    box: Element
    element: Element
    text: str


def _parse_attributes(text: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(text)
        }
        if text
        else {}
    )


def parse(page: str) -> tuple[list[Element], list[TextRun]]:
    """Return a page's elements and text runs in document order. The first element is a synthetic root."""
    elements, runs = [Element("", {}, None)], []
    stack = elements[:]
    block_depths = [0]
    depths_by_tag = defaultdict(list)
    block_id = position = 0

    def close_elements_from(depth: int) -> None:
        while len(stack) > depth:
            depths_by_tag[stack.pop().tag].pop()
        while block_depths[-1] >= depth:
            block_depths.pop()

    def add_text(text: str) -> None:
        if text:
            runs.append(
                TextRun(block_id, stack[block_depths[-1]], stack[-1], _decoded(text))
            )

    for match in MARKUP_PATTERN.finditer(page):
        add_text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        is_block = (
            tag not in INLINE_TAGS
            and not depths_by_tag["svg"]
            and not depths_by_tag["math"]
        )
        block_id += is_block
        if is_end_tag:
            # A misnested formatting end tag must not close a block-level element.
            if depths_by_tag[tag] and (
                depths_by_tag[tag][-1] > block_depths[-1] or tag not in FORMATTING_TAGS
            ):
                close_elements_from(depths_by_tag[tag][-1])
            continue
        while (
            is_block
            and stack[block_depths[-1]].tag in ("p", *IMPLIED_END_TAGS.get(tag, ()))
            and tag != "br"
        ):
            close_elements_from(block_depths[-1])
        if tag not in VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            depths_by_tag[tag].append(len(stack))
            if is_block:
                block_depths.append(len(stack))
            stack.append(Element(tag, _parse_attributes(attributes), stack[-1]))
            elements.append(stack[-1])
    add_text(page[position:])
    return elements, runs


def _decoded(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits, and such references are not valid code points anyway.
    return html.unescape(re.sub(r"&#\d{64,};?", "\ufffd", text))
