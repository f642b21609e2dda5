"""Extract the main text of a web page by scoring its DOM tree.

Boilerplate is removed first, based on tags, roles and class names. Each remaining paragraph is
scored by length and comma count, and its score is propagated to its ancestors with a weight that
decays with distance. Element scores are then penalised by link density. The highest-scoring
container is kept, together with any siblings that continue the article.
"""

import re
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.html_tree import HEADING_TAGS, INLINE_TAGS, Element, TextRun, parse
from wattlake.llm.tasks import map_texts
from wattlake.session import register_module_by_value

register_module_by_value(__name__)

# Tags, ARIA roles and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog fieldset footer iframe label menu nav noframes noscript object "
    "select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_PATTERN = re.compile(
    r"\b(?:ads?|ad(?:box|sbygoogle|sense|slot|unit)|advert\w*|alert|aside|banner|breadcrumbs?|comment(?:s|box|list)?|"
    r"consent|cookie\w*|copyright|cta|disclaimer|disqus|foot|\w*footer|gdpr|masthead|\w*menu|menubar|modal|"
    r"(?:main|side|sub|top)?nav|navbar|navigation|newsletter|notices?|notification|pager|pagination|popular|popup|"
    r"promo|promoted|promotion|rail|recommended|related|replies|reply|respond|responses|share|sharing|side|"
    r"\w*sidebar\w*|signup|social|sponsor\w*|subscribe|toolbar|topbar|trending|widget)\b"
)
ARTICLE_PATTERN = re.compile(r"\b(?:article|entry|post|story)\b")
CONTENT_PATTERN = re.compile(
    rf"{ARTICLE_PATTERN.pattern}|\b(?:body|content|main|text)\b"
)
# Modifier classes such as "has-sidebar" or "tag-social" describe the page, not the element's role.
MODIFIER_NAME_PATTERN = re.compile(
    r"\S*(?<![a-z])(?:has|no|with|without|and|tag|category)[-_]\S*"
)
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "li",
    "dt",
    "dd",
    "figcaption",
    "caption",
    "address",
}
SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
PAGE_TAGS = ("", "html", "body")
LIST_TAGS = frozenset("ul ol dl table thead tbody tfoot tr figure".split())

SHORT_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score boosts for the innermost element with both headline and prose, and for tags or names that indicate content.
HEADLINE_FACTOR = 4
HINT_FACTOR, HINT_POINTS = 1.5, 5
BODY_CHARS = 300
SIBLING_SCORE_RATIO = 0.2
SIBLING_SCORE_THRESHOLD = 10
SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.5


def _extract_name_words(element: Element) -> str:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    if names == " ":
        return ""
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split()
    return re.sub(
        r"[^a-z]+",
        " ",
        " ".join(name for name in names if not MODIFIER_NAME_PATTERN.match(name)),
    )


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


def _is_headed_text(element: Element) -> bool:
    return (
        element.has_landmark or element.tag == "main"
    ) and element.prose_chars > element.link_chars


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _is_boilerplate(element: Element, page_chars: int) -> bool:
    attributes = element.attributes
    if element.tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    style = attributes.get("style", "").replace(" ", "").lower()
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return True
    # Keep a misleadingly named wrapper if it has two of three signals: the headline, most of the page, enough body text.
    signals = (
        element.has_landmark,
        element.chars > 0.9 * page_chars,
        element.chars - element.link_chars >= BODY_CHARS,
    )
    if sum(signals) >= 2 and (element.has_landmark or element.tag == "form"):
        return False
    if element.in_code or element.tag in (*PAGE_TAGS, "main"):
        return False
    # Skip keyword matching for headings with an id, which is usually a slug of the heading text.
    words = (
        _extract_name_words(element)
        if element.tag not in HEADING_TAGS or "id" not in attributes
        else ""
    )
    if element.tag == "header" or "header" in words.split():
        is_content_header = (
            element.has_landmark
            and element.parent.holds_paragraph
            and element.parent.tag not in PAGE_TAGS
        )
        return not (
            element.in_article
            or is_content_header
            or element.tag in HEADING_TAGS
            or ARTICLE_PATTERN.search(words)
        )
    return element.tag == "form" or bool(words and BOILERPLATE_PATTERN.search(words))


def _count_chars(elements: list[Element], runs: list[TextRun]) -> None:
    for element in elements:
        element.chars = element.link_chars = element.prose_chars = 0
        element.has_landmark = element.holds_headed_text = False
    for _, block_element, element, text in runs:
        length = len(text.strip())
        element.chars += length
        element.link_chars += length * element.in_link
        element.prose_chars += length * (block_element.tag not in HEADING_TAGS)
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.prose_chars += element.prose_chars
        element.parent.holds_paragraph |= element.tag == "p"
        element.parent.holds_headed_text |= _is_headed_text(element)
        element.parent.has_landmark |= (
            element.has_landmark or element.tag in ("main", "h1") and element.chars > 0
        )


def _remove_boilerplate(elements: list[Element], runs: list[TextRun]) -> list[TextRun]:
    _count_chars(elements, runs)
    for element in elements[1:]:
        parent = element.parent
        element.in_link = (
            parent.in_link or element.tag == "a" and "href" in element.attributes
        )
        element.in_code = parent.in_code or element.tag in ("pre", "code")
        element.in_article = parent.in_article or _is_article(element)
        element.dropped = (
            parent.dropped
            or element.chars > 0
            and _is_boilerplate(element, elements[0].chars)
        )
    # A subheading followed only by boilerplate, such as "Comments", is boilerplate too.
    only_boilerplate_follows = {}
    for element in reversed([element for element in elements if element.chars]):
        element.dropped |= (
            element.tag in SUBHEADING_TAGS
            and only_boilerplate_follows.get(element.parent, False)
        )
        only_boilerplate_follows[element.parent] = (
            element.dropped and only_boilerplate_follows.get(element.parent, True)
        )
    runs = [run for run in runs if not (run.element.dropped or run.box.dropped)]
    _count_chars(elements, runs)
    return runs


def _build_text_blocks(runs: list[TextRun]) -> list[tuple[Element, str]]:
    runs_by_block = groupby(runs, attrgetter("block", "box"))
    blocks = [
        (element, " ".join("".join(run.text for run in group).split()))
        for (_, element), group in runs_by_block
    ]
    return [(element, text) for element, text in blocks if text]


def _propagate_score(block_element: Element, text: str) -> None:
    score = (1 + text.count(",") + text.count("，") + min(len(text) / 100, 3)) * min(
        len(text) / SHORT_CHARS, 1
    )
    container = (
        block_element.parent if block_element.tag in PARAGRAPH_TAGS else block_element
    )
    container.own_points += score
    for weight in ANCESTOR_WEIGHTS:
        container.points += weight * score
        if not (container := container.parent):
            break


def _score(element: Element) -> float:
    score = element.points
    if (
        _is_headed_text(element)
        and not element.holds_headed_text
        and element.tag not in PAGE_TAGS
    ):
        score *= HEADLINE_FACTOR
    if _is_article(element) or CONTENT_PATTERN.search(_extract_name_words(element)):
        score = HINT_FACTOR * score + HINT_POINTS
    return score * (1 - _link_density(element))


def _find_article_container(candidate: Element) -> Element:
    """Return the candidate's enclosing article, falling back to the outermost wrapper that adds only headings."""
    ancestor = candidate
    while ancestor.in_article and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        return ancestor
    while candidate.parent and not _is_article(candidate):
        get_size = attrgetter(
            "chars"
            if candidate.parent.tag in PAGE_TAGS or candidate.has_landmark
            else "prose_chars"
        )
        if (
            get_size(candidate.parent) > get_size(candidate)
            and candidate.tag not in PARAGRAPH_TAGS | LIST_TAGS | INLINE_TAGS
        ):
            break
        candidate = candidate.parent
    return candidate


def _is_article_continuation(
    sibling: Element, container: Element, is_before: bool
) -> bool:
    """Return whether a sibling of the container belongs to the same article."""
    parent = container.parent
    shares_headline = (
        parent.has_landmark
        and not container.has_landmark
        and parent.tag not in PAGE_TAGS
    )
    if is_before and (
        sibling.tag == "h1"
        or sibling.has_landmark
        and shares_headline
        and not sibling.link_chars
    ):
        return not container.has_landmark
    if _link_density(sibling) >= SIBLING_LINK_DENSITY:
        return False
    class_names = [element.attributes.get("class") for element in (sibling, container)]
    is_section = (
        class_names[0]
        or sibling.tag == "section"
        or shares_headline
        and 2 * sibling.own_points > sibling.points
    )
    if sibling.tag == container.tag and class_names[0] == class_names[1] and is_section:
        return (
            sibling.tag != "article"
            or sibling.points >= SIBLING_SCORE_RATIO * container.points
        )
    if _is_article(container) or container.has_landmark and is_before:
        return False
    if sibling.tag in PARAGRAPH_TAGS | LIST_TAGS:
        return True
    # Use the peak score so that many small blocks, such as comments or teasers, cannot add up to the threshold.
    return sibling.peak_points >= max(
        SIBLING_SCORE_RATIO * container.peak_points, SIBLING_SCORE_THRESHOLD
    )


def _is_unrelated_content(element: Element, container: Element) -> bool:
    """Return whether an element in the container is a link-heavy block or a nested article, such as a comment."""
    if element.tag in ("div", "section", "ul", "ol", "table"):
        return _link_density(element) > MENU_LINK_DENSITY and not element.has_landmark
    return element.tag == container.tag == "article" and container.holds_paragraph


def extract_article_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line."""
    elements, runs = parse(html.removeprefix("\ufeff"))
    blocks = _build_text_blocks(_remove_boilerplate(elements, runs))
    for block_element, text in blocks:
        _propagate_score(block_element, text)
    top_candidate = max(
        (element for element in elements if element.points), key=_score, default=None
    )
    if not top_candidate or not _score(top_candidate):
        return ""
    container = _find_article_container(top_candidate)
    for element in reversed(elements[1:]):
        element.peak_points = max(element.peak_points, element.own_points)
        element.parent.peak_points = max(
            element.parent.peak_points, element.peak_points
        )
    container.kept = is_before = True
    for element in elements[1:]:
        if element is container:
            is_before = False
        elif element.parent.kept:
            element.kept = not _is_unrelated_content(element, container)
        elif element.parent is container.parent and element.chars:
            element.kept = _is_article_continuation(element, container, is_before)
    return "\n".join(text for block_element, text in blocks if block_element.kept)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each row's ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, and whitespace within a block is collapsed to one space.

    Null pages and pages without an article yield an empty string. There is no limit on page length or
    nesting depth. Score ties go to the first container. Rows are processed independently, so duplicates
    are preserved, other columns pass through, and empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html or "") for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", map_texts(extract_batch, "string", F.make_valid_utf8("html"))
    )
