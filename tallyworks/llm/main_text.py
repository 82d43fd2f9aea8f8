"""Extract the main text of web pages by scoring the DOM tree.

Elements whose tags or attributes indicate boilerplate are excluded. Each remaining paragraph is scored by
length and comma count, and its points propagate to its ancestors with decreasing weight. A container's
score is its points discounted by its link density. The article consists of the highest-scoring container
and any siblings that score well or appear to continue it.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyworks.llm.batches import map_values
from tallyworks.llm.page_tree import HEADINGS, Element, PageTree
from tallyworks.llm.texts import encode_utf8

# Tags and class/id/role keywords that indicate boilerplate, followed by those that indicate content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object select svg "
    "template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond responses share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar trending widget".split()
)
_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_PROSE_TAGS = frozenset("blockquote p pre".split())
_TEXT_TAGS = (
    HEADINGS | _PROSE_TAGS | frozenset("caption dd dt figcaption li td th".split())
)

_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Class names such as has-sidebar or tag-social describe a page's state or subject, not the element's role.
_MODIFIER = re.compile(r"(?<![\w-])(?:category|has|is|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_CONTENT_BONUS = 25
_SIBLING_SHARE = 0.2
_SIBLING_MIN_SCORE = 10
_SIBLING_PROSE_CHARS = 80
_MAX_LINK_DENSITY = 0.5


class _Paragraph(NamedTuple):
    box: Element
    text: str
    link_density: float


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add the ``extract_page_text`` result as ``text_col``, replacing that column if it exists. Does not shuffle.

    Pages that are null, empty or have no article produce an empty string. All rows, including duplicates,
    and all other columns are preserved. Empty input gives empty output. Pages are never truncated.
    """
    extracted = map_values(
        lambda html: extract_page_text(html.decode(errors="replace")),
        encode_utf8(html_col),
        "string",
    )
    return pages.withColumn(text_col, extracted)


def extract_page_text(html: str) -> str:
    """Return the article's text blocks in document order, whitespace-normalized and separated by blank lines.

    Ties between containers resolve to the first in document order.
    """
    tree = PageTree(html)
    roles = {element: _get_role_keywords(element) for element in tree.elements}
    paragraphs = _measure_paragraphs(tree, _find_boilerplate(tree, roles))
    if not paragraphs:
        return ""
    _propagate_scores(paragraphs)

    def score_element(element: Element) -> float:
        bonus = 0 if roles[element].isdisjoint(_CONTENT_KEYWORDS) else _CONTENT_BONUS
        return (
            (element.points + bonus) * (1 - element.link_density)
            if element.points
            else 0.0
        )

    best = _expand_to_article(max(tree.elements, key=score_element))
    selected = _expand_to_siblings(best, tree, score_element)
    for element in tree.elements:
        is_subcontainer = (
            element.box is element
            and element.tag not in _TEXT_TAGS
            and element.chars < best.chars
        )
        if element.parent in selected and not (
            is_subcontainer and _is_link_list(element)
        ):
            selected.add(element)
    # Keep link-heavy paragraphs as citations, unless the container is mostly links, which suggests navigation.
    max_link_density = _MAX_LINK_DENSITY if _is_link_list(best) else 1
    return "\n\n".join(
        text
        for block, text, link_density in paragraphs
        if block in selected and link_density <= max_link_density
    )


def _get_role_keywords(element: Element) -> set[str]:
    """Return the role keywords in an element's tag and attributes. Hidden elements are treated as dialogs."""
    keywords = (
        {element.tag}
        if element.tag in _BOILERPLATE_TAGS or element.tag in _CONTENT_KEYWORDS
        else set()
    )
    for name, value in (
        _ATTRIBUTE.findall(element.attributes)
        if element.tag not in ("html", "body")
        else ()
    ):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop") and not (
            name == "id" and element.tag in HEADINGS
        ):
            attribute_words = {
                word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", value))
            }
            keywords |= (
                attribute_words & _BOILERPLATE_KEYWORDS
                | attribute_words & _CONTENT_KEYWORDS
            )
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            keywords.add("dialog")
    return keywords


def _find_boilerplate(tree: PageTree, roles: dict[Element, set[str]]) -> set[Element]:
    """Return boilerplate elements and their descendants, excluding an article's own header and wrappers."""
    prose_chars, contains_h1, wrappers = Counter(), set(), set()
    for element, text in (run for runs in tree.blocks for run in runs):
        if not element.in_link and element.box.tag not in HEADINGS:
            prose_chars[element] += len(text.strip())
    for element in reversed(tree.elements):
        prose_chars[element.parent] += prose_chars[element]
        if element.tag == "h1" or element in contains_h1:
            contains_h1 |= {element, element.parent}
        if element.tag == "main" or element in wrappers:
            wrappers |= {element, element.parent}
    wrappers.update(
        element
        for element in contains_h1
        if 2 * prose_chars[element] > prose_chars[None]
    )

    boilerplate, in_article = set(), set()
    for element in tree.elements:
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        boilerplate_roles = roles[element] - _CONTENT_KEYWORDS
        if boilerplate_roles == {"header"} and (
            element in in_article or boilerplate_roles != roles[element]
        ):
            boilerplate_roles = set()
        if element.parent in boilerplate or (
            boilerplate_roles and element not in wrappers
        ):
            boilerplate.add(element)
    return boilerplate


def _measure_paragraphs(tree: PageTree, boilerplate: set[Element]) -> list[_Paragraph]:
    """Return the paragraphs with non-boilerplate text and accumulate their character counts up the tree."""
    paragraphs = []
    for runs in tree.blocks:
        runs = [(element, text) for element, text in runs if element not in boilerplate]
        if text := " ".join("".join(text for _, text in runs).split()):
            block = runs[0][0].box
            link_chars = sum(
                len(" ".join(text.split())) for element, text in runs if element.in_link
            )
            block.chars += len(text)
            block.link_chars += link_chars
            paragraphs.append(_Paragraph(block, text, link_chars / len(text)))
    for element in reversed(tree.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
    return paragraphs


def _iter_enclosing_blocks(element: Element) -> Iterator[Element]:
    while element:
        yield element.box
        element = element.box.parent


def _propagate_scores(paragraphs: list[_Paragraph]) -> None:
    for block, text, _ in paragraphs:
        comma_count = text.count(",") + text.count("，") + text.count("、")
        points = (
            min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
            + len(text) / _CHARS_PER_POINT
            + comma_count
        )
        # If the block is just this paragraph, start scoring at its parent; otherwise the block is the container.
        is_paragraph = block.chars == len(text) and (
            block.tag in _TEXT_TAGS or (block.tag == "div" and not block.attributes)
        )
        for ancestor, weight in zip(
            islice(_iter_enclosing_blocks(block), int(is_paragraph), None),
            _ANCESTOR_WEIGHTS,
        ):
            ancestor.points += weight * points


def _expand_to_article(best: Element) -> Element:
    """Return the ``<article>`` enclosing ``best``, falling back to its outermost wrapper that adds no text."""
    return next(
        (block for block in _iter_enclosing_blocks(best) if block.tag == "article"),
        None,
    ) or _find_outermost_wrapper(best)


def _find_outermost_wrapper(element: Element) -> Element:
    while element.parent and element.parent.chars == element.chars:
        element = element.parent
    return element


def _is_link_list(element: Element) -> bool:
    return element.link_density > _MAX_LINK_DENSITY


def _expand_to_siblings(
    best: Element, tree: PageTree, score_func: Callable[[Element], float]
) -> set[Element]:
    """Return the best container, the siblings that continue it, and any headings directly preceding them."""
    headings = {
        _find_outermost_wrapper(element)
        for element in tree.elements
        if element.tag in HEADINGS and element.chars
    }
    selected, next_is_selected = set(), False
    for sibling in reversed(tree.elements):
        if sibling.parent is best.parent and sibling.chars:
            is_title = sibling.tag == "h1" or (sibling in headings and next_is_selected)
            is_content = is_title or _is_continuation(
                best, sibling, score_func(sibling), score_func(best)
            )
            if next_is_selected := sibling is best or (
                is_content and not _is_link_list(sibling)
            ):
                selected.add(sibling)
    return selected


def _is_continuation(
    best: Element, sibling: Element, sibling_score: float, best_score: float
) -> bool:
    meets_threshold = sibling_score >= max(
        _SIBLING_MIN_SCORE, _SIBLING_SHARE * best_score
    )
    if best.tag in ("article", "main"):
        return meets_threshold and sibling.tag == best.tag
    is_distinctive = best.tag == "section" or best.attributes != ""
    has_same_markup = is_distinctive and (sibling.tag, sibling.attributes) == (
        best.tag,
        best.attributes,
    )
    return (
        meets_threshold
        or has_same_markup
        or (sibling.tag in _PROSE_TAGS and sibling.chars >= _SIBLING_PROSE_CHARS)
    )
