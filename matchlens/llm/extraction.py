"""Main text extraction from web pages using line-block text density.

Stripping the markup leaves one line per text block, and a blank line wherever a container opens or closes. Text
density is the sum of text lengths over a sliding window of these lines. An article starts where the density reaches a
threshold and ends where it drops off; menus and captions stay below the threshold. Based on Chen, "General Web Page
Main Text Extraction Based on the Line-Block Distribution Function" (2010). Lines are split on tags rather than source
newlines, so minified pages work as well.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from matchlens.llm.batches import apply_text_udf

# Inline elements, void elements (no content), and prose elements that form or group lines of body text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote br caption dd dl dt hr li ol p pre tbody td th thead tr ul".split()
)
# Elements that do not start a new container. Table cells do, because they are used for page layout.
_TRANSPARENT_TAGS = _INLINE_TAGS | _PROSE_TAGS - {"td"}
# Elements that are implicitly closed by the next opening tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Boilerplate is identified by an element's tag, its ARIA role, or a word in its class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies foot "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "side sidebar social sponsor sponsored subscribe toolbar topbar".split()
)
# Class names with these prefixes are modifiers on a wrapper (e.g. "has-sidebar") and do not mark it as boilerplate.
_QUALIFIERS = frozenset("category has no tag with without".split())

_UNMARKED, _IN_MAIN, _IN_ARTICLE = range(3)

# Every alternative can also terminate at the end of input, so unclosed markup is not rescanned repeatedly.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*+>|\Z)
      | (?P<closing>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Element(NamedTuple):
    """An open HTML element, with the state inherited from its ancestors.

    Attributes:
        standing: How explicitly the markup identifies this as main content (unmarked, in main, or in an article).
        setting: Hash of the tags and classes of all enclosing containers.
        container: Hash identifying the innermost container. Siblings with the same class share a hash.
    """

    tag: str = ""
    is_furniture: bool = False
    standing: int = _UNMARKED
    setting: int = 0
    container: int = 0


class Line(NamedTuple):
    """A text block with its contribution to text density and its enclosing element."""

    text: str = ""
    weight: int = 0
    place: Element = Element()
    is_title: bool = False


def extract_text(
    pages: DataFrame,
    html_column: str = "html",
    output_column: str = "text",
    window: int = 3,
    threshold: int = 200,
) -> DataFrame:
    """Add or replace ``output_column`` with each page's main text. See ``extract_main_text``.

    Null pages, empty pages and pages without an article produce an empty string. Malformed markup is parsed leniently,
    pages are never truncated, and duplicate rows are preserved. No shuffle is required.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, window, threshold) for html in htmls.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        output_column, apply_text_udf(extract_batch, html_column, "string")
    )


def extract_main_text(html: str, window: int = 3, threshold: int = 200) -> str:
    """Return the page's main text, one block per line, with entities decoded and whitespace collapsed.

    Content is detected where ``window`` lines hold at least ``threshold`` non-link characters, falling back to the
    densest window on sparse pages. If the page explicitly marks its article, lines outside it are treated as blank.
    """
    lines = list(strip_markup(html))
    if marked := _find_main_container(line for line in lines if line.place.standing):
        lines = [
            line if line.place.standing >= marked.standing else Line() for line in lines
        ]
    spans = _find_content_spans(lines, window, threshold)
    return "\n".join(
        line.text
        for first, last in spans
        for line in lines[first : last + 1]
        if line.text
    )


def _find_content_spans(
    lines: list[Line], window: int, threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield the first and last line index of the article in each text region that reaches the density threshold."""
    prefix_sums = [0, *accumulate(line.weight for line in lines)]
    before, after = (window - 1) // 2, window // 2 + 1
    densities = [
        prefix_sums[min(i + after, len(lines))] - prefix_sums[max(i - before, 0)]
        for i in range(len(lines))
    ]
    cutoff = min(
        threshold,
        max(
            (
                total
                for total, line in zip(densities, lines, strict=True)
                if line.weight
            ),
            default=0,
        ),
    )
    dense_lines = [
        line
        for total, line in zip(densities, lines, strict=True)
        if line.weight and total >= cutoff
    ]

    # Long notices and comments are dense too. Keep only containers with the same tag and class path as the main
    # container, which is the one with a title or, failing that, the one with the most text.
    titled = {line.place.container for line in lines if line.is_title}
    main = _find_main_container(
        line for line in dense_lines if line.place.container in titled
    ) or _find_main_container(dense_lines)
    containers = {
        line.place.container
        for line in dense_lines
        if line.place.setting == main.setting
    }

    # A title or short final paragraph falls below the threshold, so extend each span to the container boundaries.
    for _, region in groupby(
        range(len(lines)), key=lambda i: densities[i] > 0 or bool(lines[i].text)
    ):
        weighted_indices = [i for i in region if lines[i].weight]
        if body := [
            i for i in weighted_indices if lines[i].place.container in containers
        ]:
            yield max(
                (i for i in weighted_indices if i <= body[0] and lines[i].is_title),
                default=body[0],
            ), body[-1]


def _find_main_container(lines: Iterable[Line]) -> Element | None:
    """Return an element in the container with the highest total line weight, or None if no line has any weight."""
    weights, elements = Counter(), {}
    for line in lines:
        weights[line.place.container] += line.weight
        elements[line.place.container] = line.place
    return next(
        (elements[container] for container, weight in weights.most_common(1) if weight),
        None,
    )


def strip_markup(html: str) -> Iterator[Line]:
    """Yield the page's lines with tags, scripts, styles and elements marked as boilerplate removed."""
    stack, open_tags = [Element()], Counter()
    fragments: list[str] = []
    link_chars = cursor = 0
    for match in _MARKUP_PATTERN.finditer(html):
        enclosing = stack[-1]
        if match.start() > cursor and not enclosing.is_furniture:
            fragments.append(_decode_entities(html[cursor : match.start()]))
            if open_tags["a"] and not (
                enclosing.standing and any(open_tags[tag] for tag in _HEADING_TAGS)
            ):
                link_chars += len(fragments[-1].strip())
        cursor = match.end()
        if not match["tag"]:
            continue

        tag, element, is_title = match["tag"].lower(), enclosing, open_tags["h1"] > 0
        if open_tags[tag] and (
            match["closing"]
            or (tag == enclosing.tag and tag in _IMPLICITLY_CLOSED_TAGS)
        ):
            while (element := stack.pop()).tag != tag:
                open_tags[element.tag] -= 1
            open_tags[tag] -= 1
        if (
            not match["closing"]
            and tag not in _VOID_TAGS
            and (tag == "a" or not match["attributes"].endswith("/"))
        ):
            stack.append(
                element := _build_element(
                    tag, match["attributes"], stack[-1], match.start()
                )
            )
            open_tags[tag] += 1

        if tag not in _INLINE_TAGS:
            yield from _build_line(fragments, link_chars, enclosing, is_title)
            fragments, link_chars = [], 0
            within_article = enclosing.standing == stack[-1].standing == _IN_ARTICLE
            if (
                tag not in _PROSE_TAGS
                and not element.is_furniture
                and not within_article
            ):
                yield Line()

    if not stack[-1].is_furniture:
        fragments.append(_decode_entities(html[cursor:]))
    yield from _build_line(fragments, link_chars, stack[-1], open_tags["h1"] > 0)


def _build_line(
    fragments: list[str], link_chars: int, element: Element, is_title: bool
) -> list[Line]:
    """Join the fragments into a line, unless they are blank. Lines with link density above 2/3 get zero weight."""
    text = " ".join("".join(fragments).split())
    return (
        [
            Line(
                text,
                0 if 3 * link_chars > 2 * len(text) else len(text) - link_chars,
                element,
                is_title,
            )
        ]
        if text
        else []
    )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _build_element(
    tag: str, attribute_text: str, parent: Element, position: int
) -> Element:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articlebody"
    content_level = max(
        parent.standing,
        _IN_ARTICLE if is_article else _IN_MAIN if is_main else _UNMARKED,
    )
    is_boilerplate = not is_main and (
        parent.is_furniture
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and not content_level)
        or (
            bool(attributes)
            and tag not in ("html", "body")
            and _has_boilerplate_attributes(attributes, bool(content_level))
        )
    )
    if tag in _TRANSPARENT_TAGS or parent.standing == _IN_ARTICLE:
        return Element(
            tag, is_boilerplate, content_level, parent.setting, parent.container
        )
    css_class = attributes.get("class")
    path_hash = hash((parent.setting, tag, css_class))
    container = hash((parent.container, tag, css_class or position))
    return Element(tag, is_boilerplate, content_level, path_hash, container)


def _has_boilerplate_attributes(attributes: dict[str, str], in_article: bool) -> bool:
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    names = (
        re.split(r"[-_\d]+", name)
        for key in ("class", "id")
        for name in attributes.get(key, "").split()
    )
    words = {word for name in names if name[0] not in _QUALIFIERS for word in name}
    return (
        attributes.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or ("header" in words and not in_article)
    )
