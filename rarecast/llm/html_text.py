"""Main content extraction from web pages using text-to-tag ratios.

Parser events are grouped into lines, one per block. Each line's text-to-tag ratio is smoothed over
its neighbours, and the ratios are clustered into a sparse and a dense group (Weninger, Hsu and
Han, "CETR: content extraction via tag ratios"). The dense lines locate the content region, which is
then expanded to its containing element to preserve headings and short paragraphs.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rarecast.llm.batches import map_texts
from rarecast.llm.columns import text_or_empty

# HTML tag categories: void elements, elements never rendered as text, boilerplate, containers that
# can hold an article, and prose blocks.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set("article center div main section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set("blockquote dd dt li p pre".split())
_BLOCK_TAGS = (_BOILERPLATE_TAGS | _CONTAINER_TAGS | _PROSE_TAGS) | set(
    "address body br caption details dl fieldset figcaption figure hr ol summary table th tr "
    "ul".split()
)

# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_STATE_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"(?:[A-Z]?[a-z0-9]+|[A-Z0-9]+)")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_MIN_REGION_TEXT_FRACTION = 0.6
_MAX_LINK_DENSITY = 0.75
_BYTES_PER_STEP = 2**22


def with_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    smoothing: float = 1.0,
) -> DataFrame:
    """Add each page's main text, excluding menus, ads, notices, forms, comments and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. ``smoothing`` is the Gaussian kernel's standard deviation in lines.

    Pages are parsed in full and independently, so duplicates give identical text. Malformed markup
    is parsed on a best-effort basis. Null, empty and content-free pages give an empty string.
    """
    if smoothing <= 0:
        raise ValueError("the smoothing must be positive")
    extract = partial(_extract_main_text_batch, smoothing=smoothing)
    html = text_or_empty(html_col).cast("binary")
    return pages.withColumn(
        output_col, map_texts(html, extract, "string", _BYTES_PER_STEP)
    )


def extract_main_text(html: str, smoothing: float = 1.0) -> str:
    """Extract the main text of a single HTML page."""
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("�", html))
    parser.close()
    lines = parser.lines
    ratios = np.log1p([line.ratio for line in lines])
    if not ratios.any():
        return ""
    smoothed = _gaussian_smooth(ratios, smoothing) * (ratios > 0)
    is_dense = (smoothed >= _compute_density_threshold(smoothed)).tolist()
    return "\n".join(
        line.text for line in _select_content_lines(lines, is_dense, parser.elements)
    )


def _extract_main_text_batch(pages: pa.Array, smoothing: float) -> pa.Array:
    texts = [
        extract_main_text(html.decode(errors="replace"), smoothing)
        for html in pages.to_pylist()
    ]
    return pa.array(texts, pa.string())


@dataclass(eq=False)
class _Element:
    """A group of sibling elements with the same tag and class, such as an article's sections."""

    tag: str
    parent: "_Element | None" = None
    article: "_Element | None" = None
    is_unseen: bool = False
    is_furniture: bool = False
    n_lines: int = 0
    dense_chars: int = 0


class _Line(NamedTuple):
    text: str
    link_chars: int
    n_tags: int
    element: _Element

    @property
    def ratio(self) -> float:
        """Characters per tag, excluding link text and boilerplate."""
        if self.element.is_furniture:
            return 0.0
        return max(len(self.text) - self.link_chars, 0) / max(self.n_tags, 1)

    @property
    def is_links(self) -> bool:
        return self.link_chars > _MAX_LINK_DENSITY * len(self.text)


class _LineParser(HTMLParser):
    """Streaming parser that groups HTML events into lines without building a DOM tree."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self.elements = [_Element("")]
        self._known: dict[tuple, _Element] = {}
        self._open = self.elements[:]
        self._blocks = self.elements[:]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._n_tags = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._blocks[-1].tag, ()):
                self._close(self._blocks[-1].tag)
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        self._in_link |= tag == "a" and "href" in attributes
        element = self._child(tag, attributes)
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(element)
        if tag == "main" or (tag == "h1" and element.article):
            self._clear_wrappers(element.article or element)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def parse_html_declaration(self, i: int) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the standard parser may reject it."""
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith(
            "<![CDATA[", i
        ):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture

    def _child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        boilerplate_markers = {tag} & _BOILERPLATE_TAGS
        is_hidden = parent.is_unseen or tag in _NON_CONTENT_TAGS
        if attributes and tag not in ("html", "body"):
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            tokens = map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names)),
            )
            boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(tokens)
            is_hidden |= "hidden" in attributes
            is_hidden |= bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        if parent.article:
            boilerplate_markers.discard("header")
        key = (
            parent,
            tag,
            attributes.get("class"),
            bool(boilerplate_markers),
            is_hidden,
        )
        is_standalone = tag == "article" or (
            tag in ("div", "td") and "class" not in attributes
        )
        if is_standalone or key not in self._known:
            element = _Element(
                tag, parent, parent.article, is_hidden, bool(boilerplate_markers)
            )
            if tag == "article":
                element.article = element
            self._known[key] = element
            self.elements.append(element)
        return self._known[key]

    def _clear_wrappers(self, element: _Element) -> None:
        """Clear the boilerplate flag on ``div`` and ``form`` ancestors of the main content.

        These are layout wrappers, regardless of their class, id or role.
        """
        while element := element.parent:
            element.is_furniture &= element.tag not in ("div", "form")

    def _close(self, tag: str) -> None:
        while True:
            if self._open[-1] is self._blocks[-1]:
                self._end_line()
                self._blocks.pop()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                return

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    _Line(text, self._link_chars, self._n_tags, self._blocks[-1])
                )
                self._n_tags = 0
            self._pieces, self._link_chars = [], 0


def _gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def _compute_density_threshold(ratios: np.ndarray) -> float:
    """Split the ratios into two clusters (Otsu's method) and return the upper cluster's minimum.

    The lower cluster includes an implicit 0.
    """
    sorted_ratios = np.sort(ratios)
    n_lower = np.arange(1, len(sorted_ratios) + 1)
    lower_sum = np.cumsum(sorted_ratios) - sorted_ratios
    mean_diff = (sorted_ratios.sum() - lower_sum) / n_lower[::-1] - lower_sum / n_lower
    return sorted_ratios[np.argmax(n_lower * n_lower[::-1] * mean_diff**2)]


def _select_content_lines(
    lines: list[_Line], is_dense: list[bool], elements: list[_Element]
) -> list[_Line]:
    """Return the content lines of the innermost container that holds most of the dense text."""
    for line, dense in zip(lines, is_dense):
        line.element.n_lines += 1
        line.element.dense_chars += dense * len(line.text)
    for element in reversed(elements[1:]):
        element.parent.n_lines += element.n_lines
        element.parent.dense_chars += element.dense_chars
    container = _find_content_container(elements)
    subtree = {container}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)

    def is_content(line: _Line) -> bool:
        is_menu = line.is_links and not (
            line.element.tag in _HEADING_TAGS or line.element.tag == "p"
        )
        return not line.element.is_furniture and not is_menu

    # Without a container, fall back to the span of dense lines plus any adjacent prose.
    is_flat = container is elements[0]
    core_indices = np.flatnonzero(
        is_dense if is_flat else [line.element in subtree for line in lines]
    )
    first, last = core_indices[0], core_indices[-1]

    def extends_region(line: _Line, tags: set[str]) -> bool:
        return line.element.tag in tags and not (
            line.element.is_furniture or line.is_links
        )

    while first > 0 and extends_region(
        lines[first - 1], _PROSE_TAGS if is_flat else _HEADING_TAGS
    ):
        first -= 1
    while (
        is_flat
        and last + 1 < len(lines)
        and extends_region(lines[last + 1], _PROSE_TAGS)
    ):
        last += 1
    return [line for line in lines[first : last + 1] if is_content(line)]


def _find_content_container(elements: list[_Element]) -> _Element:
    """Return the densest article, else the innermost qualifying container, else the root."""
    articles = [
        element
        for element in elements
        if element.tag == "article" and element.dense_chars
    ]
    if articles:
        return max(articles, key=lambda article: article.dense_chars)
    min_dense_chars = _MIN_REGION_TEXT_FRACTION * elements[0].dense_chars
    for element in reversed(elements):
        if (
            element.tag in _CONTAINER_TAGS
            and element.n_lines > 1
            and element.dense_chars >= min_dense_chars
        ):
            return element
    return elements[0]
