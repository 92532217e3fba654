"""Extract the main text of web pages using tag path ratios.

A page is split into text blocks, each keyed by its path of block-level elements from the root.
Articles concentrate long, punctuated text in a few paths, whereas menus and notices spread short
fragments over many. Each path therefore gets two ratios: text per block and punctuation per block.
Both are smoothed over nearby paths, so headings and lists are kept with the surrounding paragraphs,
then multiplied and compared with the page's top score (based on Wu et al., "Web news extraction via
path ratios", 2013). Comments and ads can look just like articles, so paths marked up as boilerplate
are excluded unless they turn out to wrap the article itself. If the headline is inside an article
container, the ratios of the paths outside it are down-weighted before smoothing.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML elements, grouped by how they affect text layout.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Elements with optional end tags: start tag -> (tags it implicitly closes, scope boundary tags).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Boilerplate markers: tag names, and keywords in class, id and role attributes.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# A class with one of these words is a modifier, not a boilerplate marker, e.g. "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

# Boilerplate is a wrapper only if it contains the headline and over this multiple of the outside text.
WRAPPER_RATIO = 3
_NON_WRAPPER_TAGS = frozenset("aside footer header".split())

# Matches a comment, declaration or tag. Each may run to EOF, so malformed HTML parses in linear time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"(?=</{tag}[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# An invalid numeric character reference that may exceed Python's digit limit for int conversion.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_PUNCTUATION = ".,;:!?…。，、；：！？؟।"

# Layout containers. A ratio is multiplied by SMOOTHING when it propagates out of one.
_REGION_TAGS = frozenset("article div main table td".split())
SMOOTHING = 0.25

# A path outside the headline's article container is down-weighted unless it has this many times the
# container's text, as the body does when the container holds only the lead paragraph.
OUTSIDE_ARTICLE_RATIO = 10


def extract_text(pages: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Add a ``text`` column with the main text of the ``html`` column; see ``extract_main_text``.

    Each row is processed in full and independently, so duplicate rows get identical results and
    empty input gives empty output. An existing ``text`` column is replaced; others are preserved.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py(), threshold) for html in html_batch),
            pa.string(),
        )

    return pages.withColumn("text", extract(F.make_valid_utf8("html")))


def extract_main_text(html: str | None, threshold: float = 0.15) -> str:
    """Return the text blocks whose paths score at least ``threshold`` times the top score.

    Blocks are joined by blank lines, character references are decoded, and whitespace within a
    block is collapsed. Tied paths are all kept. Malformed HTML is parsed on a best-effort basis.
    An article is found even inside a form, an unclosed menu or an element named after its sidebar.
    An article container with the headline is never dropped in favour of longer text outside it.
    Null, empty and boilerplate-only pages return an empty string.
    """
    html = _OVERLONG_REFERENCE.sub("\ufffd", html or "")
    page = _PageParser(html)
    if wrapper_offsets := page.wrappers():
        page = _PageParser(html, wrapper_offsets)
    _mark_outside_article(page.paths)
    text_ratios = _smooth_ratios(
        page.paths, [path.characters / max(path.blocks, 1) for path in page.paths]
    )
    punct_ratios = _smooth_ratios(
        page.paths, [1 + path.marks / max(path.blocks, 1) for path in page.paths]
    )
    scores = [
        text_ratios[i] * punct_ratios[i] * path.weight
        for i, path in enumerate(page.paths)
    ]
    cutoffs = [
        threshold * ref_score for ref_score in _reference_scores(page.paths, scores)
    ]
    return "\n\n".join(
        block
        for path_id, block in page.blocks
        if scores[path_id] >= cutoffs[path_id] > 0
    )


@dataclass
class _TagPath:
    """A tag path and aggregate statistics for the text blocks directly under it."""

    parent: int
    tag: str = ""
    # Whether ratios propagate to the parent undamped, as for lists, tables, quotes and article parts.
    attached: bool = False
    # Index of the nearest path marked as article or main (this one or an ancestor), else the root.
    article: int = 0
    on_outskirts: bool = False
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    marks: int = 0
    children: dict[tuple[str, str], int] = field(default_factory=dict)

    @property
    def weight(self) -> float:
        """Link density penalty: 1 if plain text exceeds link text, falling to 0 for links only."""
        return min(1.0, self.characters / max(self.linked, 1))


def _mark_outside_article(paths: list[_TagPath]) -> None:
    """Set ``on_outskirts`` on paths outside the article containers that have a headline.

    No path is flagged unless the page has a headline and every headline is in such a container.
    """
    headline_article_ids = {
        path.article for path in paths if path.tag == "h1" and path.blocks
    } or {0}
    paths[0].on_outskirts = 0 not in headline_article_ids
    for path_id, path in enumerate(paths):
        path.on_outskirts = (
            paths[path.parent].on_outskirts and path_id not in headline_article_ids
        )


def _reference_scores(paths: list[_TagPath], values: list[float]) -> list[float]:
    """Return the article maximum for each path inside the article, and the page maximum otherwise."""
    page_max = max(values)
    article_max = max(
        value for path, value in zip(paths, values) if not path.on_outskirts
    )
    return [page_max if path.on_outskirts else article_max for path in paths]


def _smooth_ratios(paths: list[_TagPath], ratios: list[float]) -> list[float]:
    """Propagate maximum ratios up and then down the path tree, damping them on the way up."""
    full_weight_chars = OUTSIDE_ARTICLE_RATIO * sum(
        path.characters for path in paths if not path.on_outskirts
    )
    smoothed = [
        (
            ratio * path.characters / full_weight_chars
            if path.on_outskirts and path.characters < full_weight_chars
            else ratio
        )
        for path, ratio in zip(paths, ratios)
    ]
    max_ratios = _reference_scores(paths, smoothed)
    for path_id in range(len(paths) - 1, 0, -1):
        path = paths[path_id]
        propagated = smoothed[path_id] * (1 if path.attached else SMOOTHING)
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    for path_id, path in enumerate(paths):
        # A heading often sits just outside the container it introduces, so undo one damping step.
        is_content_heading = path.tag in _HEADING_TAGS and not path.on_outskirts
        inherited = min(
            smoothed[path.parent] / (SMOOTHING if is_content_heading else 1),
            max_ratios[path_id],
        )
        smoothed[path_id] = max(smoothed[path_id], inherited)
    return smoothed


class _StartTagPosition(NamedTuple):
    """The end offset of a start tag, with the running prose length and headline count there."""

    place: int
    prose: int
    headlines: int


class _Element(NamedTuple):
    """An open element and the parser state that applies to its text."""

    tag: str = ""
    path: int = 0
    unread: bool = False
    furniture: frozenset[str] = frozenset()
    in_article: bool = False
    in_heading: bool = False
    in_link: bool = False
    # Set only for boilerplate elements that are wrapper candidates.
    opening: _StartTagPosition | None = None

    @property
    def is_content(self) -> bool:
        is_headline = (
            self.in_article and self.in_heading and self.furniture == {"header"}
        )
        return not self.unread and (not self.furniture or is_headline)


def _boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the tag name and attribute keywords that mark an element as boilerplate."""
    markers = BOILERPLATE_TAGS & {tag}
    for attribute in attributes.keys() & {"class", "id", "role"}:
        # Heading and section ids are title slugs, so they can contain any word.
        is_title_slug = attribute == "id" and (tag in _HEADING_TAGS or tag == "section")
        for name in attributes[attribute].split():
            tokens = {token.lower() for token in _NAME_PART.findall(name)}
            if not tokens & _QUALIFIERS and (
                not is_title_slug or tokens <= BOILERPLATE_WORDS
            ):
                markers |= tokens & BOILERPLATE_WORDS
    return markers


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


class _PageParser:
    """Parses a page into text blocks, in document order, and a tree of their tag paths.

    Boilerplate markers are ignored on the elements at ``wrapper_offsets``.
    """

    def __init__(self, html: str, wrapper_offsets: Collection[int] = ()):
        self.paths = [_TagPath(parent=0)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = {}
        self._scraps: list[str] = []
        self._linked = self._prose = self._headlines = 0
        self._wrappers = wrapper_offsets
        self._prose_with_headline: dict[int, int] = {}

        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            is_end_tag, tag, raw_attributes = markup.groups("")
            pos, tag = markup.end(), tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag and not (tag in _SKIPPED_TAGS and raw_attributes.endswith("/")):
                self._start(tag, raw_attributes, pos)
                pos = (
                    _RAW_TEXT_END[tag].search(html, pos).end()
                    if tag in _RAW_TEXT_END
                    else pos
                )
        self._text(html[pos:])
        self._end_block()
        self._close(1)

    def wrappers(self) -> set[int]:
        """Return the offsets of boilerplate elements containing the headline and most of the prose."""
        if any(path.tag == "h1" and path.blocks for path in self.paths):
            return set()
        cutoff = WRAPPER_RATIO * sum(path.characters for path in self.paths)
        return {
            offset
            for offset, length in self._prose_with_headline.items()
            if length > cutoff
        }

    def _start(self, tag: str, raw_attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
        if tag == "br":
            self._scraps.append(" ")
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            matches = _ATTRIBUTE.findall(raw_attributes)
            attributes = {name.lower(): "".join(value) for name, *value in matches}
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(self._element(tag, attributes, offset))
            self._headlines += tag == "h1"

    def _end(self, tag: str) -> None:
        depth = (
            self._innermost(*_HEADING_TAGS)
            if tag in _HEADING_TAGS
            else self._innermost(tag)
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(depth)

    def _text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not raw_text or element.unread:
            return
        if not (element.in_heading or element.in_link):
            self._prose += len(raw_text.strip())
        if element.is_content:
            self._scraps.append(unescape(raw_text))
            if element.in_link and not (element.in_heading and element.in_article):
                self._linked += len(self._scraps[-1]) + 1

    def _element(self, tag: str, attributes: dict[str, str], offset: int) -> _Element:
        parent = self._open[-1]
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        is_wrapped = is_main or is_article and parent.furniture == {"form"}
        markers = (
            frozenset()
            if offset in self._wrappers
            else _boilerplate_markers(tag, attributes)
        )
        is_wrapper_candidate = markers and not markers & _NON_WRAPPER_TAGS
        path_id = (
            self._path(parent, tag, attributes) if tag in _BLOCK_TAGS else parent.path
        )
        if is_main or is_article:
            self.paths[path_id].article = path_id
        return _Element(
            tag,
            path_id,
            parent.unread
            or tag in _SKIPPED_TAGS
            or bool(attributes)
            and _is_hidden(attributes),
            markers if is_wrapped else markers | parent.furniture,
            parent.in_article or is_article,
            parent.in_heading or tag in _HEADING_TAGS,
            parent.in_link or tag == "a" and "href" in attributes,
            (
                _StartTagPosition(offset, self._prose, self._headlines)
                if is_wrapper_candidate
                else None
            ),
        )

    def _path(self, parent: _Element, tag: str, attributes: dict[str, str]) -> int:
        segment = tag, attributes.get("class") or attributes.get("id") or ""
        path_id = self.paths[parent.path].children.setdefault(segment, len(self.paths))
        if path_id == len(self.paths):
            is_region = (
                tag in _REGION_TAGS or tag == "section" and "class" in attributes
            )
            attached = parent.in_article or not is_region
            self.paths.append(
                _TagPath(parent.path, tag, attached, self.paths[parent.path].article)
            )
        return path_id

    def _innermost(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _end_implied(self, tag: str) -> None:
        self._close(self._innermost("p"))
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = (
                self._innermost(*tags) for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if close_depth > scope_depth:
                self._close(close_depth)

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            self._depths[element.tag].pop()
            if (start_tag := element.opening) and self._headlines > start_tag.headlines:
                self._prose_with_headline[start_tag.place] = (
                    self._prose - start_tag.prose
                )

    def _end_block(self) -> None:
        if self._scraps and (block := " ".join("".join(self._scraps).split())):
            path_id = self._open[-1].path
            link_chars = min(self._linked, len(block))
            # Give link-only blocks their own path to separate menu items from other list items.
            if link_chars == len(block) and self.paths[path_id].tag != "p":
                path_id = self._path(self._open[-1], "a", {})
            path = self.paths[path_id]
            path.blocks += 1
            path.characters += len(block) - link_chars
            path.linked += link_chars
            path.marks += sum(map(block.count, _PUNCTUATION))
            self.blocks.append((path_id, block))
        self._scraps, self._linked = [], 0
