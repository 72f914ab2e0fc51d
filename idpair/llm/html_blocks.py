"""Split a web page into a flat list of text blocks with numeric features."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from operator import itemgetter
from typing import NamedTuple

# Tags grouped by role. All but the inline ones end a block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())

# Elements that a start tag implicitly closes, since their end tags are optional or often omitted.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr"
    " header masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies reply share sharing side sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)

# A header with one of these keywords belongs to the article.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())


class PageRegion(IntEnum):
    """The region containing a block, ordered from least to most likely to be main text.

    The *core* is the element with the most prose, used as a fallback when no article is marked up.
    """

    FURNITURE = -3
    OUTSIDE_ARTICLE = -2
    OUTSIDE_CORE = -1
    UNKNOWN = 0
    CORE = 1
    ARTICLE = 2


class Block(NamedTuple):
    """The ``text`` between two block-level tags; ``heading`` is 2 for h1 and 1 for h2 to h6."""

    text: str
    words: int
    linked_words: int
    heading: int
    place: int


def split_blocks(html: str) -> list[Block]:
    """Split possibly malformed HTML into blocks, decoding entities and collapsing whitespace."""
    parser = _Page()
    parser.feed(_OVERSIZED_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.described_blocks()


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element, the range of blocks it contains, and state inherited from its ancestors."""

    tag: str
    first: int = 0
    stop: int = 0
    parent: "_Element | None" = None
    container: "_Element | None" = None
    furniture: "_Element | None" = None
    article: "_Element | None" = None
    heading: int = 0
    linked: bool = False
    unread: bool = False

    def holds(self, position: int) -> bool:
        return self.first <= position < self.stop


class _Page(HTMLParser):
    def __init__(self):
        super().__init__()
        root = _Element("")
        root.container = root
        self.open = [root]
        self.open_tags: Counter[str] = Counter()
        self.runs: list[tuple[str, _Element]] = []
        self.blocks: list[tuple[str, int, int, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._line_break()
        elif (
            tag not in INLINE_TAGS
            and tag not in SKIPPED_TAGS
            and not self._inside_unread_tag()
        ):
            self._end_block()
            self.handle_endtag("p")
        while self.open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self.open[-1].tag)
        if tag not in VOID_TAGS:
            self.open.append(self._element(tag, dict(attrs)))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        if tag not in INLINE_TAGS and not self._inside_unread_tag():
            self._end_block()
        while True:
            element = self.open.pop()
            element.stop = len(self.blocks)
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.runs.append((data, self.open[-1]))

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises an error on unknown sections."""
        return self.parse_bogus_comment(position, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        for element in self.open:
            element.stop = len(self.blocks)

    def described_blocks(self) -> list[Block]:
        """Return the blocks with their page regions. Call after the whole page is parsed."""
        wrappers = self._wrappers()
        body, body_region = self._body(
            [block for block in self.blocks if block[-1].furniture in wrappers]
        )
        annotated = []
        for position, (text, n_words, n_linked_words, element) in enumerate(
            self.blocks
        ):
            region = body_region if body and body.holds(position) else -body_region
            region = region if element.furniture in wrappers else PageRegion.FURNITURE
            annotated.append(
                Block(text, n_words, n_linked_words, element.heading, int(region))
            )
        return annotated

    def _element(self, tag: str, attributes: dict) -> _Element:
        parent = self.open[-1]
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        element = _Element(
            tag,
            first=len(self.blocks),
            parent=parent.container,
            heading=_HEADING_RANKS.get(tag, parent.heading),
            linked=parent.linked or (tag == "a" and "href" in attributes),
            unread=parent.unread or tag in SKIPPED_TAGS or bool(hidden),
        )
        tokens = (
            _extract_attribute_tokens(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        if tag in BOILERPLATE_TAGS:
            tokens.add("header" if tag == "header" else "menu")
        if parent.article or tokens & ARTICLE_KEYWORDS:
            tokens.discard("header")
        is_article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        element.article = (
            element if is_article and not self.open_tags["article"] else parent.article
        )
        element.container = (
            parent.container if tag in INLINE_TAGS or tag in PROSE_TAGS else element
        )
        element.furniture = (
            element if tokens & BOILERPLATE_KEYWORDS else parent.furniture
        )
        return element

    def _inside_unread_tag(self) -> bool:
        return self.open[-1].unread and any(self.open_tags[tag] for tag in SKIPPED_TAGS)

    def _line_break(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive ones."""
        for text, element in reversed(self.runs):
            if element is _LINE_BREAK:
                return self._end_block()
            if not text.isspace():
                break
        self.runs.append((" ", _LINE_BREAK))

    def _end_block(self) -> None:
        if not self.runs:
            return
        runs, self.runs = self.runs, []
        if words := "".join(text for text, _ in runs).split():
            n_linked = sum(
                len(text.split()) for text, element in runs if element.linked
            )
            _, element = max(runs, key=lambda run: len(run[0].strip()))
            self.blocks.append(
                (" ".join(words), len(words), min(n_linked, len(words)), element)
            )

    def _wrappers(self) -> set[_Element | None]:
        """Find content wrappers: apparent boilerplate that contains an h1 and most of the prose."""
        word_counts: Counter[_Element | None] = Counter()
        for _, n_words, n_linked_words, element in self.blocks:
            word_counts[element.furniture] += (
                0 if element.heading else n_words - n_linked_words
            )
        majority_threshold = word_counts.total() / 2
        return {None} | {
            candidate.furniture
            for *_, candidate in self.blocks
            if candidate.heading == 2
            and word_counts[candidate.furniture] > majority_threshold
        }

    def _body(self, blocks: list[tuple]) -> tuple[_Element | None, PageRegion]:
        """Select the marked-up article with the most prose, or the core if it is only a teaser."""
        article_word_counts: Counter[_Element | None] = Counter()
        container_word_counts: Counter[_Element | None] = Counter()
        h1_ancestors = set()
        for _, n_words, n_linked_words, element in blocks:
            container = element.container
            parent = element.container.parent
            article_word_counts[element.article] += n_words - n_linked_words
            container_word_counts[container] += n_words - n_linked_words
            if parent and not self._is_whole_page(parent):
                container_word_counts[parent] += _OUTER_SHARE * (
                    n_words - n_linked_words
                )
            if element.heading == 2:
                h1_ancestors |= {element.article, container, parent}

        def select_best(counts: Counter) -> tuple[float, _Element | None]:
            nodes = (node for node in counts if node)
            scored = (
                (counts[node] * _HEADLINE_BONUS ** (node in h1_ancestors), node)
                for node in nodes
            )
            return max(scored, key=itemgetter(0), default=(0, None))

        (article_score, article), (core_score, core) = select_best(
            article_word_counts
        ), select_best(container_word_counts)
        if article and (
            article in h1_ancestors or _HEADLINE_BONUS * article_score >= core_score
        ):
            return article, PageRegion.ARTICLE
        if core and not self._is_whole_page(core):
            return core, PageRegion.CORE
        return None, PageRegion.UNKNOWN

    def _is_whole_page(self, element: _Element) -> bool:
        return element.stop - element.first == len(self.blocks)


# Share of a container's word count credited to its parent, and score multiplier for having an h1.
_OUTER_SHARE = 0.6
_HEADLINE_BONUS = 3

# Python refuses to parse very long integers, and they are not valid code points anyway.
_OVERSIZED_ENTITY_PATTERN = re.compile(r"&#[0-9]{1000,};?")

_LINE_BREAK = _Element("br")
_HEADING_RANKS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _extract_attribute_tokens(attributes: dict) -> set[str]:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(attribute_text)}
