"""Parse HTML into text blocks and extract features that separate main content from boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Inline elements continue the current block. Every other element ends it.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Raw text elements, which contain no markup, and elements with no readable content.
RAW_TAGS = frozenset("iframe noembed noframes script style textarea title".split())
HIDDEN_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
# Tags and class, id or role keywords that commonly indicate main content or boilerplate.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share side sidebar signup social sponsor sponsored subscribe widget".split()
)
# Classes such as "has-sidebar" or "tag-social" are modifiers and do not identify the element.
_QUALIFIERS = ("has", "no", "with", "without", "tag", "category")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote p pre".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
_NON_BLOCK_TAGS = INLINE_TAGS | RAW_TAGS | HIDDEN_TAGS
_NON_CONTAINER_TAGS = (
    _NON_BLOCK_TAGS
    | _HEADING_TAGS
    | _PROSE_TAGS
    | frozenset("dd dl dt li ol ul".split())
)
# Weight of a block's word count in the scores of its three nearest containers, innermost first.
_ANCESTOR_WEIGHTS = (1.0, 0.5, 0.25)
# Thresholds for overriding an element's boilerplate name: a minimum word count and, if it has no
# more article signals than the unmarked text, a multiple of that text's word count to exceed.
_ARTICLE_WORDS, _OVERWHELMING = 30, 10

_MARKUP_PATTERN = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*)"""
    r"""(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"""|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?""",
    re.DOTALL,
)
_NEXT_BR_PATTERN = re.compile(r"\s*<br\b", re.IGNORECASE)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_densest",
    "beside_densest",
    "is_heading",
    "is_prose",
    "in_furniture",
    "in_article",
    "beside_article",
    "in_closing_box",
)


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements."""

    tag: str = ""
    block_tag: str = ""
    in_link: bool = False
    unseen: bool = False
    # Names and tags of enclosing elements that mark the text as boilerplate.
    furniture: frozenset[str] = frozenset()
    # Strength of the article marker: 3 for <article>, 2 for <main>, 1 for a name, 0 for none.
    article_mark: int = 0


@dataclass
class TextBlock:
    """Text that a browser would render as one paragraph."""

    text: str
    n_words: int
    link_density: float
    place: ElementContext
    # Whether the block is in the container with the most non-link words.
    in_densest: bool = False
    # Whether the block is in a container nested in the densest one, after the latter's own paragraphs.
    in_closing_box: bool = False


def parse_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible text blocks in order, tolerating unclosed, stray and truncated tags.

    Character references are decoded and whitespace is collapsed to single spaces. A single `<br>`
    counts as a space; two in a row end the block. Classes such as "sidebar-right" often describe
    the layout around an article, so boilerplate names are ignored on elements that turn out to
    contain the main content.
    """
    page = _read(html, misnamed=frozenset())
    if misnamed := page.around_main_text():
        page = _read(html, misnamed)
    return page.finish()


def _read(html: str, misnamed: frozenset[int]) -> "_Page":
    page, position = _Page(misnamed), 0
    while position < len(html):
        markup = _MARKUP_PATTERN.search(html, position)
        text_end, markup_end = markup.span() if markup else (len(html), len(html))
        if text_end > position:
            page.add_text(_decode_entities(html[position:text_end]))
        position = markup_end
        if not markup or not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        attributes = markup["attributes"]
        if tag == "br" and not _NEXT_BR_PATTERN.match(html, position):
            page.add_text(" ")
        elif tag not in _NON_BLOCK_TAGS:
            page.meet_boundary()
        if markup["closing"]:
            page.close(tag)
        elif tag in RAW_TAGS:
            raw_end = re.compile(f"</{tag}[\\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = raw_end.start() if raw_end else len(html)
        elif tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            page.open(tag, attributes, markup.start())
    page.end_block()
    return page


@dataclass
class _Container:
    """An element that spans blocks `first:end`, with its weighted word count."""

    first: int
    end: int | None = None
    words: float = 0.0
    # Block index just past its last paragraph that is not in a nested container.
    prose_end: int | None = None


@dataclass
class _Region:
    """Text statistics for a boilerplate element, excluding nested boilerplate elements.

    `start` is the element's offset in the HTML. The root region covers all unmarked text.
    """

    start: int = 0
    outer: "_Region | None" = None
    outer_mark: int = 0
    words: float = 0.0
    n_blocks: int = 0
    has_headline: bool = False
    has_article: bool = False

    @property
    def n_signs(self) -> int:
        return self.has_headline + self.has_article

    def outweighs(self, root: "_Region") -> bool:
        if self.words <= root.words or (
            self.words < _ARTICLE_WORDS and self.n_signs < 2
        ):
            return False
        if self.n_signs != root.n_signs or root.has_article:
            return self.n_signs > root.n_signs
        return self.n_blocks > 2 and self.words > _OVERWHELMING * root.words


class _Page:
    """Parser state: the blocks parsed so far and the stack of open elements."""

    def __init__(self, misnamed: frozenset[int]):
        self._misnamed = misnamed
        self._blocks: list[TextBlock] = []
        self._innermost: list[_Container] = []
        self._pieces: list[tuple[str, ElementContext]] = []
        self._places = [ElementContext()]
        self._n_open = Counter()
        self._open_containers = [_Container(0)]
        self._containers = list(self._open_containers)
        self._open_regions = [_Region()]
        self._regions = list(self._open_regions)

    def add_text(self, text: str) -> None:
        if not self._places[-1].unseen:
            self._pieces.append((text, self._places[-1]))

    def meet_boundary(self) -> None:
        if self._pieces and not self._places[-1].unseen:
            self.end_block()

    def open(self, tag: str, attributes: str, start: int) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS and self._places[-1].block_tag == tag:
            self.close(tag)
        outer = self._places[-1]
        region = self._open_regions[-1]
        context, is_boilerplate = _enter_element(
            outer, tag, attributes, start not in self._misnamed
        )
        if is_boilerplate:
            region = _Region(start, region, outer.article_mark)
            self._regions.append(region)
        self._places.append(context)
        self._open_regions.append(region if context.furniture else self._regions[0])
        self._n_open[tag] += 1
        if tag not in _NON_CONTAINER_TAGS:
            self._open_containers.append(_Container(len(self._blocks)))
            self._containers.append(self._open_containers[-1])

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` element, if any, along with its open descendants."""
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > target_depth >= 0:
            closed_tag = self._places.pop().tag
            self._open_regions.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag not in _NON_CONTAINER_TAGS:
                self._open_containers.pop().end = len(self._blocks)

    def around_main_text(self) -> frozenset[int]:
        """Return the start offsets of elements marked as boilerplate that contain the main content."""
        root, *boilerplate_regions = self._regions
        candidates = [
            region for region in boilerplate_regions if region.outweighs(root)
        ]
        region, starts = (
            max(candidates, key=lambda r: (r.n_signs, r.words), default=root),
            [],
        )
        while region.outer:
            starts.append(region.start)
            region = region.outer
        return frozenset(starts)

    def finish(self) -> list[TextBlock]:
        densest = max(self._containers, key=lambda container: container.words)
        for block in self._blocks[densest.first : densest.end]:
            block.in_densest = True
        if densest.prose_end is not None:
            trailing = slice(densest.prose_end, densest.end)
            for block, container in zip(
                self._blocks[trailing], self._innermost[trailing]
            ):
                block.in_closing_box = container is not densest
        return self._blocks

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if not (words := "".join(text for text, _ in fragments).split()):
            return
        link_text = "".join(text for text, context in fragments if context.in_link)
        link_density = len("".join(link_text.split())) / sum(map(len, words))
        _, context = max(fragments, key=lambda fragment: len(fragment[0].strip()))
        self._blocks.append(
            TextBlock(" ".join(words), len(words), link_density, context)
        )
        self._innermost.append(self._open_containers[-1])
        if context.block_tag in _PROSE_TAGS:
            self._open_containers[-1].prose_end = len(self._blocks)
        region = self._open_regions[-1]
        region.words += len(words) * (1 - link_density)
        region.n_blocks += 1
        region.has_headline |= context.block_tag == "h1"
        region.has_article |= context.article_mark > max(region.outer_mark, 1)
        if not context.furniture:
            for container, weight in zip(
                reversed(self._open_containers), _ANCESTOR_WEIGHTS
            ):
                container.words += weight * len(words) * (1 - link_density)


def extract_block_features(blocks: list[TextBlock]) -> list[tuple[float, ...]]:
    """Return the `FEATURES` of each block in a page, padding both ends with empty blocks."""
    shallow_features = [
        (0, 0.0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    max_article_mark = max(
        (b.place.article_mark for b in blocks if not b.place.furniture), default=0
    )
    is_flat = all(block.in_densest for block in blocks)
    return [
        (
            *current,
            *previous,
            *following,
            block.in_densest and not is_flat,
            not block.in_densest,
            block.place.block_tag in _HEADING_TAGS,
            block.place.block_tag in _PROSE_TAGS,
            bool(block.place.furniture),
            block.place.article_mark >= max_article_mark > 0,
            block.place.article_mark < max_article_mark,
            block.in_closing_box,
        )
        for block, previous, current, following in zip(
            blocks, shallow_features, shallow_features[1:], shallow_features[2:]
        )
    ]


@lru_cache(maxsize=4096)
def _enter_element(
    outer: ElementContext, tag: str, attributes: str, trust_name: bool
) -> tuple[ElementContext, bool]:
    """Return the context inside an element and whether the element itself is marked as boilerplate."""
    names, is_hidden, has_href = _described(
        attributes if tag not in ("html", "body") else ""
    )
    article_mark = {"article": 3, "main": 2}.get(
        tag, int(not ARTICLE_NAMES.isdisjoint(names))
    )
    own_markers = (BOILERPLATE_NAMES & names if trust_name else frozenset()) | (
        BOILERPLATE_TAGS & {tag}
    )
    # An article's header contains its headline, so it is not boilerplate.
    boilerplate = outer.furniture | (
        own_markers - {"header"}
        if article_mark or outer.article_mark == 3
        else own_markers
    )
    if tag == "main":
        boilerplate = frozenset()
    elif tag == "article" and outer.article_mark == 3:
        boilerplate |= {"comment"}
    elif article_mark:
        # Some sites wrap the whole page in a form.
        boilerplate -= {"form"}
    context = ElementContext(
        tag,
        outer.block_tag if tag in INLINE_TAGS else tag,
        outer.in_link or (tag == "a" and has_href),
        outer.unseen or is_hidden or tag in HIDDEN_TAGS,
        boilerplate,
        max(outer.article_mark, 0 if tag in INLINE_TAGS else article_mark),
    )
    return context, not own_markers.isdisjoint(boilerplate)


def _described(attributes: str) -> tuple[frozenset[str], bool, bool]:
    """Return an element's class, id and role tokens, whether it is hidden, and whether it has an href."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = set()
    for label in " ".join(
        values.get(name, "") for name in ("class", "id", "role")
    ).split():
        tokens = [token.lower() for token in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)]
        if set(tokens).isdisjoint(_QUALIFIERS):
            names.update(tokens)
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return frozenset(names), is_hidden, "href" in values


def _decode_entities(text: str) -> str:
    # Python refuses to parse integers with thousands of digits, and no code point is that large.
    return unescape(re.sub(r"&#[0-9]{100,};?", "�", text)) if "&" in text else text
