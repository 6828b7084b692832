"""Flatten HTML into text blocks with a single-pass parser that tolerates malformed and deeply nested markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Zones classify a block by its enclosing markup. FRAME is boilerplate, such as navigation, ads and footers.
FRAME, UNMARKED, MAIN, ARTICLE = -1, 0, 1, 2

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small source "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that hold a single block or part of a list or table. All other non-inline elements are block containers.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre tbody td th thead tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that indicate boilerplate, including compounds such as "commentlist".
_BOILERPLATE_KEYWORDS = frozenset(
    word + suffix
    for word in "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus foot footer "
    "header masthead menu modal nav navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing side signup social sponsor sponsored subscribe toolbar topbar widget".split()
    for suffix in ("", "area", "bar", "box", "links", "list")
)
_MAIN_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
# Names with these keywords, such as "has-sidebar", describe an element's state or features rather than its purpose.
_STATE_KEYWORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A title inside boilerplate with fewer surrounding words is treated as the site name rather than an article title.
_MIN_WORDS_WITH_TITLE = 25

_ATTRIBUTES = r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)"""
_TOKEN = re.compile(
    r"([^<]++)|<!--.*?(?:-->|\Z)"
    rf"|<(iframe|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\2\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+){_ATTRIBUTES}>?|<[!?/][^>]*+>?|(<)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""",
    re.IGNORECASE,
)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A block of visible text and its position in the page structure.

    `container` is the ID of the nearest ancestor that is not a paragraph, heading, or part of a list or table.
    `family` is the ID of its parent container, and `article` is the ID of the outermost `<article>`, or 0 if none.
    """

    text: str
    words: int
    link_words: int
    zone: int
    tag: str
    container: int
    family: int
    article: int

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS

    @property
    def free_words(self) -> int:
        """The number of words outside links and boilerplate."""
        return 0 if self.zone == FRAME else self.words - self.link_words


class _Element(NamedTuple):
    tag: str
    zone: int = UNMARKED
    is_seen: bool = True
    in_link: bool = False
    block_tag: str = ""
    container: int = 0
    family: int = 0
    block_number: int = 0
    article: int = 0


def extract_text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding HTML entities and collapsing whitespace.

    Markup hints can be wrong. A page with no marked main content may be wrapped in a form, a layout class or an
    unclosed header. Such a page is reparsed, ignoring the boilerplate hints around its first article and its title,
    and that result is used if it recovers most of the text. On pages with several articles, untitled ones may be
    teasers or comments, so their article hint is ignored.
    """
    wrappers, ignored_hints = {}, set()
    blocks = list(_parse_blocks(html, ignored_hints, wrappers))
    if any(wrappers.values()) and all(block.zone < MAIN for block in blocks):
        wrapper_hints = {
            (element_id, FRAME)
            for element_ids in wrappers.values()
            for element_id in element_ids
        }
        unwrapped = list(_parse_blocks(html, wrapper_hints, {}))
        if _unwrapping_recovers_text(unwrapped, blocks):
            blocks, ignored_hints = unwrapped, wrapper_hints

    article_ids = {block.article for block in blocks if block.zone == ARTICLE}
    untitled_ids = article_ids - {
        block.article for block in blocks if block.tag == "h1"
    }
    if untitled_ids and len(article_ids) > 1:
        return list(
            _parse_blocks(
                html,
                ignored_hints | {(element_id, ARTICLE) for element_id in untitled_ids},
                {},
            )
        )
    return blocks


def _unwrapping_recovers_text(unwrapped: list[Block], wrapped: list[Block]) -> bool:
    words_after, words_before = (
        sum(block.free_words for block in blocks) for blocks in (unwrapped, wrapped)
    )
    has_article = any(block.zone == ARTICLE for block in unwrapped)
    return words_after > 2 * words_before and (
        has_article or words_after - words_before >= _MIN_WORDS_WITH_TITLE
    )


def _parse_blocks(
    html: str, ignored_hints: set[tuple[int, int]], wrappers: dict[str, set[int]]
) -> Iterator[Block]:
    """Parse the page into blocks, skipping the `(element_id, zone)` hints in `ignored_hints`.

    Updates `wrappers` in place with the IDs of the boilerplate elements around the first `<article>` and around the
    second `<h1>` (or the first, if there is only one).
    """
    stack = [_Element("")]
    open_tags = Counter()
    fragments = []
    remaining_by_tag = {"article": 1, "h1": 2}
    for element_id, token in enumerate(_TOKEN.finditer(html), 1):
        text, _, _, closing_slash, tag, attributes, literal_bracket = token.groups()
        if not tag:
            if (text or literal_bracket) and stack[-1].is_seen:
                fragments.append((text or literal_bracket, stack[-1]))
            continue
        tag = tag.lower()
        if tag == "br":
            fragments.append((" ", stack[-1]))
        elif (
            fragments
            and tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and stack[-1].is_seen
        ):
            yield from _build_block(fragments)
            fragments = []
        if open_tags[tag] and (
            closing_slash or _implicitly_closes_previous(tag, stack[-1])
        ):
            while (closed_tag := stack.pop().tag) != tag:
                open_tags[closed_tag] -= 1
            open_tags[tag] -= 1
        if (
            not closing_slash
            and tag not in _VOID_TAGS
            and not _is_self_closing(tag, attributes)
        ):
            stack.append(
                _open_element(stack[-1], tag, attributes, element_id, ignored_hints)
            )
            if remaining_by_tag.get(tag):
                remaining_by_tag[tag] -= 1
                wrappers[tag] = {
                    element.block_number for element in stack if element.zone == FRAME
                }
            open_tags[tag] += 1
    yield from _build_block(fragments)


def _implicitly_closes_previous(tag: str, current: _Element) -> bool:
    return tag in _IMPLICITLY_CLOSED_TAGS and (tag == "a" or current.block_tag == tag)


def _is_self_closing(tag: str, attributes: str) -> bool:
    """Check for a self-closing slash. A slash ending an unquoted value, as in `href=/news/`, is part of the value."""
    return tag != "a" and attributes.endswith("/") and attributes[-2:-1] in "\"' \t\r\n"


def _open_element(
    parent: _Element,
    tag: str,
    attributes: str,
    element_id: int,
    ignored_hints: set[tuple[int, int]],
) -> _Element:
    is_hidden = attributes and (
        _NOT_DISPLAYED.search(attributes) or _HIDDEN.search(_QUOTED.sub("", attributes))
    )
    is_visible = parent.is_seen and tag not in _NON_TEXT_TAGS and not is_hidden
    if tag in _INLINE_TAGS:
        # Inside a paragraph, a boilerplate keyword is only styling. Between paragraphs, it indicates an ad or a button.
        is_boilerplate = (
            parent.block_tag not in _PROSE_TAGS
            and not _tokenize_name_attributes(tag, attributes).isdisjoint(
                _BOILERPLATE_KEYWORDS
            )
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        return parent._replace(
            tag=tag, is_seen=is_visible and not is_boilerplate, in_link=in_link
        )

    container_id = parent.container
    parent_container_id = parent.family
    if parent.block_tag == "td":
        # A cell containing block elements belongs to a layout table rather than a data table.
        container_id, parent_container_id = parent.block_number, container_id
    if tag not in _PROSE_TAGS:
        container_id, parent_container_id = element_id, container_id
    zone = next(
        (
            zone
            for zone in _candidate_zones(parent, tag, attributes)
            if (element_id, zone) not in ignored_hints
        ),
        parent.zone,
    )
    article_id = parent.article or (element_id if zone == ARTICLE else 0)
    return _Element(
        tag,
        zone,
        is_visible,
        parent.in_link,
        tag,
        container_id,
        parent_container_id,
        element_id,
        article_id,
    )


def _candidate_zones(parent: _Element, tag: str, attributes: str) -> Iterator[int]:
    """Yield the zones suggested by an element's markup, in priority order.

    Children of boilerplate are also boilerplate, except for `<main>`. An article's header counts as article content.
    """
    if tag == "main":
        yield max(parent.zone, MAIN)
    if parent.zone == FRAME or tag in ("html", "body"):
        return
    keywords = _tokenize_name_attributes(tag, attributes) | ({tag} & _BOILERPLATE_TAGS)
    if (
        parent.zone == ARTICLE
        or parent.tag == "main"
        or keywords & {"article", "entry", "post"}
    ):
        keywords.discard("header")
    if parent.zone == ARTICLE:
        keywords.discard("side")
    if keywords & _BOILERPLATE_KEYWORDS or keywords & _BOILERPLATE_TAGS:
        yield FRAME
    if tag == "article":
        yield ARTICLE
    elif keywords & _MAIN_CONTENT_KEYWORDS:
        yield max(parent.zone, MAIN)


def _tokenize_name_attributes(tag: str, attributes: str) -> set[str]:
    """Return the tokens of each class, id, role and itemprop name, both separately and concatenated.

    Heading IDs are skipped because they only repeat the heading text.
    """
    tokens = set()
    for attribute, *value_groups in _NAME_ATTRIBUTES.findall(attributes):
        for name in (
            ()
            if tag in _HEADING_TAGS and attribute.lower() == "id"
            else "".join(value_groups).split()
        ):
            parts = [part.lower() for part in _NAME_WORDS.findall(name)]
            if _STATE_KEYWORDS.isdisjoint(parts):
                tokens.update(parts, ["".join(parts)])
    return tokens


def _build_block(fragments: list[tuple[str, _Element]]) -> Iterator[Block]:
    decoded = [
        (_decode_entities(text) if "&" in text else text, element)
        for text, element in fragments
    ]
    words = "".join(text for text, _ in decoded).split()
    if words:
        link_word_count = min(
            sum(len(text.split()) for text, element in decoded if element.in_link),
            len(words),
        )
        first = fragments[0][1]
        context = (
            first.zone,
            first.block_tag,
            first.container,
            first.family,
            first.article,
        )
        yield Block(" ".join(words), len(words), link_word_count, *context)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
