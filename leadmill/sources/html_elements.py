"""Extract the links, buttons, inputs and frames of an HTML page into an array column.

Only parsing needs Python, to handle nesting and entities. The elements are classified with Spark expressions.
"""

import re
from collections import Counter
from html import entities, unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CLICKABLE_TAGS = ("a", "button")

_ELEMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ("tag", "id", "class", "href", "onclick", "src", "type", "name", "value"),
            pa.string(),
        ),
        "in_form": pa.bool_(),
        "in_menu": pa.bool_(),
        "pieces": pa.list_(pa.string()),
    }
)
# HTML void elements, which have no end tag.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Class name substrings that identify navigation elements.
_MENU_CLASS = re.compile("menu|nav")

# Tokenizing a page with a single regex is several times faster than `html.parser`. Unterminated markup
# consumes the rest of the page, so no input is scanned twice.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style)(?=[\s/>]){_TAG_BODY}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_TAG_BODY})(>?)"
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?[0-9A-Za-z]+[;=]?)")


def page_elements(html: Column | str, *tags: str) -> Column:
    """Return the elements matching any of `tags` in document order, or an empty array for null HTML.

    Each element has its `tag` and decoded attributes (null if absent). `in_form` and `in_menu` flag whether it is
    nested in a form or menu, and `pieces` holds the text nodes inside a link or button.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_ELEMENT_TYPE)))
    def elements(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_elements(page.as_py() or "", tags) for page in pages],
            pa.list_(_ELEMENT_TYPE),
        )

    return elements(html)


def parse_elements(html: str, tags: tuple[str, ...]) -> list[dict]:
    """Parse one page into the elements described in `page_elements`, for use inside a task."""
    elements = []
    stack = [("", False, False)]
    open_counts = Counter()
    text_buffers = {}
    tokens = iter(_MARKUP.split(html)[1:])
    for _, slash, name, body, closing_bracket, text in zip(
        *[tokens] * (_MARKUP.groups + 1)
    ):
        tag = name.lower() if closing_bracket else None
        # As in a browser, a new link or button implicitly closes an open element with the same tag.
        should_close = (slash or tag in text_buffers) and open_counts.get(tag)
        while should_close:
            closed_tag = stack.pop()[0]
            open_counts[closed_tag] -= 1
            text_buffers.pop(closed_tag, None)
            should_close = closed_tag != tag
        if tag and not slash:
            _, in_form, in_menu = stack[-1]
            attributes = (
                _parse_attributes(body)
                if tag in tags or "class" in body.lower()
                else {}
            )
            if tag in tags:
                elements.append(
                    attributes
                    | {"tag": tag, "in_form": in_form, "in_menu": in_menu, "pieces": []}
                )
                if tag in CLICKABLE_TAGS:
                    text_buffers[tag] = elements[-1]["pieces"]
            if tag not in _VOID_TAGS:
                is_menu = (
                    "class" in attributes
                    and _MENU_CLASS.search(attributes["class"]) is not None
                )
                stack.append((tag, in_form or tag == "form", in_menu or is_menu))
                open_counts[tag] = open_counts.get(tag, 0) + 1
        if text and text_buffers:
            for buffer in text_buffers.values():
                buffer.append(unescape(text))
    return elements


def _parse_attributes(tag_body: str) -> dict[str, str]:
    """Parse and decode a tag's attributes, keeping the first occurrence of a duplicate name."""
    matches = reversed(_ATTRIBUTE.findall(tag_body))
    return {
        name.lower(): _ENTITY.sub(_decode_entity, "".join(value))
        for name, *value in matches
    }


def _decode_entity(found: re.Match) -> str:
    """Decode an entity in an attribute value, leaving URL query parameters such as `&copy=1` and `&region` intact."""
    return (
        unescape(found[0])
        if found[1].startswith("#")
        else entities.html5.get(found[1], found[0])
    )
