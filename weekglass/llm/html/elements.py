"""HTML element type and tag categories, based on the HTML standard's parsing rules and default style sheet."""

import re
from dataclasses import dataclass, field

_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


@dataclass(slots=True)
class Element:
    """An HTML element with its children (text nodes and elements) and the style values that apply to it."""

    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)

    def integer(self, attribute: str, default: int) -> int:
        """Parse the leading integer of an attribute value, or return `default` if there is none."""
        match = _INTEGER.match(self.attributes.get(attribute, ""))
        return int(match[1]) if match else default


def _tag_set(tags: str) -> frozenset[str]:
    return frozenset(tags.split())


HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
FOREIGN = _tag_set("math svg")

# Void elements have no content; the content of raw text elements is not parsed as markup.
VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")

# Tags that don't affect the visible text, so they need no element in the tree.
IGNORED = _tag_set("body colgroup head html")

# Elements that a browser with scripting enabled doesn't render as text.
NON_RENDERED = _tag_set(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template title video"
)

# Block-level elements are rendered on their own lines; SPACED_BLOCKS are also surrounded by blank lines.
PREFORMATTED = _tag_set("listing pre textarea xmp")
SPACED_BLOCKS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("blockquote dl figure hr p table")
)
BLOCKS = (
    SPACED_BLOCKS
    | TABLE_PARTS
    | _tag_set(
        "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup "
        "legend li main nav option search section summary"
    )
)

# Start tags that implicitly close an open paragraph.
ENDS_PARAGRAPH = BLOCKS - TABLE_PARTS - _tag_set("legend option textarea")

# Scope boundaries: an end tag inside one of these cannot close an element opened outside it.
SCOPES = CELLS | _tag_set("applet caption marquee object table template")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_ENDS = {
    "a": (_tag_set("a"), BLOCKS),
    "li": (_tag_set("li"), SCOPES | LISTS),
    "option": (_tag_set("option"), _tag_set("select")),
    "tr": (_tag_set("caption tr"), _tag_set("table")),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), SCOPES | _tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | _tag_set("caption"), _tag_set("table"))),
    **dict.fromkeys(
        (*ROW_GROUPS, "caption"), (ROW_GROUPS | _tag_set("caption"), _tag_set("table"))
    ),
}
