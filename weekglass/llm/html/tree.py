"""Parse HTML into a tree of visible elements, inferring omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

from weekglass.llm.html import elements
from weekglass.llm.html.elements import Element
from weekglass.llm.html.visibility import Styles, apply_styles

# These patterns never backtrack and unterminated markup consumes the rest of the input, so parsing takes linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)(?:>|\Z)
        |!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in elements.RAW_TEXT
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Page:
    """A parsed page."""

    title: str | None
    body: Element


def parse(html: str) -> Page:
    """Parse `html` into a page, dropping non-displayed elements and invisible text.

    Visibility is determined by the element's tag, its `hidden`, `open` and `style` attributes, and the page's
    embedded style sheets.
    """
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder()
    title = None
    sheets = []
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in elements.IGNORED:
            continue
        if markup["slash"]:
            builder.end(tag)
            continue
        builder.start(tag, attributes := _parse_attributes(markup["rest"]))
        if (
            tag in elements.VOID
            or markup["rest"].endswith("/")
            and builder.inside(elements.FOREIGN)
        ):
            builder.end_current()
        elif tag in elements.RAW_TEXT:
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            content, position = html[position:end], end
            builder.text(_decode_entities(content) if tag == "textarea" else content)
            if (
                tag == "title"
                and title is None
                and not builder.inside(elements.FOREIGN)
            ):
                title = " ".join(_decode_entities(content).split())
            elif tag == "style" and not builder.inside({"template"}):
                applies_to_all_screens = attributes.get(
                    "media", ""
                ).strip().lower() in ("", "all", "screen")
                sheets.append(
                    content if applies_to_all_screens else f"@media{{{content}}}"
                )
    builder.text(_decode_entities(html[position:]))
    apply_styles(builder.body, Styles(sheets))
    return Page(title, builder.body)


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self) -> None:
        self.body = Element("body", {})
        self._stack = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if text:
            self._stack[-1].children.append(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in elements.TABLE_PARTS and not self.inside({"table"}):
            return
        if tag in elements.IMPLIED_ENDS:
            self._close(*elements.IMPLIED_ENDS[tag])
        if tag in elements.ENDS_PARAGRAPH:
            self._close({"p"}, elements.SCOPES)
        if tag in elements.HEADINGS and self._stack[-1].tag in elements.HEADINGS:
            self.end_current()
        if tag in elements.TABLE_PARTS:
            self._enter_parent_of(tag)
        self._open(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "table" or tag == "template":
            self._close({tag}, ())
        elif tag in elements.TABLE_PARTS:
            self._close({tag}, {"table"})
        elif tag in elements.BLOCKS or tag in elements.NON_RENDERED or tag == "br":
            closed = self._close(
                elements.HEADINGS if tag in elements.HEADINGS else {tag},
                elements.SCOPES,
            )
            if not closed and tag in ("p", "br"):
                self._open(tag, {})
                self.end_current()
        elif not self._close({tag}, elements.BLOCKS):
            self._leave_when_reached(tag)

    def end_current(self) -> None:
        self._close_from(len(self._stack) - 1)

    def inside(self, tags: Iterable[str]) -> bool:
        return self._innermost(tags) > 0

    def _enter_parent_of(self, tag: str) -> None:
        """Make a table part's parent (row, row group or table) the current element, creating it if missing."""
        parent_tags = (
            {"tr"}
            if tag in elements.CELLS
            else elements.ROW_GROUPS if tag == "tr" else {"table"}
        )
        if self._innermost(parent_tags) < self._innermost({"table"}):
            self.start(min(parent_tags), {})
        self._close_from(self._innermost(parent_tags) + 1)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes)
        self._stack[-1].children.append(element)
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and depth >= self._innermost(boundary_tags)
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _leave_when_reached(self, tag: str) -> None:
        """Handle misnested tags like `<b><p></b>`: keep the block open and close the inline element after it."""
        if (depth := self._innermost({tag})) > self._innermost(elements.SCOPES):
            self._forget(tag)
            self._stack[depth] = None

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1] is None:
            if element := self._stack.pop():
                self._forget(element.tag)

    def _forget(self, tag: str) -> None:
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if tag in self._depths], default=0
        )


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    return (
        {
            name.lower(): "".join(values)
            for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(text))
        }
        if text
        else {}
    )


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )
