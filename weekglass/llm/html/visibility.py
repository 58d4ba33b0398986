"""Determine which parts of a page are visible from its tags, attributes and embedded style sheets."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from weekglass.llm.html import elements
from weekglass.llm.html.elements import Element

_COMMENT_OR_STRING_PATTERN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE_PATTERN = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]++)\s*+(!\s*+important)?"
)
_SELECTOR_ARGS_PATTERN = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"(?:\*|([\w-]++))?([.#][\w-]++)?")
_HIDING_DECLARATIONS = {
    ("display", "none"),
    ("visibility", "hidden"),
    ("visibility", "collapse"),
}
_IS_HIDDEN_BY_VISIBILITY = {"hidden": True, "collapse": True, "visible": False}
_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration, with fields ordered by cascade precedence so that the greatest tuple wins."""

    important: bool
    specificity: tuple[int, int, int, int]
    position: int
    value: str


class Styles:
    """The display, visibility and white-space rules of a page's style sheets.

    Simple selectors (a tag, a class or id, or a tag with either) are indexed, so the cost per element doesn't
    grow with the style sheets. Other selectors and conditional rules such as @media are handled conservatively
    to avoid dropping text: they never hide content or change layout, but do unhide any element that the last
    part of the selector could match.
    """

    def __init__(self, sheets: Iterable[str]) -> None:
        self._rules: dict[tuple[str, str], dict[str, _Declaration]] = {}
        rules = (rule for sheet in sheets for rule in _rules(sheet))
        for position, (selectors, block, conditional) in enumerate(rules):
            for (name, important), value in _parse_declarations(block).items():
                for selector in map(
                    str.strip, _SELECTOR_ARGS_PATTERN.sub(":", selectors).split(",")
                ):
                    if not conditional and _SIMPLE_SELECTOR_PATTERN.fullmatch(selector):
                        self._add(selector, name, important, position, value)
                    elif (
                        name != "white-space"
                        and (name, value) not in _HIDING_DECLARATIONS
                    ):
                        self._add(
                            selector,
                            name,
                            important,
                            position,
                            "revert" if name == "display" else value,
                        )

    def of(self, element: Element) -> dict[str, str]:
        """Return an element's cascaded values from the matching rules and its `style` attribute."""
        attributes, declarations = element.attributes, []
        if self._rules:
            qualifiers = [
                "",
                f"#{attributes.get('id', '')}",
                *(f".{name}" for name in attributes.get("class", "").split()),
            ]
            rule_keys = (
                (tag, qualifier)
                for tag in ("", element.tag)
                for qualifier in qualifiers
            )
            declarations += (
                entry for key in rule_keys for entry in self._rules.get(key, {}).items()
            )
        if "style" in attributes:
            inline = _parse_declarations(attributes["style"]).items()
            declarations += (
                (name, _Declaration(important, _INLINE_SPECIFICITY, 0, value))
                for (name, important), value in inline
            )
        return {name: declaration.value for name, declaration in sorted(declarations)}

    def _add(
        self, selector: str, name: str, important: bool, position: int, value: str
    ) -> None:
        if not (parts := re.findall(r"[^\s>+~]+", selector)):
            return
        tag, qualifier = _SIMPLE_SELECTOR_PATTERN.match(parts[-1]).groups("")
        class_count = len(re.findall(r"\.|:+", selector))
        tag_count = sum(part[0].isalpha() for part in parts)
        declaration = _Declaration(
            important, (0, selector.count("#"), class_count, tag_count), position, value
        )
        declarations = self._rules.setdefault((tag.lower(), qualifier), {})
        declarations[name] = max(declaration, declarations.get(name, declaration))


def apply_styles(body: Element, styles: Styles) -> None:
    """Set each element's style and remove non-displayed elements and invisible text in place.

    Invisible elements stay in the tree because a descendant may override `visibility`.
    """
    stack = [(body, False)]
    while stack:
        parent, invisible = stack.pop()
        children, parent.children = _get_rendered_children(parent), []
        for child in children:
            if isinstance(child, str):
                if not invisible:
                    parent.children.append(child)
            elif (
                _is_renderable(child)
                and (style := styles.of(child)).get("display") != "none"
            ):
                child.style = style
                parent.children.append(child)
                stack.append(
                    (
                        child,
                        _IS_HIDDEN_BY_VISIBILITY.get(
                            style.get("visibility"), invisible
                        ),
                    )
                )


def _is_renderable(element: Element) -> bool:
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return not (
        element.tag in elements.NON_RENDERED
        or is_closed_dialog
        or "hidden" in element.attributes
    )


def _get_rendered_children(element: Element) -> list:
    """Return an element's children, or only the first `summary` for a closed `details` element."""
    if element.tag != "details" or "open" in element.attributes:
        return element.children
    return [
        child
        for child in element.children
        if isinstance(child, Element) and child.tag == "summary"
    ][:1]


def _rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declarations and whether it is nested in another block."""
    preludes = []
    for text, brace in _UP_TO_BRACE_PATTERN.findall(
        _COMMENT_OR_STRING_PATTERN.sub(" ", sheet)
    ):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            yield preludes.pop(), text, bool(preludes)


def _parse_declarations(block: str) -> dict[tuple[str, bool], str]:
    """Return the last declared value for each (property, is !important) pair."""
    return {
        (name, bool(important)): value
        for name, value, important in _DECLARATION_PATTERN.findall(block.lower())
    }
