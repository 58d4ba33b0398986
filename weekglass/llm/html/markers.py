"""Generate bullet and number markers for list items."""

from dataclasses import dataclass
from string import ascii_lowercase

from weekglass.llm.html.elements import Element

# Roman numeral values, including subtractive pairs.
_ROMAN = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}
_MAX_ROMAN = 3999


@dataclass(slots=True)
class Markers:
    """Marker sequence for the items of one list. Produces bullets when `number` is None."""

    number: int | None = None
    step: int = 1
    kind: str = "1"

    @classmethod
    def of(cls, element: Element) -> "Markers":
        """Create markers from a list's tag and its `start`, `reversed` and `type` attributes."""
        if element.tag != "ol":
            return cls()
        default_start, step = 1, 1
        if "reversed" in element.attributes:
            default_start = sum(
                isinstance(child, Element) and child.tag == "li"
                for child in element.children
            )
            step = -1
        return cls(
            element.integer("start", default_start),
            step,
            element.attributes.get("type", "1"),
        )

    def take(self, item: Element) -> str:
        """Return the next marker, honouring the item's own `value` and `type` attributes."""
        if self.number is None:
            return "- "
        number = item.integer("value", self.number)
        marker_type = item.attributes.get("type", self.kind)
        self.number = number + self.step
        label = _format_label(number, marker_type.lower())
        return f"{label.upper() if marker_type.isupper() else label}. "


def _format_label(number: int, marker_type: str) -> str:
    """Format a number as letters or Roman numerals, falling back to digits when it can't be represented."""
    label = ""
    if marker_type == "a":
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            label = ascii_lowercase[letter_index] + label
    elif marker_type == "i" and 0 < number <= _MAX_ROMAN:
        for numeral, value in _ROMAN.items():
            count, number = divmod(number, value)
            label += numeral * count
    return label or str(number)
