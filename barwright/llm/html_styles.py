"""Resolve element visibility from inline styles and embedded style sheets."""

import re

# CSS properties that can hide an element, mapped to the values that hide it.
HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE = re.compile(r"([{}])")
_CLASS_OR_ID = re.compile(r"[.#][\w-]+")


def parse_declarations(style: str) -> dict[str, str]:
    """Parse the CSS properties that affect text extraction, keeping the last value of each."""
    return dict(_DECLARATION.findall(style.lower()))


class StyleSheets:
    """Track the classes and ids that style sheets hide unconditionally.

    An element is hidden if an unconditional rule hides it through a bare class or id selector. Any
    rule that shows one of its classes or its id through the same property overrides that, whatever
    its other conditions: a menu that opens on hover or on wide screens is still visible text.
    """

    def __init__(self):
        self._hidden: dict[str, set[str]] = {
            prop: set() for prop in HIDDEN_STYLE_VALUES
        }
        self._shown: dict[str, set[str]] = {prop: set() for prop in HIDDEN_STYLE_VALUES}
        self.n_rules = 0

    def add(self, css: str, media: str | None) -> None:
        """Add the visibility rules from a style element with the given `media` attribute."""
        if not any(map(css.lower().__contains__, HIDDEN_STYLE_VALUES)):
            return
        is_screen_media = (media or "all").strip().lower() in ("all", "screen")
        parts = _BRACE.split(_COMMENT.sub("", css))
        selector_stack = []
        for text, brace in zip(parts[::2], parts[1::2], strict=False):
            if brace == "{":
                selector_stack.append(text.rpartition(";")[2])
            elif selector_stack:
                selectors = selector_stack.pop()
                self._add_rule(
                    selectors,
                    parse_declarations(text),
                    is_screen_media and not selector_stack,
                )

    def style_of(self, attributes: dict[str, str | None]) -> dict[str, str]:
        """Return an element's visibility properties under the rules added so far."""
        if not self.n_rules:
            return {}
        selectors = {
            f".{class_name}" for class_name in (attributes.get("class") or "").split()
        }
        selectors.add(f"#{attributes.get('id') or ''}")
        style = {
            prop: values[0]
            for prop, values in HIDDEN_STYLE_VALUES.items()
            if selectors.isdisjoint(self._shown[prop])
            and not selectors.isdisjoint(self._hidden[prop])
        }
        if not selectors.isdisjoint(self._shown["visibility"]):
            style["visibility"] = "visible"
        return style

    def _add_rule(
        self, selectors: str, style: dict[str, str], is_unconditional: bool
    ) -> None:
        for prop in HIDDEN_STYLE_VALUES.keys() & style.keys():
            self.n_rules += 1
            if style[prop] not in (*HIDDEN_STYLE_VALUES[prop], "inherit"):
                self._shown[prop].update(_CLASS_OR_ID.findall(selectors))
            elif style[prop] in HIDDEN_STYLE_VALUES[prop] and is_unconditional:
                split_selectors = map(str.strip, selectors.split(","))
                self._hidden[prop].update(
                    filter(_CLASS_OR_ID.fullmatch, split_selectors)
                )
