"""What the style sheets inside a page hide on a normal screen."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

WIDTH, HEIGHT = 1920, 1080  # pixels of the screen that pages are read for
#: Other features of that screen; a feature named without a value holds if it is listed.
FEATURES = {
    "orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "color": "8",
    "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference", "scripting": "enabled",
}
UNKNOWN = 0.5  # truth of a condition that cannot be told: neither it nor its opposite holds
_TRUTHS = ("0.0", "0.5", "1.0")

_COMMENT_OR_STRING = re.compile(r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'""", re.S)
_PART = re.compile(r"([^{};]*)([{};]|\Z)")
_SHOWS = re.compile(r"(display|visibility)\s*:\s*([\w-]+)[^!]*(!\s*important)?", re.I)
_NAME = re.compile(r"[#.]?[\w-]+|\*")
_JUDGED = re.compile(r"(?:\*|[#.]?[\w-]+)(?:[#.][\w-]+)*(?:(?:\s*>\s*|\s+)(?:\*|[#.]?[\w-]+)(?:[#.][\w-]+)*)*")
_UNJUDGED = re.compile(r"\[[^\]]*\]?|:[\w-]+(?:\([^)]*\)?)?")
_STATES = re.compile(r"::|:(?:hover|focus|active|target|checked|before|after|visited|fullscreen|popover-open|open)", re.I)
_INNERMOST = re.compile(r"\(([^()]*)\)")
_LENGTH = r"(\d*\.?\d+)(px|em|rem|)"
_LIMIT = re.compile(rf"(min-|max-|)(?:device-)?(width|height)\s*:\s*{_LENGTH}")
_RANGE = re.compile(rf"(?:{_LENGTH}\s*([<>]=?|=)\s*)?(width|height)(?:\s*([<>]=?|=)\s*{_LENGTH})?")


def _holds(left: float, signs: str, right: float) -> bool:
    return {"<": left < right, ">": left > right, "=": left == right}[signs[0]] or "=" in signs and left == right


def _pixels(number: str, unit: str) -> float:
    return float(number) * (16 if unit in ("em", "rem") else 1)


def _feature(text: str) -> float:
    """Truth of one media feature, such as ``max-width: 600px`` or ``400px <= width``."""
    size = {"width": WIDTH, "height": HEIGHT}
    if m := _LIMIT.fullmatch(text):
        own, limit = size[m[2]], _pixels(m[3], m[4])
        return float(own >= limit if m[1] == "min-" else own <= limit if m[1] == "max-" else own == limit)
    if m := _RANGE.fullmatch(text):
        own = size[m[4]]
        return float((not m[3] or _holds(_pixels(m[1], m[2]), m[3], own)) and (not m[5] or _holds(own, m[5], _pixels(m[6], m[7]))))
    name, _, value = (part.strip() for part in text.partition(":"))
    if name not in FEATURES:
        return UNKNOWN
    return float(not value or value == FEATURES[name])


def _truth(words: list[str]) -> float:
    """Truth of media types and of conditions already reduced to numbers, joined by and, or and not."""
    values = [float(w) if w in _TRUTHS else float(w in ("all", "screen")) for w in words if w not in ("and", "or", "not", "only")]
    truth = max(values) if "or" in words else min(values, default=1.0)
    return 1 - truth if words[:1] == ["not"] else truth


def media_applies(query: str) -> bool:
    """Whether a list of media queries holds on a normal screen."""

    def reduced(inner: re.Match[str]) -> str:
        words = inner[1].split()
        logic = all(w in ("and", "or", "not", *_TRUTHS) for w in words)
        return f" {_truth(words) if logic and words else _feature(inner[1].strip())} "

    query, found = query.lower(), 1
    while found:
        query, found = _INNERMOST.subn(reduced, query)
    return any(_truth(q.split()) == 1 for q in query.split(","))


def _declarations(sheet: str) -> Iterator[tuple[str, str]]:
    """Selectors and declaration, in order, of all that a sheet sets on a normal screen."""
    blocks = [("", True)]  # selectors of each open block, and whether it applies
    for text, mark in _PART.findall(_COMMENT_OR_STRING.sub("", sheet)):
        text = text.strip()
        selectors, applies = blocks[-1]
        if mark != "{":
            if applies and selectors and text:
                yield selectors, text
            if mark == "}" and len(blocks) > 1:
                blocks.pop()
        elif text.startswith("@"):
            media = text[:6].lower() == "@media"
            blocks.append((selectors, applies and (not media or media_applies(text[6:]))))
        else:
            blocks.append(("&" if selectors else text, applies))  # a nested rule has no simple selector


def _selector(text: str, shows: bool) -> tuple[list[tuple[bool, frozenset[str]]], tuple[int, int, int]] | None:
    """The compounds of a selector, each with whether it must be the child of the one before, and its weight.

    Tags, classes, ids, descendants and children are judged. Of others, a rule that
    ``shows`` is taken to apply wherever its last compound may, except for states
    that a page just opened does not have; a rule that hides is left out.
    """
    extra = 0
    if not _JUDGED.fullmatch(text):
        if not shows or _STATES.search(text):
            return None
        last = re.split(r"[\s>+~]+(?![^(\[]*[)\]])", text)[-1]
        text, extra = _UNJUDGED.subn("", last)
        if not _JUDGED.fullmatch(text := text or "*"):
            return None
    steps, child, names = [], False, []
    for part in text.replace(">", " > ").split():
        if part == ">":
            child = True
            continue
        own = [n if n[0] in "#." else n.lower() for n in _NAME.findall(part)]
        steps.append((child, frozenset(n for n in own if n != "*")))
        child, names = False, names + own
    kinds = Counter(n[0] if n[0] in "#.*" else "tag" for n in names)
    return steps, (kinds["#"], kinds["."] + extra, kinds["tag"])


def _matches(steps: list[tuple[bool, frozenset[str]]], path: list[frozenset[str]]) -> bool:
    """Whether the last element of ``path`` (names of each element from the root down) fits the selector."""
    places, child = [len(path) - 1], None
    for next_child, names in reversed(steps):
        if child is not None:
            places = [p - 1 for p in places if p] if child else list(range(max(places)))
        places = [p for p in places if names <= path[p]]
        if not places:
            return False
        child = next_child
    return True


class Cascade:
    """Which elements the rules of a page's style sheets display and make visible.

    Of the rules that fit an element, an important one wins, then the element's own
    style, then the selector that names more ids, classes and tags, then the later rule.
    """

    def __init__(self, sheets: list[str]):
        self.rules: dict[str, list[tuple]] = {}  # by a name that the element must have
        order = 0
        for sheet in sheets:
            for selectors, declaration in _declarations(sheet):
                if (m := _SHOWS.match(declaration)) and (value := _value(m)) is not None:
                    for text in selectors.split(","):
                        if found := _selector(text.strip(), value):
                            order += 1
                            steps, weight = found
                            key = min(steps[-1][1], key=lambda n: ("#.".find(n[0]) < 0, n), default="*")
                            self.rules.setdefault(key, []).append((m[1].lower(), (bool(m[3]), False, weight, order), value, steps))

    def decide(self, path: list[frozenset[str]], style: str) -> tuple[bool | None, bool | None]:
        """(displayed, visible) for the last element of ``path``; None where nothing is said."""
        best: dict[str, tuple] = {}
        for key in (*path[-1], "*") if self.rules else ():
            for name, rank, value, steps in self.rules.get(key, ()):
                if rank > best.get(name, ((),))[0] and _matches(steps, path):
                    best[name] = rank, value
        for at, declaration in enumerate(style.split(";") if style else ()):
            if (m := _SHOWS.match(declaration.strip())) and (value := _value(m)) is not None:
                rank = bool(m[3]), True, (0, 0, 0), at
                if rank > best.get(m[1].lower(), ((),))[0]:
                    best[m[1].lower()] = rank, value
        return best.get("display", (0, None))[1], best.get("visibility", (0, None))[1]


def _value(declaration: re.Match[str]) -> bool | None:
    """Whether a declaration of display or visibility shows the element; None if it leaves that to others."""
    word = declaration[2].lower()
    return None if word in ("inherit", "unset", "revert", "revert-layer") else word not in ("none", "hidden", "collapse")
