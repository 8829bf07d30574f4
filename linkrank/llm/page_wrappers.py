"""What the pages of a site have in common: wrappers inferred from their elements.

A wrapper is a regular expression without alternatives.  It lists the elements
and text slots of a page in order; some are optional, some repeat::

    body(div.top(#)? div.story(h1(¶) p(¶)+) div.more(ul(li(#)+))?)

Here ``#`` is a slot of short texts, ``¶`` one that holds prose on some page.
Wrappers of two pages are aligned element by element: what only one of them has
becomes optional, and equal neighbours become a repeated group.  The result is a
wrapper again, so any number of pages can be combined step by step.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from difflib import SequenceMatcher

SLOT, PROSE = "#", "¶"
#: A text of so many words is prose, and so is every main heading.
PROSE_WORDS = 12
#: Elements that stand for one block of text; the main part of a page is never inside one.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th tr".split())


@dataclass
class Part:
    """An element, or a text slot without parts; ``times`` is ``?``, ``+``, ``*`` or empty for once."""

    label: str
    times: str = ""
    parts: list["Part"] = field(default_factory=list)

    def __str__(self) -> str:
        inner = f"({' '.join(map(str, self.parts))})" if self.parts else ""
        return f"{self.label}{inner}{self.times}"

    def name(self) -> str:
        """What parts must share to be aligned."""
        return SLOT if self.label == PROSE else self.label

    def packed(self) -> list:
        return [self.label, self.times, [p.packed() for p in self.parts]]


def pack(wrapper: Part) -> str:
    return json.dumps(wrapper.packed(), ensure_ascii=False, separators=(",", ":"))


def unpack(text: str) -> Part:
    def part(label, times, parts):
        return Part(label, times, [part(*p) for p in parts])

    return part(*json.loads(text))


def times(optional: bool, repeated: bool) -> str:
    return {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[optional, repeated]


def combine(a: Part, b: Part, repeated: bool = False) -> Part:
    """The part that stands for both; ``repeated`` if they follow each other on a page."""
    label = PROSE if PROSE in (a.label, b.label) else a.label
    missing = [p.times in ("?", "*") for p in (a, b)]
    several = repeated or any(p.times in ("+", "*") for p in (a, b))
    return Part(label, times(all(missing) if repeated else any(missing), several), align(a.parts, b.parts))


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """One list of parts for two: parts of the same name in the same order meet, others are optional."""
    if not a or not b:
        return repeats([optional(p) for p in a or b])
    out, at, to = [], 0, 0
    blocks = SequenceMatcher(None, [p.name() for p in a], [p.name() for p in b], autojunk=False)
    for i, j, size in blocks.get_matching_blocks():
        out += [optional(p) for p in a[at:i] + b[to:j]]
        out += [combine(x, y) for x, y in zip(a[i : i + size], b[j : j + size])]
        at, to = i + size, j + size
    return repeats(out)


def optional(part: Part) -> Part:
    return Part(part.label, times(True, part.times in ("+", "*")), part.parts)


def repeats(parts: Iterable[Part]) -> list[Part]:
    """Neighbours of the same name as one repeated part."""
    out: list[Part] = []
    for part in parts:
        if out and out[-1].name() == part.name():
            out[-1] = combine(out[-1], part, repeated=True)
        else:
            out.append(part)
    return out


def has_prose(part: Part) -> bool:
    return part.label == PROSE or any(map(has_prose, part.parts))


def main_region(wrapper: Part) -> str:
    """Where the main text of such pages is: an element's name, or labels from the root joined by ``/``.

    That is ``article`` or ``main`` if the pages have one with text.  Otherwise it
    is the innermost element with all prose slots, and the whole page if there are none.
    """
    found = set()

    def look(part: Part) -> None:
        if part.label.split(".")[0] in ("article", "main") and part.parts:
            found.add(part.label.split(".")[0])
        for p in part.parts:
            look(p)

    look(wrapper)
    if found:
        return min(found)  # the article, which a main element may surround
    path, here = [wrapper.label], wrapper
    while True:
        inner = [p for p in here.parts if has_prose(p)]
        if len(inner) != 1 or not inner[0].parts or inner[0].label.split(".")[0] in TEXT_BLOCKS:
            return "/".join(path)
        here = inner[0]
        path.append(here.label)
