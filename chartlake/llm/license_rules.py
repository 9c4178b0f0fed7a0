"""Signature rules for license detection, loaded from ``license_rules.txt``."""

from collections.abc import Iterator
from pathlib import Path
from string import Template
from typing import NamedTuple


class Rule(NamedTuple):
    """A regex over space-separated words. Every match must contain at least one of the keywords."""

    label: str | None
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(text: str) -> Iterator[Rule]:
    """Parse rules from ``text`` in order. See the ``license_rules.txt`` header for the format."""
    macros: dict[str, str] = {}
    priority = 0
    for line in text.splitlines():
        if line.startswith("$"):
            name, definition = line[1:].split(maxsplit=1)
            macros[name] = f"(?:{Template(definition).substitute(macros)})"
        elif line.startswith("priority "):
            priority = int(line.split()[1])
        elif line.strip() and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = Template(pattern).substitute(macros)
            yield Rule(
                label.strip("-") or None, priority, tuple(keywords.split(",")), pattern
            )


RULES = tuple(parse_rules(Path(__file__).with_suffix(".txt").read_text("utf-8")))
