"""Detect a chat record's layout from the fingerprint of its field paths, and map the record to turns.

A path identifies a value in a JSON record, with ``[]`` denoting list items, e.g. ``messages[].content``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import xxhash

Turn = tuple[str, str]


@dataclass(frozen=True)
class SingleTurn:
    """Extracts one turn with a fixed ``role``, joining the values at ``text`` and optional ``extra`` as paragraphs."""

    role: str
    text: str
    extra: str | None = None
    optional: bool = False

    @property
    def required(self) -> set[str]:
        return set() if self.optional else {self.text}

    def turns(self, record: Any) -> list[Turn]:
        paragraphs = (
            _text_at(record, path) for path in (self.text, self.extra) if path
        )
        text = "\n\n".join(filter(None, paragraphs))
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class TurnList:
    """Extracts one turn per list item. ``role`` and ``text`` are paths within the item; ``aliases`` renames roles."""

    items: str
    role: str
    text: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> set[str]:
        return {f"{self.items}.{self.role}", f"{self.items}.{self.text[0]}"}

    def turns(self, record: Any) -> list[Turn]:
        items = list(_values_at(record, self.items))
        roles = (_text_at(item, self.role) for item in items)
        texts = ("".join(_text_at(item, path) for path in self.text) for item in items)
        return [
            (self.aliases.get(role, role), text) for role, text in zip(roles, texts)
        ]


Layouts = Mapping[str, Sequence[SingleTurn | TurnList]]

_SYSTEM = SingleTurn("system", "system", optional=True)

# Layouts of common chat and instruction datasets. A record uses the first layout whose required paths it contains.
LAYOUTS: Layouts = {
    "turns": [TurnList("turns[]", "role", ("text",))],
    "messages": [
        _SYSTEM,
        TurnList("messages[]", "role", ("content", "content[].text")),
    ],
    "speakers": [
        _SYSTEM,
        TurnList(
            "conversations[]", "from", ("value",), {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM,
        SingleTurn("user", "instruction", "input"),
        SingleTurn("assistant", "output"),
    ],
    "instruction_response": [
        _SYSTEM,
        SingleTurn("user", "instruction", "context"),
        SingleTurn("assistant", "response"),
    ],
    "prompt_completion": [
        _SYSTEM,
        SingleTurn("user", "prompt"),
        SingleTurn("assistant", "completion"),
    ],
    "prompt_response": [
        _SYSTEM,
        SingleTurn("user", "prompt"),
        SingleTurn("assistant", "response"),
    ],
    "question_answer": [
        _SYSTEM,
        SingleTurn("user", "question"),
        SingleTurn("assistant", "answer"),
    ],
}


def field_paths(value: Any, prefix: str = "") -> set[str]:
    """Recursively collect the path of every field, regardless of its value."""
    if isinstance(value, list):
        return set().union(*(field_paths(item, f"{prefix}[]") for item in value))
    if isinstance(value, dict):
        children = {
            f"{prefix}.{name}" if prefix else name: child
            for name, child in value.items()
        }
        return set(children).union(
            *(field_paths(child, path) for path, child in children.items())
        )
    return set()


def fingerprint(paths: set[str]) -> str:
    """Hash field paths into a schema fingerprint that is independent of field order and list length."""
    return xxhash.xxh3_128_hexdigest(ascii(sorted(paths)).encode())


def choose_layout(paths: set[str], layouts: Layouts) -> str | None:
    return next(
        (
            name
            for name, specs in layouts.items()
            if all(spec.required <= paths for spec in specs)
        ),
        None,
    )


def _values_at(value: Any, path: str) -> Iterator[Any]:
    segment, _, subpath = path.partition(".")
    child = value.get(segment.removesuffix("[]")) if isinstance(value, dict) else None
    if segment.endswith("[]") == isinstance(child, list):
        for item in child if isinstance(child, list) else [child]:
            yield from _values_at(item, subpath) if subpath else [item]


def _text_at(value: Any, path: str) -> str:
    return "".join(
        str(item)
        for item in _values_at(value, path)
        if isinstance(item, str | int | float)
    )
