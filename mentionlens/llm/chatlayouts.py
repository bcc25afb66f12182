"""Chat records of many layouts as canonical turns.

Collections of chat data name and nest their fields differently: prompt and
completion, instruction and output, lists of messages.  A record's layout is told
by its nested field paths alone, such as ``messages[].role``.  Their hash is the
record's fingerprint; each fingerprint is matched once per task against the
declared layouts below, and all later records with it reuse that choice.  Adding a
layout means adding an entry, not code.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from mentionlens.llm.textmap import map_texts


@dataclass(frozen=True)
class Turns:
    """One turn, or one per element of the list ``each``.

    ``role`` is a field, or a fixed role after ``=``.  The texts of the fields
    ``text`` that are not empty are joined by an empty line; those that end in ``?`` may be absent.
    """

    role: str
    text: tuple[str, ...]
    each: str = ""

    def paths(self) -> Iterator[str]:
        """The field paths that a record must have."""
        names = [n for n in (self.role, *self.text) if n[0] != "=" and n[-1] != "?"]
        yield from (f"{self.each}[].{n}" if self.each else n for n in names)


@dataclass(frozen=True)
class Layout:
    """How to read one kind of record; ``roles`` renames its roles."""

    turns: tuple[Turns, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


SHARED_ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}

LAYOUTS = {
    "messages": Layout((Turns("role", ("content",), each="messages"),)),
    "message_parts": Layout((Turns("role", ("content[].text",), each="messages"),)),
    "shared_chat": Layout((Turns("from", ("value",), each="conversations"),), SHARED_ROLES),
    "single_message": Layout((Turns("role", ("text",)),)),
    "instruction": Layout((Turns("=system", ("system?",)), Turns("=user", ("instruction", "input?")),
                           Turns("=assistant", ("output",)))),
    "prompt_completion": Layout((Turns("=system", ("system?",)), Turns("=user", ("prompt",)),
                                 Turns("=assistant", ("completion",)))),
    "prompt_response": Layout((Turns("=system", ("system?",)), Turns("=user", ("prompt",)),
                               Turns("=assistant", ("response",)))),
    "question_answer": Layout((Turns("=user", ("context?", "question")), Turns("=assistant", ("answer",)))),
}

COLUMNS = "layout string, fingerprint string, turns array<struct<role: string, text: string>>"


def field_paths(value: Any, at: str = "") -> set[str]:
    """Paths of all fields below ``value`` that hold no object; a list adds ``[]`` to its name."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) or {f"{at}[]"}
    return {at}


def fingerprint(paths: set[str]) -> str:
    """A hash of the paths that does not depend on their order."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "replace"), digest_size=16).hexdigest()


def choose_layout(paths: set[str], layouts: Mapping[str, Layout]) -> str | None:
    """The layout that explains most of the paths among those whose required paths all occur, the first of equals."""
    needs = {name: {p for turns in layout.turns for p in turns.paths()} for name, layout in layouts.items()}
    return max((name for name in layouts if needs[name] <= paths), key=lambda name: len(needs[name]), default=None)


def _texts(value: Any, path: str) -> list[str]:
    """The texts at a path, in order; numbers and other values as JSON, nothing for null or an absent field."""
    name, _, rest = path.rstrip("?").partition(".")
    found = value.get(name.removesuffix("[]")) if isinstance(value, dict) else None
    if rest:
        return [text for part in (found if isinstance(found, list) else [found]) for text in _texts(part, rest)]
    if found is None:
        return []
    text = found if isinstance(found, str) else json.dumps(found, ensure_ascii=False)
    return [text.encode("utf-8", "replace").decode()]


def read_turns(record: Any, layout: Layout) -> list[dict[str, str]]:
    """The record's turns; a fixed role without any text makes no turn."""
    found = []
    for turns in layout.turns:
        for part in record[turns.each] if turns.each else [record]:
            texts = [text for path in turns.text if (text := "".join(_texts(part, path)))]
            if turns.role[0] == "=":
                role = turns.role[1:]
            else:
                role = "".join(_texts(part, turns.role))
            if texts or turns.role[0] != "=":
                found.append({"role": layout.roles.get(role, role), "text": "\n\n".join(texts)})
    return found


def canonical_turns(records: DataFrame, id_col: str = "id", record_col: str = "record",
                    layouts: Mapping[str, Layout] = LAYOUTS) -> DataFrame:
    """One row per record: its id, ``layout``, ``fingerprint`` and ``turns``, a list of role and text.

    ``record_col`` holds a JSON object.  Records that are null or no JSON object have
    neither layout nor fingerprint; those of an unknown layout have a fingerprint,
    by which they can be counted before a layout is declared.  Both have no turns.
    A message whose role or text is null has an empty one.  Repeated records are
    read once each, and other columns play no part.
    """
    def work(texts: list[str | None]) -> Mapping[str, Sequence]:
        names, prints, turns = [], [], []
        for text in texts:
            try:
                record = json.loads(text) if text else None
            except (ValueError, RecursionError):
                record = None
            name = mark = None
            if isinstance(record, dict):
                paths = field_paths(record)
                mark = fingerprint(paths)
                if mark not in chosen:
                    chosen[mark] = choose_layout(paths, layouts)
                name = chosen[mark]
            names.append(name)
            prints.append(mark)
            turns.append(read_turns(record, layouts[name]) if name else [])
        return {"layout": names, "fingerprint": prints, "turns": turns}

    chosen: dict[str, str | None] = {}
    return map_texts(records, id_col, record_col, COLUMNS, work)
