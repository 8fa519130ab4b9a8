"""Chat formatting: records of many layouts become one marked-up text with a loss mask.

A record's layout is known by its schema fingerprint, a hash of its nested
field paths.  The fingerprint selects a declarative mapping that says where
turns come from.  Every turn is then written between markers.  Control
strings inside a text are escaped, so no text can open or close a turn, and
reading the result back gives the turns as they were.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

# The control strings of common chat templates, split behind the first character, where the escape goes.
_CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURN = re.compile(rf"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL)

LOSS_ROLE = "assistant"
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}


def plain_text(value) -> str:
    """Text of a JSON value: of a list, the texts of its parts; of an object, its ``text``, else its JSON.

    Half surrogates, which no file can hold, become question marks.
    """
    if isinstance(value, list):
        return "".join(map(plain_text, value))
    if isinstance(value, dict) and isinstance(value.get("text"), str):
        value = value["text"]
    text = "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text.encode("utf-8", "replace").decode()


@dataclass(frozen=True)
class Mapping:
    """Where the turns of a layout are.

    ``single`` lists ``(role, fields)``, the fields being joined by a blank
    line.  ``many`` names a list field and the role and text fields inside
    it, whose turns follow.
    """

    single: tuple[tuple[str, tuple[str, ...]], ...] = ()
    many: tuple[str, str, str] | None = None

    def paths(self) -> frozenset[str]:
        found = {field for _, fields in self.single for field in fields}
        if self.many:
            items, role, text = self.many
            found |= {items, f"{items}[].{role}", f"{items}[].{text}"}
        return frozenset(found)

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        for role, fields in self.single:
            texts = [text for text in (plain_text(record.get(field)) for field in fields) if text]
            if texts or role != "system":
                yield role, "\n\n".join(texts)
        if self.many:
            items, role, text = self.many
            listed = record.get(items) or []
            for item in listed if isinstance(listed, list) else [listed]:
                if not isinstance(item, dict):
                    item = {text: item}
                name = plain_text(item.get(role))
                yield ROLE_NAMES.get(name, name), plain_text(item.get(text))


LAYOUTS = (
    Mapping((("user", ("prompt",)), ("assistant", ("completion",)))),
    Mapping((("user", ("prompt",)), ("assistant", ("response",)))),
    Mapping((("user", ("question",)), ("assistant", ("answer",)))),
    Mapping((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Mapping((("user", ("instruction",)), ("assistant", ("output",)))),
    Mapping((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Mapping(many=("messages", "role", "content")),
    Mapping(many=("conversations", "from", "value")),
    Mapping((("system", ("system",)),), ("conversations", "from", "value")),
    Mapping((("system", ("system",)),), ("messages", "role", "content")),
)

_KNOWN_FIELDS = frozenset().union(*(layout.paths() for layout in LAYOUTS))


def fingerprint(paths: frozenset[str] | set[str]) -> str:
    """Hash of the field paths that carry turns; other fields, such as ids, do not count."""
    return sha256("\n".join(sorted(paths & _KNOWN_FIELDS)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(layout.paths()): layout for layout in LAYOUTS}
#: Lists without a message that has both fields.
MAPPINGS |= {fingerprint({layout.many[0]}): layout for layout in LAYOUTS if layout.many and not layout.single}


def field_paths(value, prefix: str = "") -> Iterator[str]:
    """Paths of all fields of a JSON value; ``[]`` stands for the items of a list."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield prefix + name
            yield from field_paths(inner, f"{prefix}{name}.")
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{prefix.removesuffix('.')}[].")


def escape(text: str) -> str:
    """Put one backslash into every control string; those with backslashes already get one more."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def render(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The formatted text, and start and length of every stretch that counts for the loss."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{_escape_role(role)}\n", escape(text)
        if role == LOSS_ROLE:
            mask.append([at + len(head), len(body)])
        parts += [head, body, f"{CLOSE}\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_record(record: str | None) -> tuple[str | None, str | None, list[list[int]] | None]:
    """Fingerprint, formatted text and loss mask of a JSON record."""
    try:
        value = json.loads(record or "")
        if not isinstance(value, dict):
            return None, None, None
        layout = fingerprint(set(field_paths(value)))
        if layout not in MAPPINGS:
            return layout, None, None
        return layout, *render(list(MAPPINGS[layout].turns(value)))
    except (ValueError, RecursionError):  # no JSON, or nested too deeply to read
        return None, None, None


def format_chats(record: Column) -> Column:
    """Format JSON records: a struct of ``layout``, ``formatted`` and ``loss_mask``.

    The mask lists ``[start, length]`` in characters of ``formatted``.  A
    record of an unknown layout has only its fingerprint, for which a mapping
    can then be added; what is no JSON object, or is nested too deeply to be
    read, has nulls throughout.  Null texts and roles count as empty, and a
    message that is no object is a text without a role.  Numbers, lists of
    parts and the like count as :func:`plain_text` has them.
    """

    @F.pandas_udf("layout string, formatted string, loss_mask array<array<long>>")
    def formatted(records: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_record(r) for r in records], columns=["layout", "formatted", "loss_mask"])

    return formatted(record)


def read_chats(formatted: Column, loss_mask: Column) -> Column:
    """Read formatted chats back: a struct of ``turns`` (``role, text``) and ``loss_text``."""

    @F.pandas_udf("turns array<struct<role string, text string>>, loss_text string")
    def read(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(texts, masks):
            turns = [{"role": role, "text": said} for role, said in parse(text or "")]
            spans = [] if mask is None else mask
            rows.append((turns, "".join(unescape(text[start : start + n]) for start, n in spans)))
        return pd.DataFrame(rows, columns=["turns", "loss_text"])

    return read(formatted, loss_mask)


def conversation_records(role: str = "role", text: str = "text", turn: str = "turn") -> Column:
    """Aggregate the rows of one conversation to a JSON record with ``messages``.

    Turns go by number; of rows with the same number, by role and text.
    Null roles and texts become empty ones.
    """
    rows = F.sort_array(
        F.collect_list(
            F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("content"))
        )
    )
    return F.to_json(F.struct(F.transform(rows, lambda row: row.dropFields("turn")).alias("messages")))
