"""Normalize chat records with different layouts into a canonical turn schema.

A record's schema fingerprint is the hash of its nested field paths. It selects a declarative layout
that maps fields to roles and texts. Paths use dot notation, and ``*`` matches any list element.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from lakeprep.llm.batches import arrow_schema

_CONVERTED_SCHEMA = (
    "fingerprint string, layout string, turns array<struct<role:string,text:string>>"
)
_FINGERPRINT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class TurnRule:
    """Rule for extracting one turn, or one turn per list element if ``each`` is set.

    The non-empty values at the ``text`` paths are joined by a blank line. The role is ``role`` if
    set, otherwise the value at ``role_path``. An ``optional`` turn is skipped if it has no text.
    """

    text: Sequence[str]
    role: str = ""
    role_path: str = "role"
    each: str = ""
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """Extraction rules and role aliases for records that contain all ``required`` paths."""

    name: str
    required: Sequence[str]
    rules: Sequence[TurnRule]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: object) -> Iterator[dict]:
        """Yield the ``role`` and ``text`` of each turn of a parsed record."""
        for rule in self.rules:
            for message in _get_path_values(record, rule.each):
                text = _text(message, rule.text)
                role = rule.role or _text(message, [rule.role_path])
                if text or not rule.optional:
                    yield {"role": self.roles.get(role, role), "text": text}


_SYSTEM_RULE = TurnRule(["system"], "system", optional=True)
_CONTENT_PATHS = ["content", "content.*.text", "text"]
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _build_request_reply_layout(
    request: str, reply: str, *context_paths: str
) -> Layout:
    rules = [
        _SYSTEM_RULE,
        TurnRule([request, *context_paths], "user"),
        TurnRule([reply], "assistant"),
    ]
    return Layout(f"{request}_{reply}", [request, reply], rules)


LAYOUTS = (
    Layout(
        "messages",
        ["messages.*.role"],
        [_SYSTEM_RULE, TurnRule(_CONTENT_PATHS, each="messages.*")],
    ),
    Layout(
        "speaker_list",
        ["conversations.*.from", "conversations.*.value"],
        [_SYSTEM_RULE, TurnRule(["value"], role_path="from", each="conversations.*")],
        _ROLE_ALIASES,
    ),
    _build_request_reply_layout("instruction", "output", "input"),
    _build_request_reply_layout("instruction", "response", "context"),
    _build_request_reply_layout("prompt", "completion"),
    _build_request_reply_layout("prompt", "response"),
    _build_request_reply_layout("question", "answer", "context"),
    Layout(
        "authored_message",
        ["author.role", "content.parts"],
        [TurnRule(["content.parts.*"], role_path="author.role")],
    ),
    Layout("content_message", ["role", "content"], [TurnRule(_CONTENT_PATHS)]),
    Layout("text_message", ["role", "text"], [TurnRule(["text"])]),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` (a message or a whole conversation) into turns, without a shuffle.

    Returns ``conv_id`` and ``position`` unchanged, plus ``fingerprint``, ``layout`` and ``turns``.
    The first matching layout is used. Null roles and texts become empty strings. Each input row
    produces one output row: unmatched records have a null layout and no turns, and null or invalid
    JSON records also have a null fingerprint. Count unmatched records by fingerprint to see which
    layouts to add. Other columns are ignored.
    """
    converted_type = pa.struct(arrow_schema(_CONVERTED_SCHEMA))

    def convert_record(
        text: str | None, layout_cache: dict[str, Layout | None]
    ) -> dict:
        try:
            record = json.loads(text or "", parse_int=str, parse_float=str)
            paths = set(_iter_paths(record))
        except (ValueError, RecursionError):
            return {"turns": []}
        fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) == _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            matches = (
                spec
                for spec in layouts
                if paths.issuperset(map(_split_path, spec.required))
            )
            layout_cache[fingerprint] = next(matches, None)
        layout = layout_cache[fingerprint]
        turns = list(layout.turns(record)) if layout else []
        return {
            "fingerprint": fingerprint,
            "layout": layout and layout.name,
            "turns": turns,
        }

    @arrow_udf(_CONVERTED_SCHEMA)
    def convert_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache = {}
        for batch in batches:
            yield pa.array(
                [convert_record(text.as_py(), layout_cache) for text in batch],
                converted_type,
            )

    result = records.select(
        "conv_id", "position", convert_udf("record").alias("converted")
    )
    return result.select("conv_id", "position", "converted.*")


def _split_path(path: str) -> tuple[str, ...]:
    return tuple(path.split(".")) if path else ()


def _iter_paths(value: object, path: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    yield path
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _iter_paths(child, (*path, key))
    elif isinstance(value, list):
        for child in value:
            yield from _iter_paths(child, (*path, "*"))


def _get_path_values(record: object, path: str) -> list:
    values = [record]
    for segment in _split_path(path):
        if segment == "*":
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
        else:
            values = [value.get(segment) for value in values if isinstance(value, dict)]
    return values


def _text(message: object, paths: Sequence[str]) -> str:
    """Join the strings at ``paths``. Lone surrogates, which JSON allows, are replaced with ``?``."""
    values = (value for path in paths for value in _get_path_values(message, path))
    joined = "\n\n".join(value for value in values if value and isinstance(value, str))
    return joined.encode(errors="replace").decode()
