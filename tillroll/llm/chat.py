"""Apply a single chat template to records of different layouts, with a loss mask over the assistant's text.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is
escaped by adding a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes. This
prevents control token injection, leaves ordinary text unchanged, and is reversed by removing one backslash.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    url_encode,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.chat_layouts import (
    LAYOUTS,
    Layouts,
    Turn,
    choose_layout,
    field_paths,
    fingerprint,
)
from tillroll.llm.support.documents import get_configured_session, with_struct_fields
from tillroll.operators.running import running_sum, with_running_aggregates

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CANONICAL = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS}
)
_ESCAPED = re.compile(r"<\\(\\*)\|")


def format_chats(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Format each ``record`` (a JSON string or a struct) as training text.

    Adds the schema ``fingerprint``, the matching ``layout``, the canonical ``turns``, the ``formatted`` text,
    and a ``loss_mask`` of segments, each with a length in code points (``chars``) and a ``loss`` flag.
    Missing or null roles and texts are treated as empty. Records that are null, invalid JSON or match no layout
    are kept, with nulls from ``layout`` onward. Group them by fingerprint to find layouts that need a mapping.
    """
    get_configured_session(records)

    def normalize_records(json_records: pa.Array) -> pa.Array:
        layout_cache: dict[str, str | None] = {}
        rows = []
        for record, paths in map(_parse, json_records.to_pylist()):
            schema_hash = fingerprint(paths)
            if schema_hash not in layout_cache:
                layout_cache[schema_hash] = choose_layout(paths, layouts)
            layout_name = layout_cache[schema_hash]
            turns = layout_name and [
                _encode_turn(turn)
                for spec in layouts[layout_name]
                for turn in spec.turns(record)
            ]
            rows.append((schema_hash, layout_name, turns))
        return pa.array(rows, _CANONICAL)

    record_json = (
        col("record")
        if dict(records.dtypes)["record"] == "string"
        else to_json("record")
    )
    normalize_udf = arrow_udf(
        normalize_records, from_arrow_type(_CANONICAL)
    ).asNondeterministic()
    normalized_df = with_struct_fields(
        records, normalize_udf(make_valid_utf8(record_json))
    )
    segments = flatten(transform("turns", _turn_segments))
    mask = transform(
        segments,
        lambda seg: struct(
            length(seg["text"]).alias("chars"), seg["loss"].alias("loss")
        ),
    )
    return normalized_df.withColumns(
        {"formatted": array_join(segments["text"], ""), "loss_mask": mask}
    )


def turn_rows_to_records(df: DataFrame, turns_per_record: int = 256) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into rows of ``conv_id``, ``part`` and ``record``.

    Long conversations are split into multiple records so that no task holds one entirely in memory. Their
    formatted texts concatenate in ``part`` order. Null turn numbers sort first, and ties are broken by role
    and text. Null roles and texts are treated as empty, duplicate rows become duplicate turns, and rows with
    a null ``conv_id`` form a single conversation.
    """
    get_configured_session(df)
    turns = df.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    numbered_df = with_running_aggregates(
        turns,
        ["conv_id"],
        ["turn", "role", "text"],
        hot_in=turns,
        place=running_sum(lit(1)),
    )
    sorted_turns = sort_array(
        collect_list(struct("place", struct("role", "text").alias("turn")))
    )["turn"]
    by_part = numbered_df.groupBy(
        "conv_id", expr(f"place div {turns_per_record:d}").alias("part")
    )
    return by_part.agg(struct(sorted_turns.alias("turns")).alias("record"))


def read_turns(formatted: str) -> Iterator[Turn]:
    """Parse formatted text, yielding the role and unescaped text of each turn."""
    for rendered_turn in formatted.split(TURN_END)[:-1]:
        role, _, text = rendered_turn.removeprefix(TURN_START).partition("\n")
        yield unquote_plus(role), _unescape(text)


def read_trained_texts(formatted: str, loss_mask: Iterable[Mapping]) -> Iterator[str]:
    """Yield the unescaped text of each segment that contributes to the loss."""
    start = 0
    for segment in loss_mask:
        if segment["loss"]:
            yield _unescape(formatted[start : start + segment["chars"]])
        start += segment["chars"]


def _turn_segments(turn: Column) -> Column:
    """Render a turn as header, body and footer segments. The role is URL-encoded, leaving standard roles unchanged."""
    segments = (
        (concat(lit(TURN_START), url_encode(turn["role"]), lit("\n")), lit(False)),
        (
            regexp_replace(turn["text"], r"<(\\*+)\|", r"<\\$1|"),
            turn["role"] == TRAINED_ROLE,
        ),
        (lit(TURN_END), lit(False)),
    )
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _parse(text: str | None) -> tuple[object, set[str]]:
    try:
        record = json.loads(text or "null")
        return record, field_paths(record)
    except (ValueError, RecursionError):
        return None, set()


def _encode_turn(turn: Turn) -> tuple[bytes, ...]:
    """Encode a turn as UTF-8. Lone surrogates, which JSON allows but UTF-8 does not, are replaced with ``?``."""
    return tuple(value.encode(errors="replace") for value in turn)
