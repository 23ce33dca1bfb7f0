"""Assemble CSV lines into records without shuffling single-line records.

A *run* is a candidate multiline record. It starts at a line that ends inside quotes (its *head*) and
continues until the quote closes. A run has *failed* if there is no valid closing quote, meaning one
followed by a comma or the end of the line. Each line of a failed run becomes a separate record, so an
unbalanced quote corrupts one record rather than the rest of the file.

A task cannot know whether its file block starts inside a run, so it tracks each line's run for both start
states and emits a block summary. A second pass over each file's summaries resolves the actual states.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    left,
    length,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.operators.joins import lookup_join

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELDS_THEN_OPEN_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'

# The effect of a line on an open run.
_CONTINUES, _CLOSES, _FAILS = range(3)

# Sentinel head values: the run started in an earlier block, or the line is not part of a run.
_EARLIER, _NONE = -1, -2

# The ``head`` of a line's run, and the number of lines in the block ``merged`` into earlier records before that run.
_RUN_TYPE = pa.struct({"head": pa.int64(), "merged": pa.int64()})
_START_STATES = {"outside": _NONE, "inside": _EARLIER}

# A summary row follows each block's lines. Only that row has a ``path``, and its ``place`` is the line count.
_TRACED_SCHEMA = pa.schema(
    {
        "block_id": pa.int64(),
        "place": pa.int64(),
        "line": pa.string(),
        **dict.fromkeys(_START_STATES, _RUN_TYPE),
    }
    | {
        "path": pa.string(),
        "block": pa.int64(),
        **{
            f"failed_{start_state}": pa.list_(pa.int64())
            for start_state in _START_STATES
        },
    }
)
_RESOLVED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block_id": pa.int64(),
        "in_run": pa.bool_(),
        "failed": pa.list_(pa.int64()),
    }
    | {"records_before": pa.int64()}
)


def trace_runs(lines: DataFrame) -> DataFrame:
    """Annotate each line with its run for both start states, and append a summary row per block.

    ``lines`` must come directly from a text scan and have ``path``, ``block`` and ``line`` columns.
    """
    line = col("line")
    has_quote = line.contains('"')
    effect = (
        when(
            ~has_quote
            | line.rlike(rf'\A{_QUOTED_TEXT}(?:\z|",{_FIELDS_THEN_OPEN_QUOTE})'),
            _CONTINUES,
        )
        .when(line.rlike(rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)'), _CLOSES)
        .otherwise(_FAILS)
    )
    opens_run = has_quote & line.rlike(rf"\A{_FIELDS_THEN_OPEN_QUOTE}")
    classified_lines = lines.withColumns(
        {"block_id": xxhash64("path", "block"), "effect": effect, "opens": opens_run}
    )
    return classified_lines.mapInArrow(_trace_blocks, from_arrow_schema(_TRACED_SCHEMA))


def resolve_block_states(traced_lines: DataFrame) -> DataFrame:
    """Resolve each block's parse state from the materialized ``trace_runs`` output.

    Returns one row per block with whether it starts inside a run (``in_run``), the heads of its failed
    runs (``failed``), and its record offset within the file (``records_before``).
    """
    summaries = traced_lines.where(col("path").isNotNull()).drop("line")
    return summaries.groupBy("path").applyInArrow(
        _resolve_file_blocks, from_arrow_schema(_RESOLVED_SCHEMA)
    )


def assemble_records(
    traced_lines: DataFrame, blocks: DataFrame, file_key: list[str]
) -> DataFrame:
    """Assemble the resolved ``blocks`` into records with ``file_key``, a zero-based ``record_no`` and ``record_text``."""
    run = when(col("in_run"), col("inside")).otherwise(col("outside"))
    is_multiline = (run["head"] != _NONE) & ~array_contains("failed", run["head"])
    record_no = (
        col("records_before")
        + when(is_multiline, run["head"]).otherwise(col("place"))
        - run["merged"]
    )
    lines = lookup_join(
        traced_lines.where(col("line").isNotNull()).drop("path"), blocks, "block_id"
    )
    lines = lines.withColumn("record_no", record_no)
    multiline_records = (
        lines.where(is_multiline)
        .groupBy(*file_key, "record_no")
        .agg(
            expr(r"listagg(line, '\n') WITHIN GROUP (ORDER BY block, place)").alias(
                "line"
            )
        )
    )
    line = col("line")
    record_text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    records = (
        lines.where(~is_multiline)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    return records.select(*file_key, "record_no", record_text.alias("record_text"))


@dataclass
class _BlockParseState:
    """Incremental parse state of a block for one assumed start state."""

    head: int
    merged: int = 0
    failed: list[int] = field(default_factory=list)

    def advance(
        self, positions: np.ndarray, effects: np.ndarray, opens_run: np.ndarray
    ) -> pa.Array:
        """Consume the next lines and return each one's run. Loops only over lines that can start or end a run."""
        candidate_rows = np.flatnonzero(opens_run | (effects != _CONTINUES))
        transition_rows = candidate_rows[
            opens_run[candidate_rows] | np.append(True, opens_run[candidate_rows])[:-1]
        ]
        starts, states = [0], [(self.head, self.merged)]
        transition_values = (
            values[transition_rows].tolist()
            for values in (positions, effects, opens_run)
        )
        for row, position, effect, may_open in zip(
            transition_rows.tolist(), *transition_values
        ):
            if self.head != _NONE and effect == _CLOSES:
                self.head, self.merged, row = (
                    _NONE,
                    self.merged + position - self.head,
                    row + 1,
                )
            elif self.head == _NONE or effect == _FAILS:
                self.failed += [self.head] if self.head != _NONE else []
                self.head = position if may_open else _NONE
            starts.append(row)
            states.append((self.head, self.merged))
        lengths = np.diff([*starts, len(positions)])
        return pa.StructArray.from_arrays(
            [np.repeat(column, lengths) for column in zip(*states)],
            fields=list(_RUN_TYPE),
        )


def _trace_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, block_batches in groupby(
        _split_batches_by_block(batches), lambda batch: batch["block_id"][0].as_py()
    ):
        parsers, line_count = {
            start_state: _BlockParseState(head)
            for start_state, head in _START_STATES.items()
        }, 0
        for lines in block_batches:
            positions, line_count = np.arange(
                line_count, line_count + len(lines)
            ), line_count + len(lines)
            parser_inputs = [
                lines[name].to_numpy(zero_copy_only=False)
                for name in ("effect", "opens")
            ]
            columns = {name: lines[name] for name in ("block_id", "block", "line")} | {
                "place": positions
            }
            columns |= {
                start_state: parser.advance(positions, *parser_inputs)
                for start_state, parser in parsers.items()
            }
            yield pa.record_batch(
                [
                    columns.get(
                        schema_field.name, pa.nulls(len(lines), schema_field.type)
                    )
                    for schema_field in _TRACED_SCHEMA
                ],
                _TRACED_SCHEMA,
            )
            summary = {"block_id": block_id, "place": line_count} | lines.select(
                ["path", "block"]
            )[:1].to_pylist()[0]
        for start_state, parser in parsers.items():
            summary |= {
                start_state: (parser.head, parser.merged),
                f"failed_{start_state}": parser.failed,
            }
        yield pa.RecordBatch.from_pylist([summary], _TRACED_SCHEMA)


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block_id"].to_numpy()
        for start, end in pairwise(
            [
                0,
                *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1).tolist(),
                len(block_ids),
            ]
        ):
            yield batch[start:end]


def _resolve_file_blocks(summaries: pa.Table) -> pa.Table:
    blocks = summaries.sort_by("block").to_pylist()
    # Backward pass: determine whether a run left open at the end of each block would close in a later one.
    run_closes = False
    for block in reversed(blocks):
        block["closes_later"] = run_closes
        if block["inside"]["head"] != _EARLIER:
            run_closes = _EARLIER not in block["failed_inside"]

    in_run, record_count = False, 0
    for block in blocks:
        start_state = "inside" if in_run else "outside"
        last_head = block[start_state]["head"]
        block |= {
            "in_run": in_run,
            "records_before": record_count,
            "failed": block[f"failed_{start_state}"],
        }
        in_run = last_head != _NONE and block["closes_later"]
        if last_head != _NONE and not in_run:
            block["failed"].append(last_head)
        record_count += (last_head + 1 if in_run else block["place"]) - block[
            start_state
        ]["merged"]
    return pa.Table.from_pylist(blocks, _RESOLVED_SCHEMA)
