"""Resolve the boundaries of multiline CSV records, with one task per file split.

The records that are open at the start of a split are not known in advance, but all that matters is whether one of
them ends at the split's first quote. Each split is therefore scanned speculatively for both cases, and the results
are chained in order to determine each split's actual entry state.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

SPLIT_KEY = ["file", "split"]
# Quotes further apart than this are treated as unmatched, so two stray quotes cannot merge a whole file into one row.
MAX_RECORD_LINES = 1_000_000

# Maps the delimiter count so far to the starting line number of each candidate open record.
type OpenRecords = dict[int, int]


class QuotedLine(NamedTuple):
    """A line containing a quote, with its possible roles and its delimiter counts as a first or continuation line."""

    line_no: int
    opens: bool
    continues: bool
    closes: bool
    opening_commas: int
    later_commas: int
    wanted_commas: int


def find_spans(quoted_lines: DataFrame) -> DataFrame:
    """Return the ``file``, ``first`` and ``last`` line of each multiline record, given :class:`QuotedLine` rows."""
    by_split = quoted_lines.select(*SPLIT_KEY, *QuotedLine._fields).groupBy(*SPLIT_KEY)
    summaries = by_split.applyInArrow(
        _summarize_split, "file STRING, split BIGINT, outcomes STRING"
    )
    entry_states = summaries.groupBy("file").applyInArrow(
        _resolve_entry_states, "file STRING, split BIGINT, state STRING"
    )
    return by_split.cogroup(entry_states.groupBy(*SPLIT_KEY)).applyInArrow(
        _resolve_spans, "file STRING, first BIGINT, last BIGINT"
    )


def _scan_quoted_lines(
    lines: Iterable[QuotedLine], state: OpenRecords
) -> tuple[list[tuple[int, int]], OpenRecords]:
    """Scan ``lines`` starting from ``state``, and return the completed record spans and the final state."""
    spans = []
    for line in lines:
        first = (
            state.get(line.wanted_commas - line.later_commas) if line.closes else None
        )
        if first is not None and line.line_no - first < MAX_RECORD_LINES:
            spans.append((first, line.line_no))
            state = {}
            continue
        candidates = (
            (commas + line.later_commas, line_no)
            for commas, line_no in state.items()
            if line.continues
        )
        state = {
            commas: line_no
            for commas, line_no in candidates
            if commas <= line.wanted_commas
        }
        if line.opens:
            state.setdefault(line.opening_commas, line.line_no)
    return spans, state


def _to_quoted_lines(split: pa.Table) -> list[QuotedLine]:
    sorted_split = split.sort_by("line_no")
    return list(
        map(
            QuotedLine,
            *(sorted_split[name].to_numpy().tolist() for name in QuotedLine._fields),
        )
    )


def _summarize_split(split: pa.Table) -> pa.Table:
    """Collapse a split's leading lines into one, and compute its exit state with and without a record ending there."""
    lines = _to_quoted_lines(split)
    head_end = next(
        (
            position
            for position, line in enumerate(lines, start=1)
            if not line.continues
        ),
        len(lines),
    )
    head = lines[head_end - 1]._replace(
        opens=False, later_commas=sum(line.later_commas for line in lines[:head_end])
    )
    (_, exit_if_closed), (_, exit_otherwise) = _scan_quoted_lines(
        lines[head_end:], {}
    ), _scan_quoted_lines(lines, {})
    outcomes = json.dumps(
        [head, list(exit_if_closed.items()), list(exit_otherwise.items())]
    )
    return split.select(SPLIT_KEY).slice(0, 1).append_column("outcomes", [[outcomes]])


def _resolve_entry_states(splits: pa.Table) -> pa.Table:
    splits = splits.sort_by("split")
    state = {}
    entry_states = []
    for head, exit_if_closed, exit_otherwise in map(
        json.loads, splits["outcomes"].to_pylist()
    ):
        entry_states.append(json.dumps(list(state.items())))
        closed_spans, still_open = _scan_quoted_lines([QuotedLine(*head)], state)
        state = (
            dict(exit_if_closed) if closed_spans else dict(exit_otherwise) | still_open
        )
    return splits.select(SPLIT_KEY).append_column("state", [entry_states])


def _resolve_spans(split: pa.Table, entry: pa.Table) -> pa.Table:
    spans, _ = _scan_quoted_lines(
        _to_quoted_lines(split), dict(json.loads(entry["state"][0].as_py()))
    )
    first_lines, last_lines = (
        pa.array([span[index] for span in spans], pa.int64()) for index in (0, 1)
    )
    return pa.table(
        {
            "file": pa.repeat(entry["file"][0], len(spans)),
            "first": first_lines,
            "last": last_lines,
        }
    )
