"""Reader for raw study-record dumps: lines of JSON objects that map record ids to records.

``{"ukx-b-1": {"trait": "...", "pmid": 20001234, ...}}`` is one line; it may hold one record or many.
Lines are independent, so a large dump is split across tasks.  Every line is either read in full or
rejected as it is; nothing disappears.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

FIELDS = {"trait": str, "pmid": float, "year": float, "sample_size": int, "sex": str}
PARSED = "line_id long, line string, id string, trait string, pmid double, year double, sample_size long, sex string, extra_json string"


class _Pairs(list):
    """Members of a JSON object in order, repeated names included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _fits(value: object, kind: type) -> bool:
    if kind is str:
        return isinstance(value, str)
    if not isinstance(value, (int, float)) or isinstance(value, bool):
        return False
    return abs(value) < 2**1023 if kind is float else abs(value) < 2**63 and value == int(value)


def _finite(text: str) -> float:
    value = float(text)
    if math.isinf(value):
        raise ValueError(f"{text} is out of range")
    return value


def _text(value: object) -> str:
    """JSON text of a value, with repeated names of nested objects kept."""
    if isinstance(value, _Pairs):
        return "{" + ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {_text(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def parse_line(line: str | None) -> list[dict] | None:
    """The records of one line, or None if it is not an object of objects.

    A known field whose value has another type than its column, like fields without a column, goes to
    ``extra_json``.  A line is also given up if a value is too large or too deep to keep, or is not valid text.
    """
    try:
        rows = _records(line or "")
        "".join(text for row in rows or [] for text in row.values() if isinstance(text, str)).encode()
        return rows
    except (ValueError, RecursionError):
        return None


def _records(line: str) -> list[dict] | None:
    records = json.loads(line, object_pairs_hook=_Pairs, parse_constant=_no_constant, parse_float=_finite)
    if not isinstance(records, _Pairs) or not all(isinstance(fields, _Pairs) for _, fields in records):
        return None
    out = []
    for record_id, fields in records:
        row, extra = {"id": record_id}, _Pairs()
        for name, value in fields:
            if name in FIELDS and name not in row and (value is None or _fits(value, FIELDS[name])):
                row[name] = None if value is None else FIELDS[name](value)
            elif name != "id":
                extra.append((name, value))
        out.append(row | {"extra_json": _text(extra)})
    return out


def parse_dump(lines: DataFrame) -> DataFrame:
    """One row per record of the lines (line_id, line); a rejected line gives one row with its text and no id."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["line_id", "line", "id", *FIELDS, "extra_json"]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            rows = []
            for line_id, line in zip(batch.column("line_id").to_pylist(), batch.column("line").to_pylist()):
                records = parse_line(line)
                rows += [{"line_id": line_id, "line": line}] if records is None else [{"line_id": line_id} | r for r in records]
            yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types)], names)

    return lines.select("line_id", "line").mapInArrow(parse, PARSED)
