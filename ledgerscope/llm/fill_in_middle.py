"""Fill-in-the-middle training texts: the middle of a document moves behind its end.

Documents are cut at line ends chosen by a hash of their key, so a run gives
the same cuts every time.  All texts of a batch are rearranged at once: the
cuts say by how much the output place of a byte changes, a running sum turns
that into every byte's shift, and one scatter builds all outputs.  The way
back finds the marks, derives the same shifts and gathers the bytes again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import text_slices, widened

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
MARK_BYTES = len(PREFIX)
PLAIN, PSM, SPM = "plain", "psm", "spm"
# The order in which the document's three parts (0 prefix, 1 middle, 2 suffix) are written, and their marks.
ORDERS = {PSM: ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)), SPM: ((2, SUFFIX), (0, PREFIX), (1, MIDDLE))}


def _packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column, nulls as empty, and where each starts; one more start than texts."""
    column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data or b"", dtype=np.uint8)[starts[0] : starts[-1]]
    return raw, starts - starts[0]


def _unpacked(raw: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Texts from their bytes and starts."""
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(raw)).cast(pa.string())


def _found(raw: np.ndarray, starts: np.ndarray, mark: str) -> tuple[np.ndarray, np.ndarray]:
    """Place of every occurrence of a mark, and which text it lies in."""
    a, b, c = mark.encode()
    at = np.flatnonzero((raw[:-2] == a) & (raw[1:-1] == b) & (raw[2:] == c)) if len(raw) > 2 else np.empty(0, np.int64)
    owner = np.searchsorted(starts, at, side="right") - 1
    whole = at + MARK_BYTES <= starts[owner + 1]  # not made of the end of one text and the start of the next
    return at[whole], owner[whole]


def _shifts(starts: np.ndarray, moved_to: np.ndarray, total: int) -> np.ndarray:
    """Distance of every byte to its new place, given where runs of bytes start and where those starts go.

    Runs of no bytes share their start with the next one, which then counts.
    """
    steps = np.zeros(total + 1, dtype=np.int64)
    np.add.at(steps, starts, np.diff(moved_to - starts, prepend=0))
    return np.cumsum(steps[:-1])


def _layout(parts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Output start of every document, of each of its parts, and of every mark, from the part sizes."""
    moved = forms != PLAIN
    size = parts.sum(axis=1) + moved * MARK_BYTES * len(MARKS)
    out = np.concatenate([[0], np.cumsum(size)])
    places = np.empty_like(parts)
    places[:, 0] = out[:-1]
    places[:, 1:] = out[:-1, None] + np.cumsum(parts[:, :2], axis=1)
    marks: dict[str, list[np.ndarray]] = {m: [] for m in MARKS}
    for form, order in ORDERS.items():
        which = np.flatnonzero(forms == form)
        at = out[which]
        for part, mark in order:
            marks[mark].append(at)
            places[which, part] = at + MARK_BYTES
            at = at + MARK_BYTES + parts[which, part]
    return out, places, {m: np.concatenate(found) for m, found in marks.items()}


def rearrange(column: pa.Array, draws: np.ndarray, plain_percent: int, spm_percent: int) -> dict[str, pa.Array]:
    """Outputs, forms and sizes for a column of texts; ``draws`` holds four hash values per text."""
    raw, starts = _packed(column)
    count = len(starts) - 1
    # lines end after a line feed, or with the text
    ends = np.flatnonzero(raw == 10) + 1
    first = np.searchsorted(ends, starts[:-1], side="right")
    last = np.searchsorted(ends, starts[1:], side="right")
    full = starts[1:] > starts[:-1]
    closed = np.zeros(count, dtype=bool)
    closed[full] = raw[starts[1:][full] - 1] == 10
    lines = last - first + (full & ~closed)

    def end_of(units: np.ndarray) -> np.ndarray:
        """The byte after that many lines of each text."""
        at = first + units - 1
        inside = ends[np.clip(at, 0, max(0, len(ends) - 1))] if len(ends) else np.zeros(count, np.int64)
        return np.where(units == 0, starts[:-1], np.where(at < last, inside, starts[1:]))

    picks = draws[:, :2] % (lines + 1)[:, None]
    cut, back = end_of(picks.min(axis=1)), end_of(picks.max(axis=1))
    marked = np.zeros(count, dtype=bool)
    for mark in MARKS:
        marked[_found(raw, starts, mark)[1]] = True
    plain = ~full | marked | (draws[:, 2] % 100 < plain_percent)
    forms = np.where(plain, PLAIN, np.where(draws[:, 3] % 100 < spm_percent, SPM, PSM))

    edges = np.stack([starts[:-1], cut, back, starts[1:]], axis=1)
    out, places, marks = _layout(np.diff(edges, axis=1), forms)
    output = np.empty(out[-1], dtype=np.uint8)
    output[np.arange(len(raw)) + _shifts(edges[:, :3].ravel(), places.ravel(), len(raw))] = raw
    for mark, at in marks.items():
        output[at[:, None] + np.arange(MARK_BYTES)] = np.frombuffer(mark.encode(), np.uint8)
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return {
        "n": pa.array(lines),
        "form": pa.array(forms.tolist(), pa.string()),
        "prefix_chars": pa.array(characters[cut] - characters[starts[:-1]], mask=plain),
        "middle_chars": pa.array(characters[back] - characters[cut], mask=plain),
        "output": _unpacked(output, out),
    }


def restore_texts(column: pa.Array, forms: np.ndarray) -> pa.Array:
    """The documents that a column of outputs was made from."""
    raw, starts = _packed(column)
    moved = np.flatnonzero(forms != PLAIN)
    parts = np.zeros((len(forms), 3), dtype=np.int64)
    parts[:, 0] = np.diff(starts)
    # a rearranged text holds each mark once
    at = {}
    for mark in MARKS:
        found, owner = _found(raw, starts, mark)
        place = np.zeros(len(forms), dtype=np.int64)
        place[owner] = found
        at[mark] = place[moved]
    end = starts[moved + 1]
    for form, order in ORDERS.items():
        which = forms[moved] == form
        for i, (part, mark) in enumerate(order):
            until = at[order[i + 1][1]] if i + 1 < len(order) else end
            parts[moved[which], part] = (until - at[mark] - MARK_BYTES)[which]
    _, places, _ = _layout(parts, forms)
    edges = np.concatenate([[0], np.cumsum(parts.ravel())])
    size = int(edges[-1])
    restored = raw[np.arange(size) + _shifts(edges[:-1], places.ravel(), size)]
    return _unpacked(restored, np.concatenate([[0], np.cumsum(parts.sum(axis=1))]))


def _draws(key: Column, seed: int) -> Column:
    """Four numbers of 32 bits from the hash of the seed and a document's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)])


def to_fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, plain_percent: int = 0, spm_percent: int = 50
) -> DataFrame:
    """Every whole text rearranged for fill-in-the-middle training: (key, n, form, prefix_chars, middle_chars, output).

    A text of n lines is cut twice after 0 to n of them.  ``psm`` writes
    prefix, suffix and middle, ``spm`` suffix, prefix and middle, each behind
    its mark.  Empty and null texts and those that hold a mark stay ``plain``,
    as do ``plain_percent`` of the others; their part sizes are NULL.  Rows
    with equal keys get equal draws, a null key counts as empty text.  Further
    columns of ``docs`` do not matter.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"), _draws(docs[key], seed).alias("draws"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            draws = part.column("draws").flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
            made = rearrange(part.column("text"), draws, plain_percent, spm_percent)
            yield pa.RecordBatch.from_arrays([part.column("key"), *made.values()], names=["key", *made])

    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def from_fill_in_middle(rows: DataFrame, output: str = "output", form: str = "form", restored: str = "restored") -> DataFrame:
    """``rows`` with the text that each output was made from, rebuilt from output and form alone."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, output):
            forms = np.array(part.column(form).to_pylist(), dtype=object)
            yield pa.RecordBatch.from_arrays([*part.columns, restore_texts(part.column(output), forms)], names=[*part.schema.names, restored])

    return rows.mapInArrow(run, widened(rows, f"{restored} string"))
