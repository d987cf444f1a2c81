"""Words and word shingles of whole texts as 64-bit hashes, computed on byte arrays.

A word is a run of bytes other than the ASCII white space ``\\x09-\\x0D`` and
``\\x20``; A-Z hash like a-z. All words of an Arrow string column are found and
hashed with a few numpy passes over its UTF-8 buffer: with prefix sums of
``code(byte) * BASE**position`` modulo 2**64, a word's hash is the difference
of two sums, shifted back to position 0 by the inverse power of the odd base.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# For plain words, every ASCII byte that is no letter or digit separates.
_BREAK = np.zeros(256, dtype=bool)
_BREAK[:128] = [not chr(i).isalnum() for i in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _EXACT_CODES.copy()
_LOWER_CODES[65:91] = _EXACT_CODES[97:123]


class _Powers:
    """Powers of the base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Slice:
    """Some neighbouring rows of a text column: their bytes and where each row begins."""

    first: int          # index of the first row in the column
    data: np.ndarray    # uint8, the texts one after another
    bounds: np.ndarray  # int64, rows + 1 offsets into data

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's rows in order, in slices of about ``limit`` bytes (one row at least)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, starts, values = column.buffers()
    bounds = np.frombuffer(starts, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Slice(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def byte_sums(part: Slice, lower: bool = True) -> np.ndarray:
    """Prefix sums over the slice's bytes; entry i covers the bytes before i."""
    codes = (_LOWER_CODES if lower else _EXACT_CODES)[part.data]
    codes *= _POWERS.get(len(codes))[0]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each [start, end), the same wherever they stand."""
    down = _POWERS.get(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(part: Slice, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses a row.

    ``plain`` words end at any ASCII byte that is no letter or digit.
    """
    n = len(part.data)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    space = (_BREAK if plain else _SPACE)[part.data]
    begins = np.empty(n + 1, dtype=bool)
    begins[0] = begins[n] = True
    begins[1:n] = space[:-1]
    begins[part.bounds] = True
    starts = np.flatnonzero(begins[:n] & ~space)
    stops = np.empty(n + 1, dtype=bool)
    stops[:n] = space
    stops[n] = True
    stops[part.bounds] = True
    stops[0] = False
    closing = stops[1:] & ~space
    return starts, np.flatnonzero(closing) + 1


def words(part: Slice, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the slice's words in order, and rows + 1 offsets into them."""
    starts, ends = word_spans(part, plain)
    hashes = span_hashes(byte_sums(part), starts, ends)
    return hashes, np.searchsorted(starts, part.bounds)


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` words per row, sorted, and rows + 1 offsets.

    A row with fewer words has its whole word sequence as the only shingle; a
    row without words has none.
    """
    hashes, bounds = words(part)
    counts = np.diff(bounds)
    down = _POWERS.get(size + 1)[0]
    total = len(hashes)
    runs = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        runs[:total - k] += hashes[k:] * down[k + 1]
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(total) - bounds[row]
    keep = place <= np.maximum(counts[row] - size, 0)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        a = bounds[i]
        runs[a] = np.sum(hashes[a:bounds[i + 1]] * down[1:counts[i] + 1], dtype=np.uint64)
    keep &= (counts[row] >= size) | (place == 0)
    runs, row = mix(runs[keep]), row[keep]
    order = np.argsort(runs, kind="stable")
    order = order[np.argsort(row[order], kind="stable")]
    runs, row = runs[order], row[order]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    runs, row = runs[fresh], row[fresh]
    return runs, np.searchsorted(row, np.arange(len(counts) + 1))


def arrow_map(df: DataFrame, function: Callable[[Slice], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``function`` to every slice of a (doc_id, text) table.

    It returns the values of the new columns by name; ``row``, if it is among
    them, says which row of the slice each value belongs to (by default one
    value per row, in order). The result has doc_id and the columns of ``schema``.
    """
    full = StructType([df.schema["doc_id"], *StructType.fromDDL(schema)])
    target = to_arrow_schema(full)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for part in slices(batch.column("text")):
                found = function(part)
                own = ids.slice(part.first, part.rows)
                if "row" in found:
                    own = own.take(pa.array(found["row"], type=pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [own, *(pa.array(found[f.name], type=f.type) for f in list(target)[1:])],
                    schema=target)

    return df.mapInArrow(apply, full)


def texts_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns every text operator reads, under fixed names; null texts become empty."""
    return docs.select(docs[id_column].alias("doc_id"),
                       F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text"))
