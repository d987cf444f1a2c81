"""Packing tokenised documents into training sequences of a fixed length.

Tokenising and cutting run where the texts are. Which lengths share a
sequence is decided on the counts per length alone, a table no longer than a
sequence: pairs that provably belong to some best packing are fixed first,
and best-fit decreasing places the rest. The plan says, for the n-th piece of
each length, its sequence and its place there; a distributed numbering of the
pieces does the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Slice, arrow_map, byte_sums, span_hashes, texts_of
from vitrine.operators.sequence import number_rows
from vitrine.session import shared_dir

SEQUENCE_TOKENS = 2048
# Chunks whose ids a task remembers, about 200 bytes each.
CACHED_CHUNKS = 400_000

# How byte-level BPE splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class ChunkEncoder:
    """Token ids of whole texts, encoding each distinct chunk of a slice once.

    A chunk is a run of white space and the word after it. Byte-level BPE
    never joins a word with the white space behind it, so the chunks' ids in
    order are the text's ids. Texts with white space outside ASCII, which may
    stand in the middle of such a run, are encoded as a whole, and those that
    hold an added token such as <|endoftext|> by the tokenizer file itself.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        # tiktoken gives the same ids for a byte-level BPE, and is much faster on short chunks.
        own = Tokenizer.from_file(path)
        special = own.get_added_tokens_decoder()
        self.whole = own
        self.added = [token.content.encode() for token in special.values()]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in printable)
        byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in own.get_vocab().items() if i not in special}
        self.tokenizer = tiktoken.Encoding("chunks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[int, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", self.tokenizer.encode_ordinary(t)).tobytes() for t in texts]

    def slice_ids(self, part: Slice) -> list[np.ndarray]:
        data, bounds = part.data, part.bounds
        if not len(data):
            return [np.zeros(0, dtype="<u4")] * part.rows
        space = _SPACE[data]
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        distinct, first, chunk = np.unique(
            span_hashes(byte_sums(part, lower=False), starts, ends), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if len(self.known) + len(new) > CACHED_CHUNKS:
            self.known, new = {}, list(range(len(keys)))
        raw = data.tobytes()
        texts = [raw[starts[first[i]]:ends[first[i]]].decode() for i in new]
        self.known.update(zip((keys[i] for i in new), self.encode(texts)))
        coded = [self.known[k] for k in keys]
        pool = np.frombuffer(b"".join(coded), dtype="<u4")
        size = np.array([len(c) // 4 for c in coded])
        at = np.cumsum(size) - size
        count = size[chunk]
        stop = np.cumsum(count)
        ids = pool[np.repeat(at[chunk] - stop + count, count) + np.arange(stop[-1])]
        stop = np.append(0, stop)
        edge = stop[np.searchsorted(starts, bounds)]
        out = [ids[a:b] for a, b in zip(edge[:-1], edge[1:])]
        for i in np.flatnonzero(self.odd_rows(part)):
            whole = raw[bounds[i]:bounds[i + 1]].decode()
            out[i] = np.frombuffer(self.encode([whole])[0], dtype="<u4")
        for i in self.rows_with_added_tokens(raw, bounds):
            whole = raw[bounds[i]:bounds[i + 1]].decode()
            out[i] = np.array(self.whole.encode(whole, add_special_tokens=False).ids, dtype="<u4")
        return out

    def rows_with_added_tokens(self, raw: bytes, bounds: np.ndarray) -> set[int]:
        rows = set()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                row = int(np.searchsorted(bounds, at, side="right")) - 1
                if at + len(token) <= bounds[row + 1]:
                    rows.add(row)
                at = raw.find(token, at + 1)
        return rows

    @staticmethod
    def odd_rows(part: Slice) -> np.ndarray:
        """Rows that hold white space outside ASCII, or a separator character \\x1C-\\x1F."""
        d = np.append(part.data, np.zeros(2, dtype=np.uint8))
        one, two, three = d[:-2], d[1:-1], d[2:]
        odd = (one >= 0x1C) & (one <= 0x1F)
        odd |= (one == 0xC2) & ((two == 0x85) | (two == 0xA0))
        odd |= (one == 0xE1) & (two == 0x9A) & (three == 0x80)
        odd |= (one == 0xE2) & (two == 0x80) & ((three <= 0x8A) | (three == 0xA8) | (three == 0xA9) | (three == 0xAF))
        odd |= (one == 0xE2) & (two == 0x81) & (three == 0x9F)
        odd |= (one == 0xE3) & (two == 0x80) & (three == 0x80)
        row = np.searchsorted(part.bounds, np.flatnonzero(odd), side="right") - 1
        return np.bincount(row, minlength=part.rows) > 0


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``capacity``."""
    head = length - (length - 1) // capacity * capacity
    return [(0, head), *((at, capacity) for at in range(head, length, capacity))]


def _pieces(tokenizer: str, capacity: int, end_id: int):
    encoder: list[ChunkEncoder] = []

    def of(part: Slice) -> dict[str, object]:
        if not encoder:
            encoder.append(ChunkEncoder(tokenizer))
        rows = []
        for i, ids in enumerate(encoder[0].slice_ids(part)):
            ids = np.append(ids, np.array([end_id], dtype="<u4")).astype("<u4")
            rows += [(i, k, start, size, zlib.crc32(ids[start:start + size].tobytes()))
                     for k, (start, size) in enumerate(cut(len(ids), capacity))]
        columns = zip(*rows)
        return dict(zip(("row", "piece", "start", "length", "ids_crc32"), map(list, columns)))
    return of


def fix_pairs(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Remove from ``counts`` what dominates every alternative; returns (sequences, [(length, copies)]).

    For the longest piece left, let ``b`` be the longest piece that fits beside
    it. The two dominate if they fill the sequence, or if no two pieces fit
    beside the longest: whatever a packing puts there instead, ``b`` can trade
    places with it at no cost. If nothing fits, the piece stands alone.
    """
    fixed = []
    lengths = sorted(counts)
    for a in reversed(range(len(lengths))):
        long = lengths[a]
        while counts[long]:
            room = capacity - long
            partner = bisect_left(lengths, room + 1) - 1
            while partner >= 0 and counts[lengths[partner]] <= (lengths[partner] == long):
                partner -= 1
            if partner < 0:
                fixed.append((counts[long], [(long, 1)]))
                counts[long] = 0
                break
            b = lengths[partner]
            small: list[int] = []
            for c in lengths:
                small += [c] * min(2, counts[c] - (c == long))
                if len(small) >= 2:
                    break
            if b != room and len(small) >= 2 and small[0] + small[1] <= room:
                break
            if b == long:
                times = counts[long] // 2
                fixed.append((times, [(long, 2)]))
                counts[long] -= 2 * times
            else:
                times = min(counts[long], counts[b])
                fixed.append((times, [(long, 1), (b, 1)]))
                counts[long] -= times
                counts[b] -= times
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best-fit decreasing over counts; sequences with equal contents are kept as one entry."""
    groups: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    rooms: list[int] = []

    def put(times: int, content: list[tuple[int, int]], room: int) -> None:
        if times:
            if not groups.setdefault(room, []):
                insort(rooms, room)
            groups[room].append((times, content))

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                times, content = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            else:
                room, times, content = capacity, left, []
            copies = min(room // length, left)
            used = min(times, left // copies)
            put(used, [*content, (length, copies)], room - copies * length)
            if content:
                put(times - used, content, room)
            left -= used * copies
    return [g for room in groups.values() for g in room]


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Runs of pieces of one length: from which rank on, in which sequences and where they stand."""
    counts = dict(counts)
    packed = fix_pairs(counts, capacity)
    packed += best_fit(counts, capacity)
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, content in packed:
        offset = 0
        for length, copies in content:
            rows.append((length, used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "copies", "sequence", "offset"], dtype="int64")


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and ``end_id``; only documents longer than
    ``capacity`` are cut. ``tokenizer`` is a byte-level BPE file of the
    tokenizers library, by default byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names; every executor must be able to
    read it. Null and empty texts are a lone ``end_id``. Rows that repeat a
    doc_id are packed each on its own.
    """
    shared_dir(docs.sparkSession)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = arrow_map(texts_of(docs, id_column, text_column), _pieces(tokenizer, capacity, end_id),
                       "piece int, start long, length long, ids_crc32 long").checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity).sort_values(["length", "rank"])
    # Length and rank in one number, so that one search finds a piece's run.
    keys = (plan["length"].to_numpy() << 48) + plan["rank"].to_numpy()
    columns = {c: plan[c].to_numpy() for c in ("rank", "copies", "sequence", "offset")}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, rank = frame["length"].to_numpy(), frame["rank"].to_numpy()
            run = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            after = rank - columns["rank"][run]
            copies = columns["copies"][run]
            frame["sequence_id"] = columns["sequence"][run] + after // copies
            frame["offset"] = columns["offset"][run] + after % copies * length
            yield frame.drop(columns="rank")

    ranked = number_rows(pieces, ["doc_id", "piece"], "rank", start=0, group_by=["length"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInPandas(place, ranked.drop("rank").withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)
