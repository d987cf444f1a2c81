"""Secrets in texts: known patterns, and strings that look random.

Patterns find assigned credentials, access keys and long hexadecimal runs.
Other candidate strings are judged by the Shannon entropy of a sliding
window, computed by counts that change by one character a step, against a
threshold for the kinds of characters they use. Identifiers that look random
but are none, such as UUIDs and alphabets, are on an allow-list. Where one of
them or a pattern's find is part of a candidate, the rest is judged by itself.
Numbers, and strings whose letters read like words, are no secrets.
"""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import DataFrame

from vitrine.llm.words import Slice, arrow_map, texts_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Bits per character from which a window of each character class counts as random.
ENTROPY = {"hex": 3.0, "alphanumeric": 3.6, "base64": 3.8}
# Parts that only look random: UUIDs, and runs of the alphabet or digits.
ALLOWED = (re.compile(r"(?<![0-9a-zA-Z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-zA-Z])"),
           re.compile(r"abcdefghijk?l?m?n?o?p?q?r?s?t?u?v?w?x?y?z?"),
           re.compile(r"ABCDEFGHIJK?L?M?N?O?P?Q?R?S?T?U?V?W?X?Y?Z?"),
           re.compile(r"0123456789"))
NUMBERS = re.compile(r"[0-9/_=+-]*")
MARKS = "/_=+-"
# Neighbouring letters that are frequent in European languages. Most pairs in words are among them, but only a
# quarter of the pairs in random letters.
COMMON_PAIRS = set("ab ac ad ai al am an ar as at au be bj bl bu ca ce ch ci ck cl co ct cu de di do ea ec ed ee ef "
                   "ei el em en ep eq er es et ev ex ey ez fi fo ft fu ge ha he hi ho ht ia ib ic id ie ig il im in "
                   "io is it je ke la le li ll lo ls lt lu ly ma me mo mp na nc nd ne ng ni no ns nt ob oc od ol om "
                   "on op or os ot ou ow pa pe pl po pp pr pt qu ra re rg ri rm rn ro rr rs rt ry sc se sh si so sp "
                   "ss st su ta te th ti to tr ts tt tu ty ue ui ul um un up ur us ut va ve wh wi xc xp yp".split())
WORD_PAIRS = 0.5
# With fewer pairs, marks stand between most letters.
LEAST_PAIRS = 8
# Places where a digit touches a letter; addresses and titles have few, random strings many.
DIGIT_EDGE = re.compile(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")

_PLOGP = [0.0] + [n / WINDOW * math.log2(n / WINDOW) for n in range(1, WINDOW + 1)]


def character_class(text: str) -> str:
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    return "alphanumeric" if text.isalnum() else "base64"


def random_span(text: str) -> tuple[int, int] | None:
    """From the first to the last window whose entropy reaches the threshold of the text's class."""
    least = ENTROPY[character_class(text)]
    counts: dict[str, int] = {}
    sum_plogp, first, last = 0.0, None, 0
    for i, new in enumerate(text):
        n = counts.get(new, 0)
        counts[new] = n + 1
        sum_plogp += (_PLOGP[n + 1] if n < WINDOW else 0.0) - _PLOGP[n]
        if i + 1 < WINDOW:
            continue
        if -sum_plogp >= least - 1e-9:
            first, last = i + 1 - WINDOW if first is None else first, i + 1
        old = text[i + 1 - WINDOW]
        n = counts[old]
        counts[old] = n - 1
        sum_plogp += _PLOGP[n - 1] - _PLOGP[n]
    return None if first is None else (first, last)


def reads_like_words(text: str) -> bool:
    """Whether the letters follow each other as in words, and numbers stand apart from them."""
    numbers = any(c.isdigit() for c in text)
    if numbers and len(DIGIT_EDGE.findall(text)) > 1:
        return False
    lower = text.lower()
    pairs = [lower[i:i + 2] for i in range(len(lower) - 1) if lower[i:i + 2].isalpha()]
    if len(pairs) < LEAST_PAIRS:
        return not numbers
    return sum(p in COMMON_PAIRS for p in pairs) >= WORD_PAIRS * len(pairs)


def pieces(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the ``taken`` spans leave of [start, end), without the mark that joins a piece to such a span."""
    left = []
    for a, b in [*sorted(t for t in taken if t[0] < end and start < t[1]), (end, end)]:
        if start < a:
            left.append((start, a - (a < end and text[a - 1] in MARKS)))
        if b > start and b < end:
            start = b + (text[b] in MARKS)
        else:
            start = max(start, b)
    return [(a, b) for a, b in left if b - a >= WINDOW]


def find_spans(text: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, in order; ``random`` spans never touch the others."""
    lower = text.lower()
    spans = []
    if any(k in lower for k in ("passw", "secret", "token", "api")):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    taken = [(a, b) for a, b, _ in spans]
    for m in CANDIDATE.finditer(text):
        known = [a.span() for p in allowed for a in p.finditer(text, *m.span())]
        for start, end in pieces(text, *m.span(), taken + known):
            piece = text[start:end]
            if NUMBERS.fullmatch(piece) or reads_like_words(piece):
                continue
            found = random_span(piece)
            if found:
                spans.append((start + found[0], start + found[1], "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def write_spans(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def _scan(part: Slice) -> dict[str, object]:
    raw = part.data.tobytes()
    out: dict[str, list] = {c: [] for c in ("n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans")}
    for a, b in zip(part.bounds[:-1], part.bounds[1:]):
        spans = find_spans(raw[a:b].decode())
        for kind in KINDS:
            out[f"n_{kind}"].append(sum(s[2] == kind for s in spans))
        base = write_spans([s for s in spans if s[2] != "random"])
        out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
        out["spans"].append(write_spans(spans))
    return out


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans.

    ``spans`` lists kind:start:end of all finds; ``base_sha256`` is the digest
    of that list without the ``random`` ones. Null texts count as empty and
    have no spans.
    """
    return arrow_map(texts_of(docs, id_column, text_column), _scan,
                     "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
