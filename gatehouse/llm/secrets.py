"""Secrets in texts: fixed patterns, and a chain random field that finds what they miss.

The field tags every token as outside, begin or inside of a secret from its shape, the words around
it and the look of the whole text. It never sees which name stands before a value, so what it learns
from the patterns' findings also holds for names that no pattern lists. To learn more shapes than the
corpus shows, each named finding is also shown with other random values, and with ordinary words and
short numbers, which are no secrets. All texts take part in the fit. Viterbi decoding picks the best tagging of each run of tokens
without white space.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm import chain_crf
from gatehouse.llm.texts import byte_table, flat_bytes, slices

#: Patterns by kind, in the order of ties: (pattern, group to measure, characters it needs).
PATTERNS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Kind of the spans that the field adds.
LEARNED = "learned"
#: In the fit, ordinary tokens together weigh this many times as much as all those that show what a secret is.
ORDINARY_WEIGHT = 3
OUTSIDE, BEGIN, INSIDE = range(3)
#: Stands for the tag beyond the end of a chain.
NO_TAG = 3

_TOKEN = byte_table(string.ascii_letters + string.digits + "+/_-").astype(bool)
_TOKEN[128:] = True
_HEX = byte_table("0123456789abcdef")
_SPACE = byte_table(" \t\n\v\f\r").astype(bool)
_CODE = byte_table("{}[]();=<>#$&*|\\")
_QUOTE = byte_table("\"'").astype(bool)
_KIND = byte_table(string.digits) + 2 * byte_table(string.ascii_uppercase) + 4 * byte_table(string.ascii_lowercase)
#: Two counts in one number, so that one running sum serves both.
_DIGIT_UPPER = byte_table(string.digits) + (byte_table(string.ascii_uppercase).astype(np.int64) << 32)
_LOWER_HEX = byte_table(string.ascii_lowercase) + (_HEX.astype(np.int64) << 32)
#: Classes of bytes whose pairs tell words from random text: letters whatever their case, digits, signs, other bytes.
_CLASS = np.full(256, 28, np.int16)
_CLASS[128:] = 29 + np.arange(128) % 35
_CLASS[list(string.digits.encode())] = 26
for _letters in (string.ascii_lowercase, string.ascii_uppercase):
    _CLASS[list(_letters.encode())] = np.arange(26)
_CLASSES = 64

#: A token's look is one of a bounded number of cells: for each trait, the values that stand for its levels.
_SIZES = np.array([1, 3, 5, 8, 10, 12, 14, 16, 20, 24, 32, 40])
_SIZE_LEVEL = np.searchsorted(_SIZES, np.arange(41), side="right") - 1
_SHARES = np.array([0, 0.25, 0.75, 1])
_CODE_LIMITS = np.array([0.01, 0.03])
_ODD_FROM, _ODD_STEP = 1000, 300
_FLAG = np.array([0, 1])
_TRAITS = {
    "size": _SIZES,
    "digits": _SHARES,
    "upper": _SHARES,
    "lower": _SHARES,
    "hex": _FLAG,
    "changes": np.array([0, 0.08, 0.18, 0.4]),
    "odd": (_ODD_FROM + _ODD_STEP * (np.arange(16) + 0.5)) / 1000,
    "assigned": _FLAG,
    "quoted": _FLAG,
    "previous": _FLAG,
    "following": _FLAG,
    "look": np.array([0, 0.02, 0.06]),
}


def _may_hold(kind: str, text: str) -> bool:
    """False only if the kind's pattern can't match; much quicker than trying it."""
    if kind == "access":
        return "AKIA" in text
    if kind == "assign":
        small = text.lower() if ":" in text or "=" in text else ""
        return any(name in small for name in ("passw", "secret", "token", "api"))
    return True


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start, then by the order of the kinds."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if not _may_hold(kind, text):
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    order = list(PATTERNS)
    return [(kind, a, b) for a, kind, b in sorted(found, key=lambda f: (f[0], order.index(f[1])))]


def named_values(text: str) -> list[tuple[int, int]]:
    """Places of the values that a listed name stands before."""
    pattern, group, least = PATTERNS["assign"]
    return [] if not _may_hold("assign", text) else [m.span(group) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _pairs(data: np.ndarray) -> np.ndarray:
    """Class of each byte pair, by its second byte; 0 for the first."""
    kind = _CLASS[data]
    return np.append(np.int16(0), kind[:-1] * np.int16(_CLASSES) + kind[1:])[: len(data)]


def _token_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte places where tokens start and end. A token never goes on from one text to the next."""
    inside = np.concatenate(([False], _TOKEN[data], [False]))
    cut = inside[1:] != inside[:-1]
    # A text that ends inside a token and one that starts inside one share a place, which counts for both.
    joined = np.unique(offsets[inside[offsets] & inside[offsets + 1]])
    places = np.flatnonzero(cut)
    if len(joined):
        places = np.sort(np.concatenate((places, joined, joined)))
    return places[::2], places[1::2]


def code_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of characters in each text that are common in code."""
    code = np.append(0, np.cumsum(_CODE[data], dtype=np.int64))
    return (code[offsets[1:]] - code[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def _assigned(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """True for tokens up to 4 bytes after a sign of assignment, with nothing but quotes and blanks between."""
    found = np.zeros(len(starts), bool)
    signs = np.flatnonzero((data == 58) | (data == 61))
    token = np.searchsorted(starts, signs)
    signs, token = signs[token < len(starts)], token[token < len(starts)]
    near = (starts[token] - signs <= 4) & (signs >= first[token])
    for k in (1, 2, 3):
        byte = data[np.minimum(signs + k, len(data) - 1)]
        near &= (signs + k >= starts[token]) | _QUOTE[byte] | (byte == 32)
    found[token[near]] = True
    return found


def token_cells(data: np.ndarray, offsets: np.ndarray, oddness: np.ndarray, look: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(cells, byte starts, byte ends, chain starts) of all tokens of some texts.

    ``oddness`` says how rare each pair of byte classes is, in thousandths; ``look`` how much each text
    looks like code. A chain is a run of tokens without white space.
    """
    starts, ends = _token_places(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), starts, starts, starts
    size = ends - starts
    per_text = np.diff(np.searchsorted(starts, offsets))
    first, stop = np.repeat(offsets[:-1], per_text), np.repeat(offsets[1:], per_text)
    leads = np.append(True, first[1:] != first[:-1])

    def total(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
        # Whole numbers, so that a sum doesn't depend on what stands before the token.
        running = np.append(0, np.cumsum(values, dtype=np.int64))
        return running[ends] - running[begins]

    digits, upper = (lambda both: (both & 0xFFFFFFFF, both >> 32))(total(_DIGIT_UPPER[data], starts))
    lower, hexes = (lambda both: (both & 0xFFFFFFFF, both >> 32))(total(_LOWER_HEX[data], starts))
    kind = _KIND[data]
    changes = total(np.append(False, kind[1:] != kind[:-1]), starts + 1)
    odd = total(oddness[_pairs(data)], starts + 1) // np.maximum(size - 1, 1)
    around = np.concatenate(([False], _QUOTE[data], [False]))
    word = (lower + upper == size) & (size < 20)
    share = lambda count: (count > 0).astype(np.int8) + (2 * count > size) + (count == size)
    levels = {
        "size": _SIZE_LEVEL[np.minimum(size, 40)],
        "digits": share(digits),
        "upper": share(upper),
        "lower": share(lower),
        "hex": hexes == size,
        "changes": (changes > 0).astype(np.int8) + (8 * changes > size) + (4 * changes > size),
        "odd": np.clip((odd - _ODD_FROM) // _ODD_STEP, 0, 15),
        "assigned": _assigned(data, starts, first),
        "quoted": around[starts] & around[ends + 1] & (starts > first) & (ends < stop),
        "previous": np.append(False, word[:-1]) & ~leads,
        "following": np.append(word[1:] & ~leads[1:], False),
        "look": np.repeat(np.searchsorted(_CODE_LIMITS, look), per_text),
    }
    cells = np.zeros(len(starts), np.int64)
    for trait, values in _TRAITS.items():
        cells = cells * len(values) + levels[trait]
    # White space between two tokens, or a new text, starts a chain.
    spaces = np.append(0, np.cumsum(_SPACE[data], dtype=np.int64))
    return cells, starts, ends, np.flatnonzero(leads | (np.append(1, spaces[starts[1:]] - spaces[ends[:-1]]) > 0))


def cell_features(cells: np.ndarray) -> np.ndarray:
    """What the field knows of the tokens in each cell."""
    t = {}
    for trait, values in reversed(_TRAITS.items()):
        cells, level = np.divmod(cells, len(values))
        t[trait] = values[level]
    length, long, mixed = t["size"] / 10, t["size"] >= 8, (t["digits"] > 0) & (t["digits"] < 1)
    return np.column_stack([
        np.ones(len(length)), length, long, t["size"] >= 12, t["size"] >= 16, t["digits"], t["upper"], t["lower"], mixed, t["hex"], t["changes"], t["odd"], t["odd"] * length,
        t["assigned"], t["quoted"], t["assigned"] * t["odd"], t["assigned"] * long, t["assigned"] * long * t["odd"], t["assigned"] * mixed * length, t["previous"], t["following"], t["look"],
    ])


@dataclass(frozen=True)
class SecretTagger:
    """A fitted field, and how rare each pair of byte classes is in the texts it was fitted on."""

    model: chain_crf.ChainModel
    oddness: np.ndarray

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, start, end) in characters of the secrets that the field tags."""
        cells, starts, ends, chains = token_cells(data, offsets, self.oddness, code_shares(data, offsets))
        if not len(cells):
            return []
        seen, which = np.unique(cells, return_inverse=True)
        nodes = self.model.nodes(cell_features(seen))[which]
        nodes[chains, INSIDE] = -np.inf
        tags = chain_crf.best_labels(nodes, chains, self.model.transitions)
        begins = np.flatnonzero(tags == BEGIN)
        if not len(begins):
            return []
        # A secret goes on over the tokens tagged inside that follow it.
        stops = np.append(np.flatnonzero(tags != INSIDE), len(tags))
        lasts = stops[np.searchsorted(stops, begins, side="right")] - 1
        text = np.searchsorted(offsets, starts[begins], side="right") - 1
        first, last = _character_places(data, offsets, starts[begins]), _character_places(data, offsets, ends[lasts] - 1) + 1
        return list(zip(text.tolist(), first.tolist(), last.tolist()))


def _character_places(data: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Characters before each byte place, counted from its text's start."""
    if not len(places):
        return places
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    text = np.searchsorted(offsets, places, side="right") - 1
    return characters[places] - characters[offsets[text]]


def _made_over(text: str, a: int, b: int) -> Iterator[tuple[str, int, int]]:
    """A named finding with other values: (text around it, start and end of the secret in it; equal if none)."""
    before, after = text[max(0, a - 40) : a], text[b : b + 20]
    draw = random.Random(zlib.crc32(text[max(0, a - 40) : b].encode()))
    words = [w for w in text[:2000].split() if w.isalpha()] or ["value"]
    letters, digits = string.ascii_lowercase, string.digits
    for alphabet in (letters, letters, string.ascii_letters, letters + digits, string.ascii_letters + digits, string.ascii_letters + digits + "+/_"):
        value = "".join(draw.choices(alphabet, k=draw.randint(8, 40)))
        yield before + value + after, len(before), len(before) + len(value)
    for value in (*draw.choices(words, k=4), "_".join(draw.choices(words, k=2)), "".join(draw.choices(digits, k=draw.randint(1, 8))), f"20{draw.randint(10, 40)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}"):
        yield before + value + after, 0, 0


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_CLASSES**2, np.int64)
    for part in slices(batches, "text"):
        data, offsets = flat_bytes(part.column("text"))
        within = _TOKEN[data]
        within[1:] &= within[:-1]
        within[offsets[:-1][offsets[:-1] < len(data)]] = False
        total += np.bincount(_pairs(data)[within], minlength=_CLASSES**2)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"pair": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})


def _tags(ends: np.ndarray, chains: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Tags of tokens, given the byte places of secrets."""
    hit = np.zeros(len(ends), bool)
    for a, b in spans:
        hit[np.searchsorted(ends, a, side="right") : np.searchsorted(ends, b, side="right")] = True
    follows = np.append(False, hit[:-1])
    follows[chains] = False
    return np.where(hit, np.where(follows, INSIDE, BEGIN), OUTSIDE)


def _byte_places(texts: Sequence[str], offsets: np.ndarray, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Places in the joined bytes of all texts, from (text, start, end) in characters."""
    place = lambda i, at: int(offsets[i]) + len(texts[i][:at].encode())
    return [(place(i, a), place(i, b)) for i, a, b in spans]


def _cell_counts(cells: np.ndarray, chains: np.ndarray, tags: np.ndarray, shown: bool) -> pa.RecordBatch:
    """How often each cell occurs with its tag and those of its neighbours in the chain."""
    leads = np.zeros(len(cells) + 1, bool)
    leads[chains] = leads[-1] = True
    before = np.where(leads[:-1], NO_TAG, np.append(NO_TAG, tags[:-1]))
    after = np.where(leads[1:], NO_TAG, np.append(tags[1:], NO_TAG))
    seen, n = np.unique(((cells * 4 + before) * 4 + tags) * 4 + after, return_counts=True)
    return pa.RecordBatch.from_pydict({"shown": pa.array([shown] * len(seen), pa.bool_()), "cell": pa.array(seen, pa.int64()), "n": pa.array(n, pa.int64())})


def fit_secret_tagger(docs: DataFrame) -> SecretTagger | None:
    """Fit on every token of all texts; None if the patterns find nothing in them.

    The tokens are counted by cell and neighbouring tags where they lie. Only the sums, whose number
    the cells bound whatever the size of the corpus, come together for the fit.
    """
    texts = docs.select("text")
    counts = np.zeros(_CLASSES**2)
    for pair, n in texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    table = counts.reshape(_CLASSES, _CLASSES) + 0.5
    oddness = np.rint(-1000 * np.log(table / table.sum(1, keepdims=True))).astype(np.int64).ravel()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            data, offsets = flat_bytes(part.column("text"))
            look = code_shares(data, offsets)
            cells, _, ends, chains = token_cells(data, offsets, oddness, look)
            if not len(cells):
                continue
            named = [(i, a, b) for i, t in enumerate(texts) for a, b in named_values(t)]
            found = named + [(i, a, b) for i, t in enumerate(texts) for kind, a, b in pattern_spans(t) if kind != "assign"]
            yield _cell_counts(cells, chains, _tags(ends, chains, _byte_places(texts, offsets, found)), False)
            shown = [(i, *made) for i, a, b in named for made in _made_over(texts[i], a, b)]
            if shown:
                source, texts, begins, stops = zip(*shown)
                data, offsets = flat_bytes(pa.array(texts))
                cells, _, ends, chains = token_cells(data, offsets, oddness, look[list(source)])
                spans = [(i, a, b) for i, (a, b) in enumerate(zip(begins, stops)) if a < b]
                yield _cell_counts(cells, chains, _tags(ends, chains, _byte_places(texts, offsets, spans)), True)

    summed = texts.mapInArrow(rows, "shown boolean, cell long, n long").groupBy("shown", "cell").agg(F.sum("n").alias("n")).toArrow().sort_by([("shown", "ascending"), ("cell", "ascending")])
    shown, cells, weights = (summed.column(c).to_numpy() for c in ("shown", "cell", "n"))
    cells, before, tags, after = cells // 64, cells // 16 % 4, cells // 4 % 4, cells % 4
    if not (tags == BEGIN).any():
        return None
    ordinary = ~shown.astype(bool) & (tags == OUTSIDE)
    telling = weights[~ordinary].sum()
    weights = np.where(ordinary, weights * min(1.0, ORDINARY_WEIGHT * telling / max(weights[ordinary].sum(), 1)), weights)
    return SecretTagger(chain_crf.fit_counts(cell_features(cells), before, tags, after, weights, 3), oddness)


def find_secrets(docs: DataFrame, tagger: SecretTagger | None) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to every row of ``docs``.

    Places count characters of the whole text; ends are exclusive. All findings of ``PATTERNS`` are
    there, and the field's own ones where they touch none of those. Null and empty texts have none.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = part.column("text").to_pylist()
            found = [pattern_spans(t or "") for t in texts]
            added: dict[int, list[tuple[str, int, int]]] = {}
            for text, a, b in tagger.spans(*flat_bytes(part.column("text"))) if tagger else ():
                if all(b <= x or y <= a for _, x, y in found[text]):
                    added.setdefault(text, []).append((LEARNED, a, b))
            for text, more in added.items():
                order = [*PATTERNS, LEARNED]
                found[text] = sorted(found[text] + more, key=lambda s: (s[1], order.index(s[0])))
            spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in f] for f in found], _SPANS)
            yield pa.RecordBatch.from_arrays([*part.columns, spans], names=[*part.schema.names, "secrets"])

    docs = docs.drop("secrets")
    return docs.mapInArrow(rows, T.StructType([*docs.schema.fields, T.StructField("secrets", T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long")))]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_report(found: DataFrame) -> DataFrame:
    """One flat row per document from :func:`find_secrets`: counts by pattern, all spans, and a digest of the patterns' spans."""
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(write(F.filter("secrets", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"),
        write(F.col("secrets")).alias("spans"),
        count(LEARNED).alias("n_learned"),
    )
