"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without a regular expression.  Every code point of a
batch gets a class (letter, number, white space before a word, ...), and every
class is a function from the tokeniser's state to its next state.  Composing
these functions is associative, and the few functions that compositions can give
are numbered beforehand, so a scan over long lanes of text finds the state at
each character with table lookups only.  Pieces start where the state says so.

Pieces are merged once and then come from a cache.  Encoded rows keep the byte
offset at which each token ends; decoding places all tokens of a batch by them.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflux.sources.tables import read_table

BATCH_CHARS = 1 << 18  # characters that are classified together; a worker holds about 100 bytes for each
CACHED_PIECES = 1 << 18
LANE = 256

# Classes of characters.  A quote opens a contraction of one or two letters if a piece can start at it.
LETTER, NUMBER, SYMBOL, QUOTE1, QUOTE2, LEAD, BREAK, SPACE, END = range(9)
# States after a character: inside a piece of one kind, after a leading space,
# one or two letters before a contraction ends, or at the end of a piece.
IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, IN_SPACES, AFTER_LEAD, ONE_MORE, TWO_MORE, DONE = range(8)

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# First and last code points of the letters and numbers that Unicode 16 added.
NEWER_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F,
    0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390,
    0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460,
    0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0,
    0x1E5F0),
]
NEWER_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]


def _next_state(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of this class, and whether a piece starts at it."""
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (DONE if state == ONE_MORE else ONE_MORE), False
    if kind in (QUOTE1, QUOTE2) and state not in (IN_SYMBOLS, AFTER_LEAD):
        return (ONE_MORE if kind == QUOTE1 else TWO_MORE), True
    if kind in (LEAD, BREAK, END):
        return (AFTER_LEAD if kind == LEAD else DONE), True
    into = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACE: IN_SPACES}.get(kind, IN_SYMBOLS)
    return into, not (state == into or state == AFTER_LEAD and into != IN_SPACES)


@lru_cache(1)
def _machine() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that compositions give (by number), the composition table, and the starts by state and class.

    Functions 0 to 8 are those of the classes; the last one is the identity.
    """
    moves = [tuple(_next_state(s, kind)[0] for s in range(8)) for kind in range(9)]
    functions, at = list(moves), 0
    while at < len(functions):
        for move in moves:
            both = tuple(move[s] for s in functions[at])
            if both not in functions[9:] and both not in functions[:9]:
                functions.append(both)
        at += 1
    functions.append(tuple(range(8)))
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    starts = np.array([[_next_state(s, kind)[1] for kind in range(9)] for s in range(8)])
    return np.array(functions, np.uint8), compose, starts


def _scan(steps: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Running composition of function numbers: lanes side by side first, then across lanes."""
    identity = len(compose) - 1
    lanes = -(-len(steps) // LANE)
    grid = np.full(lanes * LANE, identity, np.uint8)
    grid[: len(steps)] = steps
    grid = np.ascontiguousarray(grid.reshape(lanes, LANE).T)
    for i in range(1, LANE):
        grid[i] = compose[grid[i - 1], grid[i]]
    if lanes > 1:
        before = _scan(grid[-1][:-1], compose)
        grid[:, 1:] = compose[before[None, :], grid[:, 1:]]
    return grid.T.ravel()[: len(steps)]


@lru_cache(1)
def _kinds() -> np.ndarray:
    """LETTER, NUMBER, SYMBOL or SPACE for every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], SYMBOL) for c in range(sys.maxunicode + 1)), np.uint8)
    for kind, ranges in ((LETTER, NEWER_LETTERS), (NUMBER, NEWER_NUMBERS)):
        for first, last in ranges:
            kinds[first : last + 1] = kind
    kinds[WHITE_SPACE] = SPACE
    return kinds


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in ``points``, the code points of several texts, each with one more at ``ends`` that closes it."""
    kinds = _kinds()[points]
    kinds[ends] = END
    after = np.append(kinds[1:], END)
    last_space = (kinds == SPACE) & (after != SPACE) & (after != END)
    kinds[last_space] = np.where(points[last_space] == 0x20, LEAD, BREAK)
    quotes = np.flatnonzero((points == ord("'")) & (after == LETTER))
    if len(quotes):
        one = points[quotes + 1]
        two = points[np.minimum(quotes + 2, len(points) - 1)]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE1
        for a, b in ("re", "ve", "ll"):
            kinds[quotes[(one == ord(a)) & (two == ord(b)) & (after[np.minimum(quotes + 1, len(points) - 1)] == LETTER)]] = QUOTE2
    functions, compose, starts = _machine()
    states = functions[_scan(kinds, compose), DONE]
    return starts[np.append(DONE, states[:-1]), kinds] & (kinds != END)


class BytePairs(dict):
    """A vocabulary, and a cache from pieces to numbers that stand for their tokens."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        by_id = {rank: token for token, rank in self.ranks.items()}
        self.tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.ids, self.firsts = array("i"), array("q", [0])  # the tokens of all cached pieces; where each piece's begin

    def __missing__(self, piece: bytes) -> int:
        self.ids.extend(self.merge(piece))
        self.firsts.append(len(self.ids))
        self[piece] = number = len(self.firsts) - 2
        return number

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours with the lowest rank, the first of several, until none can be joined."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts here; 0: joined to another
        heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                joined = piece[i : end[stop]]
                if joined in ranks:
                    heapq.heappush(heap, (ranks[joined], i, end[stop]))
            if i and (joined := piece[before[i] : stop]) in ranks:
                heapq.heappush(heap, (ranks[joined], before[i], stop))
        return [ranks[piece[i : end[i]]] for i in range(n) if end[i]]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts, the byte offset in its text at which each ends, and the number of tokens per text."""
        if len(self) > CACHED_PIECES:
            self.clear()
            self.ids, self.firsts = array("i"), array("q", [0])
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        at = np.cumsum(widths) - widths
        starts = np.flatnonzero(piece_starts(points, ends))
        text_ends = at[ends]
        text_of = np.searchsorted(ends, starts)
        stops = np.minimum(np.append(at[starts[1:]], len(joined) and at[-1])[: len(starts)], text_ends[text_of])
        data = joined.encode()
        pieces = map(data.__getitem__, map(slice, at[starts].tolist(), stops.tolist()))
        numbers = np.fromiter(map(self.__getitem__, pieces), np.int64, len(starts))
        firsts = np.array(self.firsts)
        counts = firsts[numbers + 1] - firsts[numbers]
        ids = np.array(self.ids, np.int32)[np.repeat(firsts[numbers] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        per_text = np.bincount(np.repeat(text_of, counts), minlength=len(texts))
        ended = np.cumsum(self.lengths[ids])
        sizes = text_ends - np.append(0, text_ends[:-1] + 1)
        return ids, (ended - np.repeat(np.cumsum(sizes) - sizes, per_text)).astype(np.int32), per_text

    def decode(self, ids: np.ndarray, ends: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts and the size of each, from ids and the offsets at which tokens end."""
        last = np.cumsum(per_text) - 1
        sizes = np.where(per_text > 0, ends[last] if len(ends) else 0, 0).astype(np.int64)
        lengths = self.lengths[ids]
        placed = ends - lengths + np.repeat(np.cumsum(sizes) - sizes, per_text)
        source = np.repeat(self.offsets[ids] - placed, lengths) + np.arange(sizes.sum())
        return self.bytes[source], sizes


@lru_cache(2)
def _loaded(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``most``; a larger row stands alone."""
    first, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


def _numbered(rows: DataFrame, names: list[str]) -> DataFrame:
    """These columns as ``c0``, ``c1`` and so on: mapInArrow takes no input column with a dot in its name."""
    exact = ["`" + name.replace("`", "``") + "`" for name in names]
    return rows.select(*[F.col(name).alias(f"c{i}") for i, name in enumerate(exact)])


def _kept(docs: DataFrame, names: set[str]) -> list[T.StructField]:
    return [field for field in docs.schema.fields if field.name not in names]


def encode_texts(docs: DataFrame, rank_path: str, text_col: str = "text") -> DataFrame:
    """The input columns but the text, with ``token_ids`` and ``token_ends`` (byte offsets) of the whole text.

    ``rank_path`` names a file of base64 tokens and ranks that the driver can
    read.  A null or empty text has no tokens.  Input columns named like the new
    ones are replaced.  Rows keep their number and order.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()
    kept = _kept(docs, {text_col, "token_ids", "token_ends"})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(rank_file)
        for batch in batches:
            texts = batch.column(len(kept))
            for a, b in _slices(pc.utf8_length(texts).fill_null(0).to_numpy(), BATCH_CHARS):
                ids, ends, counts = vocabulary.encode([t or "" for t in texts.slice(a, b - a).to_pylist()])
                own = [batch.column(i).slice(a, b - a) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*own, _lists(ids, counts), _lists(ends, counts)], names=names)

    whole = T.ArrayType(T.IntegerType())
    schema = T.StructType([*kept, T.StructField("token_ids", whole), T.StructField("token_ends", whole)])
    names = schema.names
    return _numbered(docs, [*[f.name for f in kept], text_col]).mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, rank_path: str) -> DataFrame:
    """The input columns with ``decoded``: the bytes that ``token_ids`` and ``token_ends`` stand for."""
    with open(rank_path, "rb") as file:
        rank_file = file.read()
    kept = _kept(encoded, {"decoded"})
    ids_at, ends_at = ([f.name for f in kept].index(name) for name in ("token_ids", "token_ends"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(rank_file)
        for batch in batches:
            counts = np.diff(batch.column(ids_at).offsets.to_numpy())
            for a, b in _slices(counts, BATCH_CHARS // 4):
                part = batch.slice(a, b - a)
                ids, ends = (part.column(i).flatten().to_numpy() for i in (ids_at, ends_at))
                data, sizes = vocabulary.decode(ids, ends, counts[a:b])
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                texts = pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=names)

    schema = T.StructType([*kept, T.StructField("decoded", T.BinaryType())])
    names = schema.names
    return _numbered(encoded, [f.name for f in kept]).mapInArrow(decode, schema)


def tokenizer_file(folder: str | None = None) -> str:
    """The rank file of the vocabulary for many languages, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, base_dir: str, rank_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    path = rank_path or tokenizer_file()
    encoded = encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), path)
    return decode_tokens(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
