"""Remove passages that also stand in an earlier document.

A byte goes if any run of 50 bytes that covers it also starts in a document with
a smaller id.  Equal runs must meet in one task, yet no task can hold all texts, so
runs are dealt out by content.  The 26-byte sequence of the smallest hash inside a
run, with the 12 bytes on its longer side, is the run's anchor.  Neighbouring runs
mostly share their anchor and travel as one piece of up to 62 bytes.

Most anchors stand in one document only.  So the hashes travel first, and then
only pieces around anchors that at least two documents have.

Of equal pieces in one batch of documents only those of the smallest id travel;
the others are known to be repeated.  So a passage in a third of all documents
costs each batch one piece, not one per document.  Where pieces meet, merged
Burrows-Wheeler transforms (see ``burrows_wheeler``) find the runs that pieces
with different ends have in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.burrows_wheeler import equal_prefixes
from keyflux.sources.tables import read_table

RUN = 50  # bytes
CORE = 26
SIDE = (RUN - CORE) // 2  # every run has this many bytes on at least one side of its core
BATCH_BYTES = 1 << 24  # whose equal pieces travel once
CUT_BYTES = 1 << 15  # cut at once, in the processor's cache; a longer text is cut alone
BUCKET_BYTES = 1 << 22
MERGED_PIECES = 500  # merged at once, so that a merge works in the processor's cache; one anchor's may be more
PLACE_BITS = 32
CODEC = pa.Codec("zstd", compression_level=6)


def _cores(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of bytes, its core: hash in the upper bits, place in the lower; the first of equal ones.

    With it a hash of the 16 bytes from each place on.
    """
    h = data.astype(np.uint64)
    parts, size, factor = [], 1, np.uint64(0x9E3779B97F4A7C15)
    while size < 16:
        h = h[:-size] * factor + h[size:]
        h ^= h >> np.uint64(29)
        size, factor = size * 2, factor ^ np.uint64(size << 40)
        parts.append(h)
    pair, eight, sixteen = parts[0], parts[2], parts[3]
    n = len(data) - CORE + 1
    h = (sixteen[:n] * factor + eight[16 : 16 + n]) * factor + pair[24 : 24 + n]
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x94D049BB133111EB)
    h &= np.uint64((1 << 64) - (1 << PLACE_BITS))
    low = h | np.arange(n, dtype=np.uint64)
    for step in (1, 2, 4, 8, 9):  # the smallest of 2, 4, 8, 16 and then 25 neighbours
        low = np.minimum(low[:-step], low[step:])
    return low, sixteen


def _lookup(known: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the places of those values that are in ``known``, which is sorted only once.

    A table of lower bits turns most of the others away before the search.
    """
    known = np.sort(known)
    bits = (1 << 20) - 1
    seen = np.zeros(bits + 1, bool)
    seen[known & bits] = True

    def places(values: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(seen[values & bits])
        values = values[maybe]
        return maybe[known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values] if len(known) else maybe

    return places


def cut_pieces(data: np.ndarray, sizes: np.ndarray, anchors: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Anchor hash (63 bits), text number, start and end of each piece of texts that stand one after the other in ``data``.

    With ``anchors``, the lower halves of hashes, only of pieces around one of these.
    """
    ends = np.cumsum(sizes)
    cuts = np.flatnonzero(np.diff(ends // CUT_BYTES, append=-1)) + 1
    among = None if anchors is None else _lookup(anchors)
    found, text, begin = [], 0, 0
    for cut in cuts.tolist():
        anchor, number, start, end = _cut(data[begin : ends[cut - 1]], sizes[text:cut])
        kept = among(anchor.astype(np.int32)) if among else slice(None)
        found.append((anchor[kept], number[kept] + text, start[kept] + begin, end[kept] + begin))
        text, begin = cut, int(ends[cut - 1])
    return tuple(map(np.concatenate, zip(*found)))


def _cut(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < RUN:
        return (np.zeros(0, np.int64),) * 4
    low, sixteen = _cores(data)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(text[: len(low)] == text[RUN - 1 :])  # runs within one text
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    low, text = low[starts], text[starts]
    core = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    left = core - starts >= SIDE
    new = np.flatnonzero(np.append(True, (core[1:] != core[:-1]) | (left[1:] != left[:-1]) | (text[1:] != text[:-1])))
    last = np.append(new[1:], len(starts)) - 1
    at = core[new] - SIDE * left[new]
    factor = np.uint64(0x9E3779B97F4A7C15)
    anchor = (sixteen[at] * factor + sixteen[at + 16]) * factor + sixteen[at + CORE + SIDE - 16]
    anchor = (anchor ^ (anchor >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (anchor >> np.uint64(1)).astype(np.int64), text[new], starts[new], starts[last] + RUN


def _joined(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each owner with those that touch or overlap made one."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    base = np.cumsum(np.append(0, owner[1:] != owner[:-1])) << 40  # keeps owners apart in one running maximum
    reached = np.maximum.accumulate(base + end) if len(end) else end
    first = np.append(True, base[1:] + start[1:] > reached[:-1])[: len(start)]
    last = np.append(np.flatnonzero(first)[1:], len(start)) - 1 if len(start) else np.zeros(0, np.int64)
    return owner[first], start[first], (reached - base)[last]


def _packed(values: np.ndarray | bytes) -> bytes:
    """Compressed; of numbers first all lowest bytes, then the next ones, as the upper bytes are mostly alike."""
    if isinstance(values, np.ndarray):
        values = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return CODEC.compress(values, asbytes=True)


def _unpacked(packed: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(CODEC.decompress(packed, count * size), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _bucket_of(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets come from the upper half of an anchor, so that the lower one tells those of a bucket apart."""
    return (anchor >> PLACE_BITS) % buckets


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bytes, np.ndarray]]:
    """Documents in order of their ids, with their joined bytes and the size of each."""
    for batch in batches:
        batch = batch.dropna(subset=["id", "text"]).sort_values("id", kind="stable")
        texts = [t.encode() for t in batch["text"]]
        lengths = np.array([len(t) for t in texts], np.int64)
        number = np.cumsum(lengths) // BATCH_BYTES
        for p in np.unique(number):
            own = np.flatnonzero(number == p)
            yield batch.iloc[own], b"".join(texts[i] for i in own), lengths[own]


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for own in np.split(order, cuts[1:]) if len(order) else ():
        yield int(bucket[own[0]]), own


def _anchors_of(buckets: int):
    """A function from batches of documents to packed rows of anchors and their documents.

    An anchor that several documents of a batch have travels once to its bucket
    (``known`` 0).  That these documents share it is known, and goes to any bucket.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs, data, sizes in _parts(batches):
            anchor, text = cut_pieces(np.frombuffer(data, np.uint8), sizes)[:2]
            owner = docs["id"].to_numpy(np.int64)[text]
            order = np.argsort(anchor, kind="stable")  # owners stay in order
            anchor, owner = anchor[order], owner[order]
            first = np.flatnonzero(np.diff(anchor, prepend=-1))
            last = np.append(first[1:], len(anchor)) - 1
            shared = np.repeat(owner[first] != owner[last], last - first + 1)
            rows = []
            for known, chosen, deal in ((0, first, _bucket_of(anchor, buckets)), (1, np.flatnonzero(shared), owner % buckets)):
                for bucket, own in _by_bucket(deal[chosen]):
                    own = chosen[own]
                    own = own[np.argsort(owner[own], kind="stable")]
                    rows.append((bucket, known, len(own), _packed(anchor[own].astype(np.uint32)), _packed(owner[own])))
            yield pd.DataFrame(rows, columns=["bucket", "known", "count", "anchors", "owners"])

    return gather


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents and their anchors that another document has too."""
    anchor, owner = (
        np.concatenate([_unpacked(x, n, kind) for x, n in zip(rows[name], rows["count"])])
        for name, kind in (("anchors", np.uint32), ("owners", np.int64))
    )
    known = np.repeat(rows["known"].to_numpy() == 1, rows["count"])
    _, group, count = np.unique(anchor[~known], return_inverse=True, return_counts=True)
    told = known.copy()
    told[~known] = count[group] > 1
    # One that its batch alone shares is met once here, but known there for all of its documents.
    return pd.DataFrame({"id": owner[told], "anchor": anchor[told].view(np.int32)})


def _pieces_of(buckets: int):
    """A function from batches of documents to packed rows: pieces by bucket, and spans already known to repeat.

    Only pieces around the documents' ``anchors`` count.  A row of spans has no
    ``bytes``; it goes to any bucket.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs, data, sizes in _parts(b[b["anchors"].notna()] for b in batches):
            yield work(docs["id"].to_numpy(np.int64), data, sizes, np.concatenate(docs["anchors"].to_list()))

    def work(ids: np.ndarray, data: bytes, sizes: np.ndarray, anchors: np.ndarray) -> pd.DataFrame:
        anchor, text, start, end = cut_pieces(np.frombuffer(data, np.uint8), sizes, anchors)
        owner, first_of = ids[text], {}
        pieces = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
        first = np.array([first_of.setdefault(p, i) for p, i in zip(pieces, owner.tolist())], np.int64)
        offset = (np.cumsum(sizes) - sizes)[text]
        start, end, known = start - offset, end - offset, owner > first
        spans = _joined(owner[known], start[known], end[known])
        rows = []
        for part in np.array_split(np.stack([spans[0], spans[1] << PLACE_BITS | spans[2]]), -(-len(spans[0]) // 10000) or 1, axis=1):
            if part.size:
                rows.append((int(part[0, 0] % buckets), part.shape[1], _packed(part), None))
        travel = np.flatnonzero(~known)
        for bucket, own in _by_bucket(_bucket_of(anchor[travel], buckets)):
            own = travel[own]
            numbers = np.stack([anchor[own] & ((1 << PLACE_BITS) - 1), owner[own], start[own], (end - start)[own]])
            rows.append((bucket, len(own), _packed(numbers), _packed(b"".join(pieces[i] for i in own))))
        return pd.DataFrame(rows, columns=["bucket", "count", "numbers", "bytes"])

    return gather


def repeated_runs(anchor: np.ndarray, owner: np.ndarray, start: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and end of the spans of these pieces that also stand in a piece of a smaller owner."""
    number: dict[bytes, int] = {}
    text = np.array([number.setdefault(p, len(number)) for p in pieces], np.int64)
    strings = list(number)
    least = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(least, text, owner)
    runs = np.array([len(s) - RUN + 1 for s in strings], np.int64)
    begin = np.cumsum(runs) - runs
    smallest = np.repeat(least, runs)  # the smallest owner of each run of each distinct piece
    anchor_of = np.zeros(len(strings), np.int64)
    anchor_of[text] = anchor
    _, group, count = np.unique(anchor_of, return_inverse=True, return_counts=True)
    varied = np.argsort(group, kind="stable")
    varied = varied[count[group[varied]] > 1]  # only pieces around one anchor can have runs in common
    ends = np.flatnonzero(np.diff(group[varied], append=-1)) + 1
    cuts = ends[np.flatnonzero(np.diff(ends // MERGED_PIECES, append=-1))]
    for near in np.split(varied, cuts[:-1]) if len(varied) else ():
        shifted = [(np.frombuffer(strings[i], np.uint8) + 1).astype(np.uint8).tobytes() for i in near]
        equal = equal_prefixes(shifted, RUN)
        sizes = np.array([len(s) + 1 for s in shifted])
        inside = np.arange(runs[near].sum()) - np.repeat(np.cumsum(runs[near]) - runs[near], runs[near])
        group = equal[np.repeat(np.cumsum(sizes) - sizes, runs[near]) + inside]
        place = np.repeat(begin[near], runs[near]) + inside
        lowest = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, group, smallest[place])
        smallest[place] = lowest[group]
    own = np.repeat(np.arange(len(pieces)), runs[text])
    inside = np.arange(len(own)) - np.repeat(np.cumsum(runs[text]) - runs[text], runs[text])
    gone = smallest[np.repeat(begin[text], runs[text]) + inside] < owner[own]
    at = start[own][gone] + inside[gone]
    return _joined(owner[own][gone], at, at + RUN)


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """All repeated spans that the rows of one bucket hold or show."""
    found, numbers, pieces = [], [], []
    for count, packed, text in zip(rows["count"], rows["numbers"], rows["bytes"]):
        width = 2 if text is None else 4
        own = _unpacked(packed, width * count, np.int64).reshape(width, count)
        if text is None:
            found.append(own)
            continue
        ends = np.cumsum(own[3])
        data = CODEC.decompress(text, int(ends[-1]), asbytes=True)
        pieces += [data[a:b] for a, b in zip((ends - own[3]).tolist(), ends.tolist())]
        numbers.append(own[:3])
    if numbers:
        anchor, owner, start = np.concatenate(numbers, axis=1)
        _, group, count = np.unique(anchor, return_inverse=True, return_counts=True)
        kept = np.flatnonzero(count[group] > 1)
        owner, start, end = repeated_runs(anchor[kept], owner[kept], start[kept], [pieces[i] for i in kept])
        found.append(np.stack([owner, start << PLACE_BITS | end]))
    return pd.DataFrame(dict(zip(("id", "span"), np.concatenate(found, axis=1))))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` of every document with bytes to remove; a span is start << 32 | end, and spans may overlap."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    total = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    named = rows.select(F.col("_id").cast("long").alias("id"), F.col("_text").alias("text"))
    sent = named.mapInPandas(_anchors_of(buckets), "bucket long, known int, count long, anchors binary, owners binary")
    shared = sent.groupBy("bucket").applyInPandas(_shared, "id long, anchor int")
    anchors = shared.groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    told = rows.join(anchors, F.col("_id") == F.col("id"), "left").select(
        F.col("_id").cast("long").alias("id"), F.when(F.col("anchors").isNotNull(), F.col("_text")).alias("text"), "anchors"
    )
    packed = told.mapInPandas(_pieces_of(buckets), "bucket long, count long, numbers binary, bytes binary")
    return packed.groupBy("bucket").applyInPandas(_meet, "id long, span long").groupBy("id").agg(F.collect_list("span").alias("spans"))


def drop_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Spans that touch or overlap count once.  What repeats is judged on the input,
    not on what is left.  Runs never cross documents, and a run repeated only
    within one document stays.  A null text counts as empty.  Rows that share an
    id are one document, a row without an id neither loses bytes nor makes
    others lose any.  Bytes are cut without regard to characters.
    """

    @F.pandas_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            data = np.frombuffer((text or "").encode(), np.uint8)
            own = np.array([] if own is None else own, np.int64)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.minimum(own >> PLACE_BITS, len(data)), 1)
            np.add.at(change, np.minimum(own & ((1 << PLACE_BITS) - 1), len(data)), -1)
            gone = np.cumsum(change)[:-1] > 0
            rows.append((data[~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    text = F.coalesce("_text", F.lit(""))
    touched = F.col("spans").isNotNull()
    zero = F.lit(0).cast("long")
    cut = without(F.when(touched, F.col("_text")), "spans")
    return (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(repeated_spans(docs, id_col, text_col), F.col("_id") == F.col("id"), "left")
        .select("_id", text.alias("_text"), touched.alias("_touched"), cut.alias("c"))
        .select(
            F.col("_id").alias(id_col),
            F.when(F.col("_touched"), F.col("c.kept")).otherwise(F.encode("_text", "UTF-8")).alias("kept"),
            F.octet_length("_text").cast("long").alias("n_bytes"),
            F.when(F.col("_touched"), F.col("c.n_removed")).otherwise(zero).alias("n_removed"),
            F.when(F.col("_touched"), F.col("c.n_spans")).otherwise(zero).alias("n_spans"),
        )
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes every document loses to passages of earlier ones, and a digest of what is left."""
    left = drop_repeated(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
