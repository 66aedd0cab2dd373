"""Find e-mail and IP addresses, card and phone numbers in whole texts.

Exact patterns find the common forms.  A character tagger adds forms that they
miss: a phone number without ``+``, an address with ``(at)`` or ``[dot]``, a card
number with unusual separators.  It learns them from the corpus's own spans, set in
their surroundings in such forms, and from dates, amounts and serial numbers in the
same places, which are no personal data.  It reads overlapping windows; each character takes its tag from the
window in which it stands farthest from an edge, and spans are read from the tags
of the whole text.  An added span must pass the same checks of its digits as one
that a pattern found, stand free of other letters and digits, and overlap no
span of the patterns.

Every such span holds a digit, an @ or an "at" in brackets, so windows without
them need no tagging.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.sequence_tagger import Tagger, character_classes
from keyflux.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
TRAINING_DOCS, TRAINING_WINDOWS = 6000, 1500  # largest numbers that training uses
WINDOWS_AT_ONCE = 4096

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
TELLING = re.compile(r"[0-9@]|[\[(]at[\])]")
HIDDEN_AT = re.compile(r" ?[\[(](?:at|@)[\])] ?| ?@ ?")
HIDDEN_DOT = re.compile(r" ?[\[(](?:dot|\.)[\])] ?| \. ")
VARIANTS = 24  # rewritten copies of each labelled span in training
# No match of the address pattern can start inside a run of digits, so it is not tried there.
SHAPES = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

Span = tuple[int, int, int]  # kind, start, end in code points


def _digits(found: str) -> list[int]:
    return [int(c) for c in found if "0" <= c <= "9"]


def is_valid(kind: str, found: str) -> bool:
    """Whether the numbers in a span of this kind can be real."""
    digits = _digits(found)
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(re.fullmatch("[0-9]+", p) and len(p.lstrip("0")) < 4 and int(p) <= 255 for p in parts)
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return "@" in found[1:-1] and "." in found.partition("@")[2]


def is_plausible(kind: str, found: str) -> bool:
    """Whether a span in an unusual form is valid once its marks are undone; phones need ten digits and a mark among them."""
    if kind == "phone":
        return re.fullmatch(r"[0-9+(][0-9 ()./-]+[0-9]", found) is not None and not found.isdigit() and 10 <= len(_digits(found)) <= 15
    if kind == "card":
        return re.fullmatch(r"[0-9]([^0-9A-Za-z]{0,2}[0-9])+", found) is not None and is_valid(kind, found)
    plain = HIDDEN_DOT.sub(".", HIDDEN_AT.sub("@", found))
    if kind == "email":
        return list(_emails(plain)) == [(0, len(plain))]
    return is_valid(kind, plain)


def unusual_form(kind: int, found: str, rng: random.Random) -> tuple[int, str]:
    """A span's content in a form that the patterns miss, or something else with digits (kind -1) in its place."""

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    if rng.random() < 0.3:
        day = f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        clock = f"{rng.randint(0, 23):02}:{digits(2)}:{digits(2)}"
        amount = f"{rng.randint(1, 999)},{digits(3)}.{digits(2)}"
        version = f"{rng.randint(0, 20)}.{rng.randint(0, 20)}.{rng.randint(0, 99)}"
        return -1, rng.choice([day, f"{day} {clock}", clock, amount, version, digits(rng.randint(1, 12)), f"{digits(3)}-{digits(3)}", f"({day[:4]})"])
    if kind == 0:
        name, _, domain = found.partition("@")
        name += rng.choice(["", digits(1), digits(2)])
        domain = rng.choice(["", f"{name}.", f"post{digits(1)}."]) + domain
        at = rng.choice([" (at) ", " [at] ", "(at)", "[at]", " @ "])
        dot = rng.choice([" [dot] ", "[dot]", "(dot)", "[.]"]) if at != " @ " and rng.random() < 0.5 else "."
        return kind, name + at + domain.replace(".", dot)
    if kind == 1:
        return kind, rng.choice(["[.]", "(.)", " . ", "[dot]"]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == 2:
        own = digits(16)
        return kind, rng.choice([".", "/", "_", " - ", ":"]).join(own[i : i + 4] for i in range(0, 16, 4))
    area, first, last = digits(3), digits(3), digits(4)
    return kind, rng.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"{area} {first} {last}",
                             f"001 {area} {first} {last}", f"0{area}/{first}{last}"])


def _rewritten(text: str, tags: np.ndarray, spans: list[Span]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows around each span with something else in its place, and their tags."""
    for kind, a, b in spans:
        rng = random.Random(text[max(0, a - WINDOW) : b])
        for _ in range(VARIANTS):
            new, form = unusual_form(kind, text[a:b], rng)
            start = max(0, a - rng.randint(0, WINDOW - 30))
            x = character_classes(text[start:a] + form + text[b : b + WINDOW])
            y = np.concatenate([tags[start:a], np.full(len(form), new + 1, np.uint8), tags[b : b + WINDOW]])
            yield tuple(np.append(part, np.zeros(WINDOW, np.uint8))[:WINDOW] for part in (x, y))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As a search for a local part, an @ and a domain would find them, but in one pass from each @."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str, checked: bool = True) -> list[Span]:
    """Spans of the exact patterns by kind and start; with ``checked`` off also those whose numbers can't be real."""
    if not TELLING.search(text):
        return []
    spans = [(0, a, b) for a, b in _emails(text)]
    for number, kind in enumerate(KINDS[1:], 1):
        found = (m.span() for m in SHAPES[kind].finditer(text))
        spans += [(number, a, b) for a, b in found if not checked or is_valid(kind, text[a:b])]
    return spans


def windows(classes: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and padded contents of the overlapping windows that hold a character in ``telling``."""
    starts = np.unique(np.concatenate([telling // STRIDE, np.maximum(telling // STRIDE - 1, 0)])) * STRIDE
    padded = np.append(classes, np.zeros(WINDOW + STRIDE, np.uint8))
    return starts, padded[starts[:, None] + np.arange(WINDOW)]


def _telling(text: str) -> np.ndarray:
    return np.array([m.start() for m in TELLING.finditer(text)], np.int64)


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows with the tags of the spans in them, whatever their numbers; card shapes need 13 digits to count."""
    for batch in batches:
        rows = []
        for text in batch["text"].dropna():
            if len(telling := _telling(text)):
                tags = np.zeros(len(text), np.uint8)
                shaped = [s for s in pattern_spans(text, checked=False) if s[0] != 2 or len(_digits(text[s[1] : s[2]])) > 12]
                for kind, a, b in sorted(shaped, key=lambda s: s[2] - s[1]):
                    tags[a:b] = kind + 1
                rows += [(x.tobytes(), y.tobytes()) for x, y in _rewritten(text, tags, shaped)]
                rows += [(x.tobytes(), y.tobytes()) for x, y in zip(windows(character_classes(text), telling)[1], windows(tags, telling)[1])]
        yield pd.DataFrame(rows, columns=["x", "y"])


def train_tagger(docs: DataFrame) -> Tagger | None:
    """A tagger from windows of a sample of ``docs`` (doc_id, text); None where no text has a digit or an @.

    The sample are the documents with the lowest hashes of their ids, then the
    windows with the lowest hashes of their contents.
    """
    chosen = docs.select(F.col("doc_id").alias("_chosen")).orderBy(F.xxhash64(F.lit("training"), "_chosen")).limit(TRAINING_DOCS)
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_chosen")).select("text")
    found = sample.mapInPandas(_labelled, "x binary, y binary").distinct().orderBy(F.xxhash64("x"), "x", "y").limit(TRAINING_WINDOWS).toPandas()
    if found.empty:
        return None
    x, y = (np.frombuffer(b"".join(found[c]), np.uint8).reshape(-1, WINDOW) for c in ("x", "y"))
    return Tagger(len(KINDS) + 1).fit(x, y)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text, before any check."""
    parts = [(row, *windows(character_classes(t), told)) for row, t in enumerate(texts) if len(told := _telling(t))]
    if not parts:
        return [[] for _ in texts]
    inputs = np.concatenate([x for _, _, x in parts])
    tags = np.concatenate([tagger.tag(inputs[i : i + WINDOWS_AT_ONCE]) for i in range(0, len(inputs), WINDOWS_AT_ONCE)])
    spans, at, edge = [[] for _ in texts], 0, (WINDOW - STRIDE) // 2
    for row, starts, _ in parts:
        whole = np.zeros(starts[-1] + WINDOW, np.uint8)
        own = tags[at : at + len(starts)]
        at += len(starts)
        for start, window in zip(starts, own):  # outer parts first, for places that only one window reaches
            outer = np.r_[0:edge, WINDOW - edge : WINDOW]
            whole[start + outer] = window[outer]
        for start, window in zip(starts, own):
            whole[start + edge : start + WINDOW - edge] = window[edge : WINDOW - edge]
        whole = whole[: len(texts[row])]
        cuts = np.flatnonzero(np.diff(whole, prepend=0, append=0))
        spans[row] = [(int(whole[a]) - 1, int(a), int(b)) for a, b in zip(cuts, cuts[1:]) if whole[a]]
    return spans


def added_spans(text: str, known: list[Span], tagged: list[Span]) -> list[Span]:
    """Tagged spans that pass the checks, without white space and marks at their ends."""
    added = []
    for kind, a, b in tagged:
        a += len(text[a:b]) - len(text[a:b].lstrip(" \n.,:;-/)"))
        if kind == 0 and HIDDEN_AT.match(text, a):  # only the part from the mark on was tagged: the name stands before it
            before = text[max(0, a - WINDOW) : a]
            a -= len(before) - len(before.rstrip(" ").rstrip(LOCAL_PART))
        b -= len(text[a:b]) - len(text[a:b].rstrip(" \n.,:;-/(+"))
        free = a < b and not text[a - 1 : a].isalnum() and not text[b : b + 1].isalnum()
        if free and is_plausible(KINDS[kind], text[a:b]) and all(b <= start or end <= a for _, start, end in known):
            added.append((kind, a, b))
    return added


def personal_spans(tagger: Tagger | None, text: Column) -> Column:
    """Struct of ``known`` and ``all``: arrays of (kind, start, end), by kind and start."""
    kind = "array<struct<kind: string, start: int, end: int>>"

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]

    @F.pandas_udf(f"struct<known: {kind}, all: {kind}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        known = [pattern_spans(t) for t in texts]
        tagged = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
        both = [k + added_spans(t, k, s) for t, k, s in zip(texts, known, tagged)]
        return pd.DataFrame({"known": list(map(named, known)), "all": list(map(named, both))})

    return find(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the spans of the patterns (``known``) and those with the tagger's additions (``all``).

    Positions count code points and ends are exclusive.  Null and empty texts
    have no spans, repeated rows have equal ones.  Other columns may have any name.
    """
    docs = docs.select("doc_id", "text")
    return docs.select("doc_id", personal_spans(train_tagger(docs), F.col("text")).alias("s")).select("doc_id", "s.*")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of pattern spans by kind, their digest, and all spans as text."""

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", *map(number, KINDS), F.sha2(written("known"), 256).alias("base_sha256"), written("all").alias("spans"))
