"""Common extensions and repeated stretches against plain loops, and odd documents."""

import random

import numpy as np
import pytest

from keyflux.llm import periodic_runs
from keyflux.llm.common_extensions import CommonExtensions
from tests.llm.rows import TEXTS, documents, nothing


def plain_runs(words):
    """All runs by comparing every word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng):
    words, letters = [], "abcdefgh"[: rng.choice([1, 2, 3, 8])]
    for _ in range(rng.randint(0, 6)):
        part = [rng.choice(letters).encode() for _ in range(rng.randint(1, 40))]
        words += (part * rng.randint(1, 9))[: rng.randint(1, 300)]
    return words


@pytest.mark.parametrize("places_at_once", [1 << 21, 50])
def test_runs_equal_plain_loops(monkeypatch, places_at_once):
    monkeypatch.setattr(periodic_runs, "PLACES_AT_ONCE", places_at_once)
    rng = random.Random(8)
    for _ in range(150):
        texts = [looping_words(rng) for _ in range(rng.randint(1, 6))]
        got = [list(map(tuple, runs.tolist())) for runs in periodic_runs.runs_of(texts)]
        assert got == [plain_runs(t) for t in texts]


def test_extensions_equal_plain_comparison():
    rng = np.random.default_rng(2)
    words = np.r_[np.tile(rng.integers(0, 3, 70), 9), rng.integers(0, 2, 500), 99].astype(np.int32)
    a, b = rng.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    want = [next(n for n in range(len(words)) if max(i, j) + n >= len(words) or words[i + n] != words[j + n]) for i, j in zip(a, b)]
    assert CommonExtensions(words).of(a, b).tolist() == want


def test_runs_of_odd_documents(spark):
    loop = " ".join(["tick tock"] * 5)
    texts = [*TEXTS, (20, f"the clock says\t{loop}\n and stops"), (21, "no " * 5), (22, "é é " * 6)]
    found = periodic_runs.find_periodic_runs(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    by_id = {r["doc_id"]: r for r in found}
    assert [tuple(r) for r in by_id[20]["runs"]] == [(3, 10, 2)]
    assert by_id[20]["collapsed"] == "the clock says tick tock and stops"
    assert (by_id[21]["runs"], by_id[21]["collapsed"]) == ([], "no no no no no")
    assert [tuple(r) for r in by_id[22]["runs"]] == [(0, 6, 1)]  # only ASCII white space separates words
    assert [tuple(r) for r in by_id[11]["runs"]] == [(0, 40_000, 1)] and by_id[11]["collapsed"] == "long end"
    assert (by_id[4]["runs"], by_id[4]["collapsed"]) == (by_id[3]["runs"], by_id[3]["collapsed"]) == ([], "")
    assert periodic_runs.find_periodic_runs(nothing(spark)).count() == 0
