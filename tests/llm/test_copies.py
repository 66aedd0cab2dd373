"""Equal texts, near copies and repeated passages against brute force."""

import hashlib
import random
import time

import duckdb
import numpy as np
import pytest
import xxhash

from keyflux.llm import burrows_wheeler, exact_copies, repeated_passages
from tests.llm.rows import PASSAGE, TEXTS, documents, nothing


def test_copies_equal_the_reference_query(spark, sf01):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{sf01}/documents.parquet'")
    want = duckdb.sql(exact_copies.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_copies.document_copies(spark, sf01).collect())) == sorted(want)


@pytest.mark.parametrize("slots", [1, 1 << 20])
def test_copies_of_odd_rows(spark, slots):
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies.mark_copies(documents(spark), slots=slots).collect()}
    assert {(1, 5, 4, False), (2, 5, 4, False), (5, 5, 4, True), (3, 4, 2, False), (4, 4, 2, True), (6, 6, 1, True), (None, None, 1, True)} <= got
    left = exact_copies.drop_copies(documents(spark), slots=slots)
    assert left.columns == documents(spark).columns
    texts = [r["text"] or "" for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({t or "" for _, t in TEXTS})
    assert exact_copies.mark_copies(nothing(spark)).count() == exact_copies.drop_copies(nothing(spark)).count() == 0


def _simhash(text: str) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_merged_transforms_find_all_equal_substrings(monkeypatch, depth):
    rng = random.Random(depth)
    for shard in (1, 3, 1000):
        monkeypatch.setattr(burrows_wheeler, "SHARD_STRINGS", shard)
        strings = [bytes(rng.choices(b"ab", k=rng.randint(1, 25))) for _ in range(40)]
        groups, at, seen = burrows_wheeler.equal_prefixes(strings, depth), 0, set()
        for s in strings:
            seen |= {(s[i : i + depth], groups[at + i]) for i in range(len(s) - depth + 1)}
            at += len(s) + 1
        assert len(seen) == len({a for a, _ in seen}) == len({b for _, b in seen})


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    words = [rng.choice(["the", "of", "and", PASSAGE[:70], "a1b2c3"]) for _ in range(3000)]
    texts = [(1000 - i, " ".join(words[i * 20 : i * 20 + rng.randint(1, 60)])) for i in range(120)]
    texts += [(i, t) for i, t in dict(TEXTS).items() if i is not None]
    seen, want = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        runs = [data[a : a + 50] for a in range(len(data) - 49)]
        change = np.zeros(len(data) + 1, int)
        for a in (a for a, run in enumerate(runs) if run in seen):
            change[a] += 1
            change[a + 50] -= 1
        seen.update(runs)
        gone = np.cumsum(change)[:-1] > 0
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), hashlib.sha256(kept).digest())
    got = repeated_passages.drop_repeated(documents(spark, [*texts, (None, PASSAGE)])).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).digest()) for r in got}
    assert found.pop(None)[1] == 0
    assert found == want
    assert repeated_passages.drop_repeated(nothing(spark)).count() == 0


def test_known_anchors_are_prepared_once_for_all_cuts():
    rng = np.random.default_rng(3)
    data, sizes = rng.integers(97, 123, 8_000_000, np.uint8), np.full(4000, 2000)
    every = repeated_passages.cut_pieces(data, sizes)
    low = every[0].astype(np.int32)
    anchors = np.concatenate([low[::7], rng.integers(-(2**31), 2**31, 1_000_000).astype(np.int32)])

    def seconds(*known):
        began = time.process_time()
        found = repeated_passages.cut_pieces(data, sizes, *known)
        return time.process_time() - began, found

    taken, found = seconds(anchors)
    kept = np.isin(low, anchors)
    assert all((a == b[kept]).all() for a, b in zip(found, every))
    assert min(taken, seconds(anchors)[0]) < 3 * max(seconds()[0], seconds()[0])
    assert not len(repeated_passages.cut_pieces(data, sizes, anchors[:0])[0])
