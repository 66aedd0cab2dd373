"""Tokens against the reference library, search against brute force, shards by their sizes."""

import base64
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from keyflux.llm import byte_pairs, sharding, vector_search
from tests.llm.rows import TEXTS, documents, nothing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_tokens_equal_the_library(spark):
    path = byte_pairs.tokenizer_file()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["'", "s", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "a", "É", "12", "٣", "!", "..", "\u3000", "語", "😀", "\x1c", "\x85"]
    texts = [*TEXTS, *((i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(100, 3000)), (50, " " * 3000 + "-" * 3000)]
    encoded = byte_pairs.encode_texts(documents(spark, texts), path)
    got = [(r["doc_id"], r["token_ids"], bytes(r["decoded"])) for r in byte_pairs.decode_tokens(encoded, path).collect()]
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(nothing(spark), path), path).count() == 0
    named = byte_pairs.encode_texts(documents(spark, texts).withColumn("a.b", F.lit(2)), path)
    assert {r["a.b"] for r in byte_pairs.decode_tokens(named, path).collect()} == {2}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.integers(-9, 9, 8).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[20][1]) for i in range(60)]  # one vector many times
    odd = [(2000, None), (2020, [1, None]), (None, [1] * 8), (2040, [3])]
    df = spark.createDataFrame([*vectors, *odd], "id long, vector array<long>")
    got = {tuple(r) for r in vector_search.top_k(df, F.col("id") % 20 == 0, 7).collect()}
    usable = {**dict(vectors), 2040: [3] + [0] * 7}
    want = set()
    for q in (i for i in usable if i % 20 == 0):
        scored = sorted((-int(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scored[:7], 1)}
    assert got == want
    assert vector_search.top_k(df.limit(0), F.col("id") % 20 == 0, 7).count() == 0


@pytest.mark.parametrize("bin_rows", [1 << 18, 3])
def test_shards_have_exact_sizes(spark, bin_rows):
    got = sharding.deal_into_shards(documents(spark).repartition(5), 3, seed=7, bin_rows=bin_rows).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _ in TEXTS)
    sizes = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(3)]
    assert [len(s) for s in sizes] == sharding.even_sizes(len(TEXTS), 3)
    assert all(s == list(range(len(s))) for s in sizes)
    assert sharding.deal_into_shards(nothing(spark), 3).count() == 0
    named = documents(spark).withColumns({"_bin": F.lit(1), "_draw": F.lit("x"), "a.b": F.lit(2)})
    assert {(r["_bin"], r["_draw"], r["a.b"]) for r in sharding.deal_into_shards(named, 3).collect()} == {(1, "x", 2)}


def test_row_counts_are_hypergeometric():
    rng = np.random.default_rng(0)
    drawn = np.array([sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(drawn.mean() - 6) < 0.05 and abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    large = sharding.draw_hypergeometric(rng, 10**13, 10**13, 10**6)
    assert abs(large - 500_000) < 5000
    matrix = sharding.communication_matrix([5, 0, 90, 7], [50, 1, 51], 3)
    assert matrix.sum(1).tolist() == [5, 0, 90, 7] and matrix.sum(0).tolist() == [50, 1, 51]


def test_pipeline_runs_end_to_end(spark, sf001):
    result = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert "token_ids" in result.columns and result.filter("size(token_ids) = 0 AND doc_id IS NULL").count() == 0
