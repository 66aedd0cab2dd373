"""Trained parts on held-out or made-up rows, and their behaviour on odd ones."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflux.llm import mixing, personal_data, quality, url_filter
from keyflux.llm.sequence_tagger import CLASSES, Tagger, _log_sum
from tests.llm.rows import documents, nothing


def test_quality_on_labels_not_used_for_training(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64(F.lit("test"), "doc_id"), F.lit(3)) == 0
    judged = quality.judge_documents(docs, labels.filter(~held_out)).join(labels.filter(held_out), "doc_id").toPandas()
    assert ((judged["quality"] == 1) == judged["kept"]).mean() > 0.95
    assert judged[judged["quality"] == 1]["kept"].mean() > 0.98


def test_every_unlabelled_document_can_be_chosen(spark, sf01):
    """Rare pages, made up for the test, are chosen out of all documents, and a column named label is no hindrance."""
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rare = spark.createDataFrame([(10**6 + i, f"zq zq {i} " * 9, "xx", "rare") for i in range(5)], "doc_id long, text string, lang string, source string")
    both = docs.unionByName(rare, allowMissingColumns=True).withColumn("label", F.lit("own"))
    text = np.zeros((quality.DIMS + 1, 2), np.float32)
    text[:, 1] = 50 * np.r_[quality.text_vectors(["zq zq 1 zq zq 2 "])[0], -0.5]  # a view that is sure of the rare pages
    page = np.zeros((quality.PAGE_DIMS + 1, 2), np.float32)
    chosen = quality.surest(both, labels, (text, page), ([], []), added=5)
    assert sorted(chosen[chosen["label"] == 1]["doc_id"]) == [10**6 + i for i in range(5)]
    again = quality.surest(both, labels, (text, page), ([10**6], []), added=5)
    assert 10**6 not in set(again["doc_id"])
    assert quality.train_quality(both, labels) is not None


def test_chosen_documents_pass_through_no_python_rows(spark, sf01, monkeypatch):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    given = []
    parallelize = spark.sparkContext.parallelize
    monkeypatch.setattr(spark.sparkContext, "parallelize", lambda *rows: given.append(rows) or parallelize(*rows))
    monkeypatch.setattr(quality, "ROUNDS", 1)
    arrow = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(arrow)
    spark.conf.set(arrow, "false")
    try:
        assert quality.train_quality(docs, labels) is not None
    finally:
        spark.conf.set(arrow, before)
    assert not given


def test_texts_are_scored_once(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    weights = tuple(np.zeros((dims + 1, 2), np.float32) for dims in (quality.DIMS, quality.PAGE_DIMS))
    plan = quality.unlabelled_margins(docs, labels, weights)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_quality_of_odd_rows(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality(docs, labels)
    got = documents(spark).select(quality.quality_scores(model).alias("q")).select("q.score").toPandas()["score"]
    assert got.between(0, 1).all()
    for rows in (documents(spark), nothing(spark)):  # without labels everything stays
        assert quality.keep_good(rows, labels.limit(0)).count() == rows.count()


def test_mix_reaches_its_targets(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    targets = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    rated = mixing.rate_documents(docs, mixing.by_language(docs), targets).toPandas()
    totals = (np.array(rated["shares"].tolist()) * (rated["tokens"] * rated["rate"]).to_numpy()[:, None]).sum(0)
    assert np.allclose(totals / totals.sum(), list(targets.values()), atol=0.002)
    assert np.isclose(totals.sum(), rated["tokens"].sum(), rtol=0.002)
    mixed = mixing.mix_documents(docs, mixing.by_language(docs), targets)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.count()  # no document is lost


def test_mix_without_one_of_its_domains(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").filter("lang <> 'es'")
    rated = mixing.rate_documents(docs, mixing.by_language(docs), {"en": 0.4, "es": 0.2, "de": 0.3, "fr": 0.1}).toPandas()
    totals = (np.array(rated["shares"].tolist()) * (rated["tokens"] * rated["rate"]).to_numpy()[:, None]).sum(0)
    assert np.allclose(totals / totals.sum(), [0.5, 0, 0.375, 0.125], atol=0.002)
    members = spark.createDataFrame([(30, [1.0, 0.0, 0.0]), (10, [0.0, 0.0, 1.0])], "tokens long, shares array<double>")
    for least in (0.0, 1.0):
        rate = mixing.rate_after(mixing.fit_rates(members, [1, 1, 1], least), F.col("shares"), least)
        a, b = (r[0] for r in members.select(F.col("tokens") * rate).collect())
        assert np.isclose(a, b, rtol=0.003)


def test_mix_of_odd_rows(spark):
    for rows in (documents(spark), nothing(spark)):
        labelled = mixing.by_language(rows)
        assert mixing.mix_documents(rows, labelled, {"en": 1, "de": 1}).count() == rows.count()
        assert {r["rate"] for r in mixing.rate_documents(rows, labelled, {"en": 1, "de": 1}).collect()} <= {1.0}


def test_tagger_gradients():
    tagger, rng = Tagger(5), np.random.default_rng(0)
    x, y = rng.integers(0, CLASSES, (3, 7)), rng.integers(0, 5, (3, 7))

    def loss():
        emit, moves = tagger.scores(x)[0], tagger.w["moves"]
        total = emit[0]
        for t in range(1, 7):
            total = emit[t] + _log_sum(total[:, :, None] + moves, 1)
        own = sum(emit[t, range(3), y[:, t]] for t in range(7)) + sum(moves[y[:, t], y[:, t + 1]] for t in range(6))
        return (_log_sum(total, 1) - own).mean()

    for name, slope in tagger.gradients(x, y).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, ends = tagger.w[name][at], []
        for step in (1e-5, -1e-5):
            tagger.w[name][at] = before + step
            ends.append(loss())
        tagger.w[name][at] = before
        assert np.isclose((ends[0] - ends[1]) / 2e-5, slope[at], rtol=1e-3)


def test_patterns_equal_plain_searches():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@-_ é", k=rng.randint(1, 25)))
        assert list(personal_data._emails(text)) == [m.span() for m in email.finditer(text)]
        text = "".join(rng.choices("12..", k=25))
        assert [m.span() for m in personal_data.SHAPES["ip"].finditer(text)] == [m.span() for m in address.finditer(text)]


def test_personal_data_in_made_up_texts(spark, sf01):
    tagger = personal_data.train_tagger(spark.read.parquet(f"{sf01}/documents.parquet"))
    # Invented addresses and numbers; the card number is a published test number.
    text = "mail a.b@mail.example.com, ip 10.0.0.1 or 300.1.1.1, card 4111 1111 1111 1111, ring +1 (974) 555-3436."
    rows = documents(spark, [(1, "x" * 5000 + text), (2, None), (3, ""), (4, "1" * 50_000), (5, "no data here, in 2024")])
    got = {r["doc_id"]: r for r in rows.select("doc_id", personal_data.personal_spans(tagger, F.col("text")).alias("s")).collect()}
    found = [("x" * 5000 + text)[s["start"] : s["end"]] for s in got[1]["s"]["known"]]
    assert [f[-20:] for f in found] == ["a.b@mail.example.com"[-20:], "10.0.0.1", "4111 1111 1111 1111", "+1 (974) 555-3436"]
    assert not any(got[i]["s"]["all"] for i in (2, 3, 4, 5))
    assert personal_data.find_personal_data(nothing(spark)).count() == 0


def test_tagger_finds_forms_that_the_patterns_miss(spark, sf01):
    """Invented numbers and addresses in texts that training doesn't use; dates, amounts and serial numbers are left alone."""
    docs, rng = spark.read.parquet(f"{sf01}/documents.parquet").where("length(text) > 300"), random.Random(5)
    held_out = F.xxhash64("doc_id") % 3 == 0
    tagger = personal_data.train_tagger(docs.where(~held_out))

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    def card(mark):
        number = next(n for n in iter(lambda: "4" + digits(15), None) if personal_data.is_valid("card", n))
        return mark.join(number[i : i + 4] for i in range(0, 16, 4))

    forms = {
        "phone": [lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"],
        "email": [lambda: f"ann{digits(2)} (at) mail{digits(1)}.example.com", lambda: f"j.roe[at]post{digits(1)}[dot]example[dot]org"],
        "card": [lambda: card("."), lambda: card("/")],
        "ip": [lambda: "[.]".join(str(rng.randint(0, 255)) for _ in range(4))],
        None: [lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)} 1{digits(1)}:{digits(2)}", lambda: f"{digits(2)},{digits(3)}.{digits(2)}", lambda: digits(11)],
    }
    texts, want = [], []
    for n, row in enumerate(docs.where(held_out).orderBy("doc_id").limit(300).collect()):
        kind, at = list(forms)[n % 5], row["text"].find(" ", 100) + 1
        form = rng.choice(forms[kind])()
        texts.append(f"{row['text'][:at]}{form} {row['text'][at:]}")
        want.append((kind, at, at + len(form)))
    right = Counter()
    for text, (kind, a, b), tagged in zip(texts, want, personal_data.tagged_spans(tagger, texts)):
        known = personal_data.pattern_spans(text)
        added = personal_data.added_spans(text, known, tagged)
        right[kind] += (personal_data.KINDS.index(kind), a, b) in added if kind else not added
    total = Counter(kind for kind, *_ in want)
    assert all(right[kind] >= 0.9 * total[kind] for kind in forms), (right, total)


URLS = [
    ("http://a.org/x", "a.org", "/x", "org/", "allow"),
    ("https://WWW.Example.org/es/1?q=/", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("x://example.org/en/19#a", "example.org", "/en/19", "example.org/en/1", "block"),
    ("x://myexample.org/es/1", "myexample.org", "/es/1", "org/", "allow"),
    ("x://a.com/de/", "a.com", "/de/", "com/de/", "block"),
    ("x://a.org", "a.org", "", None, None),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_rules(spark):
    pages = spark.createDataFrame([(i % 7, u[0], "x") for i, u in enumerate(URLS)], "page_id bigint, url string, host string")
    got = {(r["host"], r["path"], r["rule"]): r["verdict"] for r in url_filter.filter_urls(pages).collect()}
    for _, host, path, rule, verdict in URLS:
        assert got[host, path, rule] == (verdict or got[host, path, rule])
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_url_models_tell_held_out_urls_apart(spark):
    rng = random.Random(1)
    words = {True: ["garden", "library", "museum"], False: ["casino", "jackpot", "poker"]}
    urls = [("".join(rng.choices(words[good], k=2)) + f"-{rng.randint(0, 999)}.net/p", good) for good in (True, False) for _ in range(300)]
    rows = spark.createDataFrame(urls, "_text string, _accepted boolean").withColumn("new", F.xxhash64("_text") % 3 == 0)
    scores = url_filter.score_texts(rows.filter("new"), url_filter.train_ratios(rows.filter("NOT new"))).toPandas()
    good = scores["_text"].str.contains("garden|library|museum")
    assert scores[good]["_score"].min() > scores[~good]["_score"].max()


@pytest.mark.parametrize("common", [0, 500, url_filter.COMMON])
def test_url_scores_equal_a_model_of_single_n_grams(spark, common):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30 + 700 * (n % 100 == 7))) for n in range(400)]  # made up, some longer than one piece
    grams = {t: [p[e - n : e] for p in [f"\x02\x02\x02{t}\x03"] for e in range(4, len(p) + 1) for n in range(1, 5)] for t in texts}
    seen = [Counter(g for t in part for g in grams[t]) for part in (texts[:150], texts[150:300])]
    totals = [Counter() for _ in seen]
    for total, counts in zip(totals, seen):
        for g, n in counts.items():
            total[len(g), g[:-1]] += n

    def ratio(g):
        good, bad = (math.log((c[g] + 0.5) / (t[len(g), g[:-1]] + 32)) for c, t in zip(seen, totals))
        return good - bad

    def longest(end):
        return next((ratio(g) for g in reversed(end) if g in seen[0] or g in seen[1]), 0.0)

    want = {t: sum(longest(grams[t][i : i + 4]) for i in range(0, len(grams[t]), 4)) / (len(t) + 1) for t in texts}
    rows = spark.createDataFrame([(t, i < 150 if i < 300 else None) for i, t in enumerate(texts)], "_text string, _accepted boolean")
    ratios = url_filter.train_ratios(rows, common) if common != url_filter.COMMON else url_filter.train_ratios(rows)
    got = dict(map(tuple, url_filter.score_texts(rows, ratios).collect()))
    assert got.keys() == want.keys()
    assert all(math.isclose(got[t], want[t], abs_tol=1e-9) for t in texts)


def test_url_models_see_the_whole_url(spark):
    words = {"a": "garden-library", "b": "casino-jackpot"}  # made up, as are the URLs
    urls = [f"x://site.net/{part}/{i}?to={word}" for part, word in words.items() for i in range(60)]
    urls += ["x://site.net/c/1?to=garden-library", "x://site.net/c/1?to=casino-jackpot", "casino-jackpot"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, [("allow", "site.net/a/"), ("block", "site.net/b/")]).collect()}
    assert got[120]["score"] > got[121]["score"]
    assert got[121]["verdict"] == got[122]["verdict"] == "block"


def test_one_blocked_url_is_enough_for_a_threshold(spark):
    urls = [f"x://site.net/a/{i}?to=garden-library" for i in range(60)] + ["x://site.net/c/1?to=casino-jackpot"]  # made up
    for blocked in ("x://site.net/b/1?to=casino-jackpot", "x://site.net/b/2?to=casino-jackpot", "x://site.net/b/3?to=casino-jackpot"):
        pages = spark.createDataFrame(list(enumerate([*urls, blocked])), "page_id long, url string")
        got = url_filter.filter_urls(pages, [("allow", "site.net/a/"), ("block", "site.net/b/")])
        assert got.filter("page_id = 60").first()["verdict"] == "block"
