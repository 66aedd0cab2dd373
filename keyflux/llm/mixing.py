"""Give every document a rate so that domains reach target shares of all tokens.

A document need not belong to one domain.  A classifier trained on labelled rows
gives its posterior for each, and its tokens count towards the domains in these
proportions.  The rates are the nonnegative least-squares solution, found by
projected gradient descent: each step needs only the domains' expected totals,
one sum over all rows, and a row's rate follows from the steps so far, so no
rate is ever stored, joined or sent to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.checkpoints import checkpointed
from keyflux.llm.text_features import DIMS, fit_softmax, softmax, text_vectors, with_bias
from keyflux.sources.tables import read_table

TRAINING_ROWS = 3000  # largest number of labelled rows for training
TOLERANCE, MOST_STEPS = 0.001, 60
ROWS_AT_ONCE = 500
NEVER = -1e9  # log-odds whose probability is exactly 0

LANGUAGE_SHARES = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}


def train_domains(labelled: DataFrame, domains: list[str], training_rows: int = TRAINING_ROWS) -> np.ndarray | None:
    """Classifier weights from ``doc_id``, ``text`` and ``domain``; None unless two domains have rows.

    A domain without rows gets a posterior of 0 everywhere.

    Uses at most ``training_rows`` rows, as many from each domain, those with the
    lowest hashes of their ids; only their features come to the driver.  How
    sharp the posteriors are is fitted on a quarter of the rows held out.
    """

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in text_vectors(texts)], dtype="object")

    chosen = reduce(
        DataFrame.unionByName,
        [
            labelled.filter(F.col("domain") == domain)
            .select(F.col("doc_id").alias("_chosen"))
            .orderBy(F.xxhash64(F.lit("training"), "_chosen"))
            .limit(training_rows // len(domains))
            for domain in domains
        ],
    )
    rows = (
        labelled.filter(F.col("domain").isin(domains))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_chosen"))
        .select("domain", features("text").alias("x"))
        .toPandas()
        .sort_values(["domain", "x"])
    )
    known = [d for d, domain in enumerate(domains) if (rows["domain"] == domain).any()]
    if len(known) < 2:
        return None
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, DIMS)
    y = rows["domain"].map([domains[d] for d in known].index).to_numpy()
    held_out = np.arange(len(y)) % 4 == 0
    tried = with_bias(x[held_out]) @ fit_softmax(x[~held_out], y[~held_out], len(known))

    def loss(sharpness: int) -> float:
        return -np.log(softmax(tried * sharpness)[np.arange(len(tried)), y[held_out]] + 1e-9).mean()

    weights = np.zeros((DIMS + 1, len(domains)), np.float32)
    weights[-1] = NEVER
    weights[:, known] = fit_softmax(x, y, len(known)) * min((1 << i for i in range(8)), key=loss)
    return weights


def memberships(weights: np.ndarray) -> Column:
    """Struct of ``tokens`` (words) and ``shares`` (posterior by domain) of the column text."""

    @F.pandas_udf("struct<tokens: long, shares: array<double>>")
    def member(texts: pd.Series) -> pd.DataFrame:
        shares = [softmax(with_bias(text_vectors(texts[at : at + ROWS_AT_ONCE])) @ weights) for at in range(0, len(texts), ROWS_AT_ONCE)]
        return pd.DataFrame({"tokens": [len((t or "").split()) for t in texts], "shares": [row.tolist() for part in shares for row in part]})

    return member("text")


def rate_after(steps: list[list[float]], shares: Column, least_rate: float) -> Column:
    """The rate of a row with these ``shares`` after the gradient steps: from 1, never below ``least_rate``."""
    if not steps:
        return F.lit(max(1.0, least_rate))

    def move(rate: Column, step: Column) -> Column:
        slope = F.aggregate(F.arrays_zip(shares.alias("p"), step.alias("g")), F.lit(0.0), lambda total, x: total + x["p"] * x["g"])
        return F.greatest(F.lit(float(least_rate)), rate - slope)

    return F.aggregate(F.array(*[F.array(*map(F.lit, step)) for step in steps]), F.lit(1.0), move)


def fit_rates(members: DataFrame, targets: list[float], least_rate: float = 0.0) -> list[list[float]]:
    """Gradient steps for ``rate_after`` that bring the domains' tokens to the proportions of ``targets``.

    With a ``least_rate`` of 0 the total number of tokens stays as it is; with 1
    it grows until no domain has to lose any.  Domains without tokens are left out
    and the others keep their proportions.
    """

    def totals(rate: Column) -> np.ndarray:
        sums = [F.sum(F.col("tokens") * F.col("shares")[d] * rate) for d in range(len(targets))]
        return np.array([x or 0.0 for x in members.agg(*sums).first()])

    start = totals(F.lit(1.0))
    present = start > 0
    if present.sum() < 2:
        return []
    wanted = np.where(present, targets, 0.0)
    wanted /= wanted.sum()
    goal = wanted * (least_rate * (start[present] / wanted[present]).max() if least_rate else start.sum())
    steps: list[list[float]] = []
    while len(steps) < MOST_STEPS:
        off = totals(rate_after(steps, F.col("shares"), least_rate)) - goal
        if (np.abs(off) <= TOLERANCE * goal).all():
            break
        steps.append((off / np.where(present, start, 1.0)).tolist())
    return steps


def _copies(rate: Column, text: Column) -> Column:
    """A whole number of copies whose mean is the rate; equal texts are rounded alike."""
    draw = F.pmod(F.xxhash64(F.lit("copies"), text), F.lit(1 << 20)) / (1 << 20)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")


def _fitted(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least_rate: float) -> tuple[Column, Column]:
    """The membership of the column text, and the rate of a row that holds it as ``m``."""
    weights = train_domains(labelled, list(targets))
    if weights is None:
        words = F.size(F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0)))
        none = F.array().cast("array<double>")
        return F.struct(F.greatest(words, F.lit(0)).cast("long").alias("tokens"), none.alias("shares")), F.lit(1.0)
    member = memberships(weights)
    members = checkpointed(docs.select(member.alias("m")).select("m.*"))
    return member, rate_after(fit_rates(members, list(targets.values()), least_rate), F.col("m.shares"), least_rate)


def rate_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least_rate: float = 0.0) -> DataFrame:
    """One row per document: ``doc_id``, ``tokens``, ``shares`` (in the order of ``targets``), ``rate`` and ``copies``.

    ``targets`` gives each domain's weight; ``labelled`` has columns doc_id,
    text and domain.  Domains without labelled rows or tokens are left out and the
    others keep their proportions; with fewer than two left all rates are 1.
    Texts that are null or without words have no tokens and no influence.
    Repeated rows get equal rates.  Other columns may have any name.
    """
    member, rate = _fitted(docs, labelled, targets, least_rate)
    rated = docs.select("doc_id", F.col("text").alias("_text"), member.alias("m")).withColumn("rate", rate)
    return rated.select("doc_id", "m.*", "rate", _copies(F.col("rate"), F.col("_text")).alias("copies"))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least_rate: float = 1.0) -> DataFrame:
    """The documents, each as often as its rate says, with their columns as given and without a shuffle.

    By default no document is lost: domains that fall short are repeated.
    """
    member, rate = _fitted(docs, labelled, targets, least_rate)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    copies = _copies(rate, F.col("_row.text"))
    return docs.select(row.alias("_row"), member.alias("m")).select("_row", F.explode(F.array_repeat(F.lit(0), copies))).select("_row.*")


def by_language(docs: DataFrame) -> DataFrame:
    return docs.filter("lang IS NOT NULL").select("doc_id", "text", F.col("lang").alias("domain"))


def document_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language shares and the rate at which it enters a mix with fixed language shares."""
    docs = read_table(spark, base_dir, "documents")
    return rate_documents(docs, by_language(docs), LANGUAGE_SHARES)
