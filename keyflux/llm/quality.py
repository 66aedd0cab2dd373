"""Score documents for quality with two classifiers that teach each other.

One sees what a text says (three-byte sequences), the other what is known about
the page: source, language, length and layout.  Both start from the labelled
rows.  In each round both judge all unlabelled documents, and each labels those it
is surest of for the other's training.  Afterwards each view is calibrated on
labelled rows that neither was trained on, and every document gets the mean of both
log-odds.

Only the features of a bounded sample of labelled rows and of the documents chosen
in the rounds come to the driver; every document is scored in full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflux.llm.text_features import DIMS, fit_softmax, text_vectors, with_bias
from keyflux.sources.tables import read_table

TRAINING_ROWS = 3000  # largest number of labelled rows for training
ROUNDS, ADDED = 3, 100  # pseudo-labels per class and view in each round
HASHED = 64
PAGE_DIMS = HASHED + 10
LEAST_SCORE = 0.3  # below even odds, as losing a good document costs more than keeping a bad one
ROWS_AT_ONCE = 500


def page_vectors(texts: Sequence[str | None], langs: Sequence[str | None], sources: Sequence[str | None]) -> np.ndarray:
    """A row per page from its source, language, length and layout; repeated words count, which words they are doesn't."""
    out = np.zeros((len(texts), PAGE_DIMS), np.float32)
    for row, text, lang, source in zip(out, texts, langs, sources):
        text = text or ""
        for name in (f"lang {lang}", f"source {source}"):
            row[zlib.crc32(name.encode()) % HASHED] += 0.3
        size, lines, words = max(1, len(text)), text.split("\n"), text.split()
        again = sum(map(eq, words, islice(words, 1, None)))
        data = np.frombuffer(text.encode(), np.uint8)
        upper, digits = ((data >= 65) & (data <= 90)).sum(), ((data >= 48) & (data <= 57)).sum()
        marks = (((data > 32) & (data < 48)) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 127))).sum()
        row[HASHED:] = (
            np.log1p(len(text)) / 12,
            np.log1p(len(lines)) / 8,
            np.log1p(size / len(lines)) / 10,
            len(set(lines)) / len(lines),
            upper / size,
            digits / size,
            marks / size,
            (data == 32).sum() / size,
            again / max(1, len(words)),
            len(set(words)) / max(1, len(words)),
        )
    return out


@dataclass
class QualityModel:
    """Weights of both views, and slope and offset that turn each view's score into log-odds."""

    views: tuple[np.ndarray, np.ndarray]
    scales: tuple[tuple[float, float], tuple[float, float]]

    def log_odds(self, view: int, x: np.ndarray) -> np.ndarray:
        slope, offset = self.scales[view]
        return slope * _margin(self.views[view], x) + offset


def _margin(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return with_bias(x) @ (weights[:, 1] - weights[:, 0])


def _calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (never negative) and offset of a logistic curve, by Newton steps with a weak pull to the margin itself."""
    at, x = np.array([1.0, 0.0]), np.stack([margin, np.ones(len(margin))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope) * 0.7
    return max(0.0, float(at[0])), float(at[1])


Views = tuple[np.ndarray, np.ndarray]


def _views(*columns: pa.Array) -> Iterator[Views]:
    """Both views of a batch's texts, langs and sources, a few rows at once, so that a batch of long texts is not held twice."""
    for at in range(0, len(columns[0]), ROWS_AT_ONCE):
        own = [c.slice(at, ROWS_AT_ONCE).to_pylist() for c in columns]
        yield text_vectors(own[0]), page_vectors(*own)


def _features(rows: DataFrame) -> tuple[pd.DataFrame, Views]:
    """Rows (doc_id, text, lang, source, label) without their texts, and their features in both views."""

    @F.pandas_udf("struct<text: binary, page: binary>")
    def features(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        both = text_vectors(texts), page_vectors(texts, langs, sources)
        return pd.DataFrame({name: [row.tobytes() for row in x] for name, x in zip(("text", "page"), both)})

    found = rows.select("doc_id", "label", features("text", "lang", "source").alias("x")).toPandas()
    found = found.sort_values(["doc_id", "label"], kind="stable")
    text, page = (np.frombuffer(b"".join(x[name] for x in found["x"]), np.float32) for name in ("text", "page"))
    return found[["doc_id", "label"]], (text.reshape(-1, DIMS), page.reshape(-1, PAGE_DIMS))


def _margins(weights: Views) -> Column:
    """Array of both views' scores, above 0 for good documents."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        found = []
        for views in _views(texts, langs, sources):
            found += zip(*(_margin(w, x).tolist() for w, x in zip(weights, views)))
        return pa.array(found, pa.list_(pa.float64()))

    # Not deterministic for Spark, which would else score all texts once more to leave out empty arrays before it explodes them.
    return score.asNondeterministic()("text", "lang", "source")


def unlabelled_margins(docs: DataFrame, known: DataFrame, weights: Views) -> DataFrame:
    """``doc_id``, ``view`` and ``margin``, a row per view of each document that has an id and no label; texts are scored once."""
    scored = docs.filter("doc_id IS NOT NULL").select("doc_id", _margins(weights).alias("margins"))
    free = scored.join(known.select(F.col("doc_id").alias("known_id")).distinct(), F.col("doc_id") == F.col("known_id"), "left")
    return free.filter("known_id IS NULL").select("doc_id", F.posexplode("margins").alias("view", "margin"))


def surest(docs: DataFrame, known: DataFrame, weights: Views, taken: tuple[list, list], added: int = ADDED) -> pd.DataFrame:
    """``doc_id``, ``view`` and ``label`` of the documents that each view is surest of, ``added`` per view and label.

    All documents without a label take part, but for those ``taken`` from a view
    before.  Equal scores go by the id.
    """
    sides = unlabelled_margins(docs, known, weights)
    for view, ids in enumerate(taken):
        sides = sides.filter((F.col("view") != view) | ~F.col("doc_id").isin(ids)) if ids else sides
    sure = sides.filter("abs(margin) > 1").withColumn("label", (F.col("margin") > 0).cast("int"))
    order = Window.partitionBy("view", "label").orderBy(F.desc(F.abs("margin")), "doc_id")
    return sure.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= added).select("doc_id", "view", "label").toPandas()


def train_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """A model from ``docs`` (doc_id, text, lang, source) and ``labels`` (doc_id, quality 0 or 1); None without both labels.

    At most ``training_rows`` labelled documents are used, those with the lowest
    hashes of their ids.  Every unlabelled document with an id can be chosen in
    every round.  Other columns may have any name.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("label"))

    def with_features(chosen: DataFrame) -> tuple[pd.DataFrame, Views]:
        return _features(docs.join(F.broadcast(chosen.withColumnRenamed("doc_id", "own_id")), F.col("doc_id") == F.col("own_id")))

    rows, x = with_features(known.orderBy(F.xxhash64(F.lit("training"), "doc_id"), "label").limit(training_rows))
    y = rows["label"].to_numpy()
    held_out = np.arange(len(y)) % 4 == 0
    if min(len(np.unique(y[~held_out])), len(np.unique(y[held_out]))) < 2:
        return None
    taught = [[(x[view][~held_out], y[~held_out])] for view in (0, 1)]

    def fit() -> Views:
        return tuple(fit_softmax(np.concatenate([a for a, _ in own]), np.concatenate([b for _, b in own]), 2) for own in taught)

    taken: tuple[list, list] = ([], [])
    for _ in range(ROUNDS):
        chosen = surest(docs, known, fit(), taken)
        if chosen.empty:
            break
        for view, other in ((0, 1), (1, 0)):
            own = chosen[chosen["view"] == view]
            if len(own):
                taken[view].extend(own["doc_id"].tolist())
                # From an Arrow table, as rows from pandas would pass through Python workers that then stay.
                own = pa.Table.from_pandas(own[["doc_id", "label"]], preserve_index=False)
                new, features = with_features(docs.sparkSession.createDataFrame(own))
                taught[other].append((features[other], new["label"].to_numpy()))
    weights = fit()
    scales = [_calibrate(_margin(w, own[held_out]), y[held_out]) for w, own in zip(weights, x)]
    return QualityModel(weights, tuple(scales))


def quality_scores(model: QualityModel | None) -> Column:
    """Struct of ``text_score``, ``page_score`` and ``score`` (0 to 1) from the columns text, lang and source.

    Without a model, for lack of labels, every score is 1.
    """

    @F.arrow_udf("struct<text_score: double, page_score: double, score: double>")
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        odds = np.full((2, len(texts)), np.inf, np.float32)
        if model:
            for part, views in enumerate(_views(texts, langs, sources)):
                for view, x in enumerate(views):
                    odds[view, part * ROWS_AT_ONCE :][: len(x)] = model.log_odds(view, x)
        scores = [1 / (1 + np.exp(-np.clip(x, -500, 500))) for x in (*odds, (odds[0] + odds[1]) / 2)]
        return pa.StructArray.from_arrays([pa.array(x.astype(float)) for x in scores], ["text_score", "page_score", "score"])

    return score("text", "lang", "source")


def judge_documents(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """One row per document: ``doc_id``, the score of each view, the combined ``score`` and ``kept``.

    ``kept`` holds from a score of ``least``.  Null columns are values like any
    other; an empty text is judged by its page alone.  Repeated rows get equal
    scores.  Other columns may have any name and are not returned.
    """
    scores = quality_scores(train_quality(docs, labels))
    return docs.select("doc_id", scores.alias("q")).select("doc_id", "q.*", (F.col("q.score") >= least).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their columns as given and without a shuffle."""
    scores = quality_scores(train_quality(docs, labels))
    return docs.filter(scores["score"] >= least)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality by text, by page and combined, and whether it is kept."""
    return judge_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
