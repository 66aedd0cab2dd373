"""Find stretches of text that repeat the same words over and over, and fold them to one turn.

A run is a longest stretch of words in which words one period apart are equal.
For every period the words are compared on a grid as wide as the part that a run
must cover; where a grid place may lie in a run, the common extensions to both
sides give its ends.  Over all periods the grids have about n log n places.

Texts are handled where Spark has them, many at once in one word sequence with a
separator of its own after each, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.common_extensions import CommonExtensions

LEAST_TURNS = 4
LEAST_WORDS = 6
WORDS_AT_ONCE = 1 << 18
PLACES_AT_ONCE = 1 << 21


def grid_places(starts: np.ndarray, sizes: np.ndarray, words: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a run is possible: the word and one next to it recur one period later.

    A run of ``turns`` periods has turns - 1 periods of such words in a row, so
    one of them lies on a grid of that width.
    """
    periods_of = sizes // turns
    text = np.repeat(np.arange(len(sizes)), periods_of)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods_of) - periods_of, periods_of) + 1
    count = -(-(sizes[text] - period) // ((turns - 1) * period))
    cuts = np.searchsorted(np.cumsum(count), np.arange(PLACES_AT_ONCE, count.sum() + PLACES_AT_ONCE, PLACES_AT_ONCE))
    places, periods, first = [], [], 0
    for last in [*(cuts + 1), len(count)]:
        part = slice(first, last)
        own, first = count[part], max(first, last)
        p = np.repeat(period[part], own)
        nth = np.arange(len(p)) - np.repeat(np.cumsum(own) - own, own)
        at = np.repeat(starts[text[part]], own) + nth * (turns - 1) * p
        near = words[at] == words[at + p]
        at, p = at[near], p[near]
        near = (words[at + 1] == words[at + p + 1]) | (words[at - 1] == words[at + p - 1])
        places.append(at[near])
        periods.append(p[near])
    return np.concatenate(places), np.concatenate(periods)


def runs_of(texts: list[list[bytes]], least_turns: int = LEAST_TURNS, least_words: int = LEAST_WORDS) -> list[np.ndarray]:
    """For each list of words: rows of (start, length, period), by start, then period.

    ``least_turns`` is 3 at least; ``period`` is the smallest that the stretch has.
    """
    none = np.zeros((0, 3), np.int64)
    sizes = np.array([len(t) for t in texts])
    codes, _ = pd.factorize(np.array([w for t in texts for w in t], object))

    def joined(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One sequence of the chosen texts, each between two separators of its own, and where they start."""
        size = sizes[chosen]
        starts = np.cumsum(size + 1) - size
        words = np.zeros(size.sum() + len(size) + 1, np.int32)
        inner = np.ones(len(words), bool)
        inner[np.r_[0, starts + size]] = False
        words[~inner] = len(codes) + np.arange(len(size) + 1)
        words[inner] = codes[np.repeat(np.isin(np.arange(len(sizes)), chosen), sizes)]
        return starts, words

    every = np.arange(len(texts))
    starts, words = joined(every)
    places, periods = grid_places(starts, sizes, words, least_turns)
    if not len(places):
        return [none] * len(texts)
    text = np.searchsorted(starts, places, side="right") - 1
    chosen = np.unique(text)  # only texts in which a run is possible are sorted
    new_starts, words = joined(chosen)
    places += (new_starts - starts[chosen])[np.searchsorted(chosen, text)]
    right = CommonExtensions(words).of(places, places + periods)
    left = CommonExtensions(words[::-1].copy()).of(len(words) - places, len(words) - places - periods)
    start, length = places - left, left + periods + right
    found = pd.DataFrame({"text": text, "start": start - new_starts[np.searchsorted(chosen, text)], "length": length, "period": periods})
    found = found[(length >= least_words) & (length >= least_turns * periods)]
    found = found.groupby(["text", "start", "length"], as_index=False)["period"].min().sort_values(["text", "start", "period"])
    edges = np.searchsorted(found["text"], np.arange(len(texts) + 1))
    rows = found[["start", "length", "period"]].to_numpy(np.int64)
    return [rows[a:b] for a, b in zip(edges, edges[1:])]


def without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by one space, of each run only the first turn."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def _batches(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The texts' words, in lists of about WORDS_AT_ONCE words; ASCII white space separates words."""
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode().split())
        size += len(batch[-1]) + 1
        if size >= WORDS_AT_ONCE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs``, an array of (start, length, period) in words, and ``collapsed``, the text without the repeats."""

    @F.pandas_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found, collapsed = [], []
        for batch in _batches(texts):
            for words, runs in zip(batch, runs_of(batch)):
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
                collapsed.append(without_repeats(words, runs))
        return pd.DataFrame({"runs": found, "collapsed": collapsed})

    return find(text)


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``runs`` of at least four turns and six words, and the ``collapsed`` text.

    A run belongs to its smallest period and is as long as that period allows.
    Runs may overlap; a word that any of them repeats is dropped.  Null and empty
    texts have no runs and collapse to an empty text, repeated rows have equal
    results, and an empty table gives an empty result.  Other columns may have any
    name.
    """
    return docs.select(F.col(id_col), periodic_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
