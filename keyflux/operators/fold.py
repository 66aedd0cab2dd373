"""Sequential per-key state machines over sorted partitions.

Some operators are truly sequential: each row's effect depends on state
that earlier rows left behind in ways no associative summary captures (an
alert timer that is armed, cancelled and re-armed; buffered items that
expire).  For those, rows are hash-partitioned by key, sorted by
``(key, order)`` inside each partition, and streamed through a Python step
function in Arrow batches.  Only the state of the current key is held in
memory, never a whole group, so a hot key costs time but not memory.

The step function is a small per-row helper; everything around it
(partitioning, sorting, batching) is Spark's.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# step(state, row) -> (state, list of output tuples); row is a dict of the input columns.
Step = Callable[[object, dict], tuple[object, list[tuple]]]
# finish(key, state) -> list of output tuples emitted at the end of a key's rows.
Finish = Callable[[tuple, object], list[tuple]]


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    init: Callable[[], object],
    step: Step,
    out_schema: str,
    finish: Finish | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    keys = list(keys)
    cols = list(df.columns)
    parts = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sorted_df = (df.repartition(int(parts), *[F.col(k) for k in keys])
                 .sortWithinPartitions(*keys, *order))
    out_cols = [f.strip().split(" ")[0] for f in out_schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        current = None
        state = None
        out: list[tuple] = []
        for pdf in batches:
            records = pdf[cols].to_dict("records")
            for row in records:
                k = tuple(row[c] for c in keys)
                if k != current:
                    if current is not None and finish is not None:
                        out.extend(finish(current, state))
                    current, state = k, init()
                state, emitted = step(state, row)
                if emitted:
                    out.extend(emitted)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=out_cols)
                out = []
        if current is not None and finish is not None:
            out.extend(finish(current, state))
        if out:
            yield pd.DataFrame(out, columns=out_cols)

    return sorted_df.mapInPandas(run, out_schema)
