"""Find equal substrings of many short strings by merging Burrows-Wheeler transforms.

The strings are cut into shards.  Each shard sorts its own suffixes once and keeps
the two characters before each, its transform.  The transforms are merged without
sorting suffixes again: an interleave says from which row of which shard each row
of the merged order comes, and each pass through the transforms refines it by two
more characters.  Two neighbouring rows that no pass has separated share a prefix of
twice as many characters as there were passes.
"""

from __future__ import annotations

import numpy as np

SHARD_STRINGS = 250
STEP = 2  # characters a pass


def _transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transform of a shard (0 where fewer than two characters stand before), and the place of each sorted suffix.

    Between them, for each row, the row of the suffix that starts two characters earlier.
    Places count the characters of all strings, with two more after each string.
    The bytes must lie between 1 and 255.  Equal suffixes keep the strings' order.
    """
    width = -(-(max(map(len, strings)) + STEP) // 8) * 8
    lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + STEP
    table = np.array(strings, f"S{2 * width}").view(np.uint8).reshape(len(strings), -1)
    suffixes = np.lib.stride_tricks.sliding_window_view(table, width, axis=1)[:, :width]
    row, column = np.nonzero(np.arange(width) < lengths[:, None])
    order = np.argsort(np.ascontiguousarray(suffixes[row, column]).view(f"S{width}").ravel(), kind="stable")
    before = table[row, column - 2].astype(np.uint16) << 8 | table[row, column - 1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return np.where(column < STEP, 0, before)[order].astype(np.uint16), rank[order - STEP], order


def equal_prefixes(strings: list[bytes], depth: int) -> np.ndarray:
    """A group number for each place in the strings, equal for suffixes whose first ``depth`` bytes are equal.

    Places count the characters of all strings, with one more after each string.
    Numbers of suffixes shorter than ``depth`` mean nothing.
    """
    shards = [strings[i : i + SHARD_STRINGS] for i in range(0, len(strings), SHARD_STRINGS)]
    transforms, earlier, orders = zip(*map(_transform, shards))
    firsts = np.cumsum([0, *map(len, transforms[:-1])])
    merged = np.concatenate(transforms)
    earlier = np.concatenate([rows + first for rows, first in zip(earlier, firsts)])
    # Rows that start at a string's end come first and stay in the order of the strings.
    ends = np.concatenate([np.arange(STEP * len(s)) + first for s, first in zip(shards, firsts)])
    group = np.zeros(len(merged), np.int32)
    row = np.arange(len(merged))
    starts = np.ones(len(merged), bool)
    for _ in range(depth // STEP):
        letters = merged[row]
        order = np.argsort(letters, kind="stable")[len(ends) :]
        row = np.concatenate([ends, earlier[row[order]]])
        letters, old = letters[order], group[order]
        starts[len(ends) + 1 :] = (letters[1:] != letters[:-1]) | (old[1:] != old[:-1])
        group = np.cumsum(starts, dtype=np.int32)
    places = np.concatenate([order + first for order, first in zip(orders, firsts)])
    out = np.empty(len(group), np.int64)
    out[places[row]] = group
    if depth % STEP:  # the last character of an odd depth
        letters = np.frombuffer(b"".join(s + bytes(STEP) for s in strings) + bytes(depth), np.uint8)
        out = np.unique(out * 256 + letters[depth - 1 :][: len(out)], return_inverse=True)[1]
    spare = np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)) + STEP) - 1
    return np.delete(out, spare)
