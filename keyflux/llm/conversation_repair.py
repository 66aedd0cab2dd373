"""Repair the turn structure of chats with the cheapest edits.

A chat that a model can learn from has at most one opening system message and
then pairs of a user and an assistant message.  Real logs lose rows, repeat
them and carry wrong roles.  Each chat is a lattice: a node is a number of rows
read and the role written last, an edge keeps, re-labels, deletes or inserts
one message at a price.  Two Dijkstra searches, one from the start and one from
the end, meet in the middle; once every equally cheap meeting point is known,
the alphabetically least list of edits is read off.

Spark gathers each chat, sorts it and assembles the repaired messages; Python
sees roles and texts once and returns positions.  A chat is one record, so it is
held by one task, in memory that grows with that chat alone.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

# By the role written last (none, system, user, assistant): the roles that may follow, each with its own number.
FOLLOWERS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
COMPLETE = (0, 3)
ROLES = {2: "user", 3: "assistant"}

Row = tuple[str, str]  # a role's initial, and b (blank), d (duplicate), t (truncated) or nothing
Node = tuple[int, int]


def edges(rows: tuple[Row, ...], node: Node) -> list[tuple[str, int, Node]]:
    """Edits possible at a node: initial, price and the node they lead to."""
    at, last = node
    written = 3 if last == 2 else 2  # the role that an inserted or re-labelled message takes
    found = [("I", INSERT, (at, written))]
    if at < len(rows):
        role, fault = rows[at]
        found.append(("D", DELETE, (at + 1, last)))
        if fault not in ("b", "d"):
            extra = UNFINISHED if fault == "t" else 0
            found.append(("R", RELABEL + extra, (at + 1, written)))
            if role in FOLLOWERS[last]:
                found.append(("K", extra, (at + 1, FOLLOWERS[last][role])))
    return found


@lru_cache(maxsize=1 << 14)
def cheapest_edits(rows: tuple[Row, ...]) -> tuple[int, str]:
    """Price and initials of the cheapest edits that give a complete chat; of equal ones the least in ASCII order."""
    start = (0, 0)
    ahead = {(at, last): edges(rows, (at, last)) for at in range(len(rows) + 1) for last in range(4)}
    behind: dict[Node, list] = {node: [] for node in ahead}
    for node, found in ahead.items():
        for edit, price, to in found:
            behind[to].append((edit, price, node))

    graphs = (ahead, behind)
    ends = {(len(rows), last): 0 for last in COMPLETE}
    reached = ({start: 0}, dict(ends))
    heaps = tuple([(0, node) for node in side] for side in reached)
    settled: tuple[dict[Node, int], dict[Node, int]] = ({}, {})
    best = 0 if not rows else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        price, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = price
        for _, step, to in graphs[side][node]:
            if price + step < reached[side].get(to, float("inf")):
                reached[side][to] = price + step
                heapq.heappush(heaps[side], (price + step, to))
            if to in reached[1 - side]:
                best = min(best, price + step + reached[1 - side][to])

    from_start, to_end = settled[0], ends | settled[1]
    crossing: set[Node] = set()  # nodes of the forward search on some cheapest way

    def leads_on(price: int, to: Node) -> bool:
        """Whether a way that reaches ``to`` at ``price`` can still be a cheapest one."""
        return price + to_end.get(to, float("inf")) == best or (to in crossing and from_start[to] == price)

    for price, node in sorted(((price, node) for node, price in from_start.items()), reverse=True):  # free edges read a row
        if any(leads_on(price + step, to) for _, step, to in ahead[node]):
            crossing.add(node)
    audit, node, price = [], start, 0
    while price < best or node not in ends:
        edit, step, node = min(e for e in ahead[node] if leads_on(price + e[1], e[2]))
        audit.append(edit)
        price += step
    return int(best), "".join(audit)


def faults(roles: list[str], texts: list[str]) -> list[str]:
    """Each row's first fault: b (blank), d (role and text seen earlier), t (no sentence end) or nothing."""
    found, seen = [], set()
    for row in zip(roles, texts):
        words = row[1].rstrip(BLANKS)
        found.append("b" if not words else "d" if row in seen else "t" if words[-1] not in SENTENCE_ENDS else "")
        seen.add(row)
    return found


def written_messages(audit: str, roles: list[str]) -> list[dict]:
    """The repaired chat: each message's role and the row its text comes from (none for inserted ones)."""
    messages, at, last = [], 0, 0
    for edit in audit:
        if edit != "D":
            last = FOLLOWERS[last][roles[at][:1]] if edit == "K" else 3 if last == 2 else 2
            role = roles[at] if edit == "K" else ROLES[last]
            messages.append({"role": role, "row": None if edit == "I" else at})
        at += edit != "I"
    return messages


def repaired(roles: Column, texts: Column) -> Column:
    """Struct of a chat's faults, price, edits and messages, from the arrays of its roles and texts."""

    @F.pandas_udf(
        "struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string,"
        " messages: array<struct<role: string, row: int>>>"
    )
    def repair(all_roles: pd.Series, all_texts: pd.Series) -> pd.DataFrame:
        out = []
        for own, said in zip(map(list, all_roles), all_texts):
            found, initials = faults(own, said), [role[:1] for role in own]
            cost, audit = cheapest_edits(tuple(zip(initials, found)))
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            out.append((*map(found.count, "bdt"), illegal, cost, audit, written_messages(audit, own)))
        return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages"])

    return repair(roles, texts)


def missing_turns(turns: Column) -> Column:
    """How many numbers between the first and the last turn are absent; 0 without any numbered turn."""
    known = F.array_distinct(F.array_compact(turns))
    return F.coalesce(F.array_max(known) - F.array_min(known) + 1 - F.size(known), F.lit(0)).cast("long")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of rows (conv_id, turn, role, text): what was wrong, the edits and the repaired chat.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` rows by their first fault, ``illegal`` pairs of neighbours whose
    roles can't follow each other.  ``audit`` has one letter per edit (Keep,
    Relabel, Delete, Insert), ``cost`` their price, ``messages`` the repaired chat
    as (role, text).

    Rows are taken by turn, nulls first; equal turns by role and text.  A null role
    or text counts as one space, so such a row is blank or needs a new role.  Rows
    without a conv_id are one chat.  An empty table gives an empty result; other
    columns may have any name.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    found = chats.withColumn("r", repaired(F.col("rows.role"), F.col("rows.text")))

    def with_text(message: Column) -> Column:
        text = F.when(message["row"].isNull(), "").otherwise(F.get(F.col("rows.text"), message["row"]))
        return F.struct(message["role"].alias("role"), text.alias("text"))

    counts = [F.col(f"r.{c}") for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")]
    return found.select(
        "conv_id", missing_turns(F.col("rows.turn")).alias("gaps"), *counts, F.transform("r.messages", with_text).alias("messages")
    )
