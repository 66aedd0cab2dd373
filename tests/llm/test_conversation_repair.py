"""Conversation repair against a plain search over all edits, and on odd rows.  All chat turns are made up for the tests."""

import random

from keyflux.llm.conversation_repair import FOLLOWERS, cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, rows string, audit string"


def least_edits(rows):
    """Price and edits by filling the whole table of (rows read, role written last) from its end."""
    best = {(len(rows), 0): (0, ""), (len(rows), 3): (0, "")}
    for at in range(len(rows), -1, -1):
        for _ in range(4):  # an insertion stays at the same row
            for last in range(4):
                written = 3 if last == 2 else 2
                ways = [("I", 3, (at, written))]
                if at < len(rows):
                    role, fault = rows[at]
                    ways.append(("D", 4, (at + 1, last)))
                    if fault in ("", "t"):
                        extra = 3 * (fault == "t")
                        ways.append(("R", 3 + extra, (at + 1, written)))
                        ways += [("K", extra, (at + 1, to)) for r, to in FOLLOWERS[last].items() if r == role]
                known = [(best[to][0] + price, edit + best[to][1]) for edit, price, to in ways if to in best]
                known += [best[at, last]] if (at, last) in best else []
                if known:
                    best[at, last] = min(known)
    return best[0, 0]


def test_edits_equal_a_full_table():
    rng = random.Random(3)
    for _ in range(3000):
        rows = tuple((rng.choice("suuaa "), rng.choice(["", "", "", "b", "d", "t"])) for _ in range(rng.randint(0, 12)))
        assert cheapest_edits(rows) == least_edits(rows), rows


def chat(conv_id, *rows):
    return [(conv_id, turn, role, text, "own", "own") for turn, role, text in rows]


def test_repaired_chats(spark):
    rows = [
        *chat(1, (0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello!")),
        *chat(2, (0, "user", "Is it late?"), (0, "user", "Is it late?"), (4, "assistant", "It is noon.")),
        *chat(3, (1, "assistant", "And then"), (0, "user", "  \n")),
        *chat(4, (None, None, None), (None, "user", None)),
        *chat(None, (0, "user", "No chat number."), (1, "assistant", "Still a chat.")),
        *chat(5, *((n, "ua"[n % 2], f"Line {n}.") for n in range(2001))),
    ]
    found = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}

    def told(conv_id):
        return [(m["role"], m["text"]) for m in found[conv_id]["messages"]]

    assert (found[1]["audit"], found[1]["cost"]) == ("KKK", 0)
    assert told(1) == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello!")]
    assert (found[2]["audit"], found[2]["gaps"], found[2]["duplicate"], found[2]["illegal"]) == ("KDK", 3, 1, 1)
    assert (found[3]["audit"], found[3]["blank"], found[3]["truncated"], found[3]["cost"]) == ("DD", 1, 1, 8)
    assert (found[4]["audit"], found[4]["gaps"], found[4]["blank"], told(4)) == ("DD", 0, 2, [])
    assert found[None]["audit"] == "KK"
    assert found[5]["audit"] == "K" * 2001 + "I" and told(5)[-1] == ("assistant", "")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
