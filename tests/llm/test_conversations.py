"""Conversation repair against a search of all edits, over one task and over many.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from cartlens.llm.conversations import FAULTS, repair, repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"
ROLES = ["tool", "system", "user", "assistant"]


def cheapest(turns: tuple) -> tuple[int, str]:
    """Cost and edits of the best repair of (role number, fault) pairs, from all that are possible."""

    @lru_cache(maxsize=None)
    def go(at: int, state: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if at == len(turns) and state in "-a" else []
        following = "a" if state == "u" else "u"
        add = lambda cost, edit, rest: options.append((cost + rest[0], edit + rest[1]))
        if inserted < 3:
            add(2, "I", go(at, following, inserted + 1))
        if at < len(turns):
            role, fault = "-sua"[turns[at][0]], FAULTS[turns[at][1]]
            add(3, "D", go(at + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                add(2 + (fault == "truncated"), "R", go(at + 1, following, 0))
                if role == following or role + state == "s-":
                    add(fault == "truncated", "K", go(at + 1, role, 0))
        return min(options) if options else (10**9, "")

    return go(0, "-", 0)


def codes_of(rows: list[tuple]) -> bytes:
    """Role and fault numbers of the turns of one conversation."""
    seen, codes = set(), bytearray()
    for _, _, role, text in rows:
        fault = 1 if not text else 2 if (role, text) in seen else 0 if text[-1] in ".!?" else 3
        seen.add((role, text))
        codes.append(4 * ROLES.index(role) + fault)
    return bytes(codes)


def test_repairs_are_the_cheapest_and_first_in_the_alphabet():
    chooser = random.Random(8)
    for _ in range(3000):
        turns = tuple((chooser.randrange(4), chooser.choice([0, 0, 0, 1, 2, 3])) for _ in range(chooser.randint(0, 9)))
        assert "".join(edits for edits, *_ in repair(bytes(4 * r + f for r, f in turns))) == cheapest(turns)[1]


def test_a_report_by_hand(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 4, "user", "Hello?"), (1, 5, "assistant", "Hi, how can I"),
            (2, None, "assistant", "Yes."), (2, 1, None, " \t"), (3, 1, "user", None), (None, 7, "user", "No id.")]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    found = {r["conv_id"]: r for r in repair_reports(repair_conversations(turns)).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {k: tuple(r[n] for n in names) for k, r in found.items()} == {
        1: (2, 0, 1, 1, 1, 4, "KKDK", sha("system:Be brief.", "user:Hello?", "assistant:Hi, how can I")),
        2: (0, 1, 0, 0, 1, 5, "IKD", sha("user:", "assistant:Yes.")),
        3: (0, 1, 0, 0, 0, 3, "D", sha()),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:No id.", "assistant:"))}


def test_a_conversation_over_many_tasks_is_repaired_as_a_whole(spark):
    chooser = random.Random(9)
    texts = ["Yes.", "No!", "cut off", "", *[f"Number {i}." for i in range(400)]]
    rows = [(50, i, chooser.choice(ROLES), chooser.choice(texts)) for i in range(2500)]
    others = [(i, 0, "user", "Hi.") for i in range(40)]
    turns = spark.createDataFrame(rows + others, "conv_id long, turn long, role string, text string")
    audit = {r["conv_id"]: r["audit"] for r in repair_reports(repair_conversations(turns)).collect()}
    assert audit == dict.fromkeys(range(40), "KI") | {50: "".join(edits for edits, *_ in repair(codes_of(rows)))}


def test_no_turns_give_no_reports(spark):
    assert repair_reports(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
