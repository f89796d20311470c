"""Conversation repair and the prefix trie against plain versions, on small made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest

from gatehouse.llm import prefix_trie, sorted_rows, turn_repair

TURN = "conv_id long, turn long, role string, text string, part int"
# Made-up turns: every role and fault, nulls, empty texts and repeated rows; one conversation holds a third of them.
TEXTS = ["Fine.", "Why?", "No end", "", " \n", None, "Fine."]


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    owner = lambda: 7 if rng.random() < 0.33 else rng.randrange(40)
    rows = [(owner(), rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(TEXTS), 1) for _ in range(300)]
    return [*rows, *rows[:20], (None, 1, "user", "Lost.", 1)]


@pytest.fixture(params=[None, 40])
def split(spark, request):
    """Once as planned, once over so many partitions that conversations are cut."""
    if request.param:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def grouped(rows: list[tuple]) -> dict:
    found = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(x) for c, x in found.items()}


def plain_repair(turns: list[tuple]) -> tuple:
    """(cost, audit, repaired lines) by trying every edit at every row."""
    seen, faults = set(), []
    for *_, role, text in turns:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("gone" if not body or (role, text) in seen else "cut" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    steps = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @lru_cache(None)
    def best(i: int, state: str, inserted: int) -> tuple:
        ways = []
        other = "a" if state == "u" else "u"

        def way(cost, edit, written, rest):
            ways.append((cost + rest[0], edit + rest[1], (written, *rest[2])))

        if i == len(turns):
            if state in ("", "a"):
                ways.append((0, "", ()))
        else:
            role, text = turns[i][2:]
            way(3, "D", None, best(i + 1, state, 0))
            if faults[i] != "gone":
                extra = faults[i] == "cut"
                if role[:1] in steps[state]:
                    way(extra, "K", f"{role}:{text}", best(i + 1, role[:1], 0))
                way(2 + extra, "R", {"a": "assistant", "u": "user"}[other] + f":{text}", best(i + 1, other, 0))
        if inserted < 3:
            way(2, "I", {"a": "assistant", "u": "user"}[other] + ":", best(i, other, inserted + 1))
        return min(ways, key=lambda w: w[:2], default=(10**9, "~", ()))

    cost, audit, lines = best(0, "", 0)
    return cost, audit, "\n".join(x for x in lines if x is not None)


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_are_the_cheapest(spark, split, seed):
    rows = made_up(seed)
    report = {r["conv_id"]: r for r in turn_repair.repair_report(turn_repair.repair_turns(spark.createDataFrame(rows, TURN))).collect()}
    expected = grouped(rows)
    assert report.keys() == expected.keys()
    for conv_id, turns in expected.items():
        cost, audit, text = plain_repair(turns)
        found = report[conv_id]
        assert (found["cost"], found["audit"], found["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_long_runs_cost_what_single_rows_cost():
    # 5,000 equal user turns: powers of one table against a plain walk through the rows.
    symbols = bytes([4] * 5000 + [8] * 3)
    edits, written = turn_repair.repair(symbols)
    table = turn_repair.crossing(symbols)
    costs = {"K": 0, "R": 2, "D": 3, "I": 2}
    assert sum(costs[e] for e in edits) == min(table[0][j][0] + turn_repair.ENDINGS[j][1] for j in range(4))
    assert "".join(written).replace("-", "") == "ua" * (len(written.replace("-", "")) // 2)


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURN)
    assert turn_repair.repair_report(turn_repair.repair_turns(none)).collect() == []
    assert prefix_trie.conversation_trie(none).collect() == []


def plain_trie(conversations: dict) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(s[:-1] for s in members if s)
    leaves, saved = Counter(), Counter()
    for path, those in members.items():
        words = (len(those) - 1) * len(path[-1][1].encode().split()) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += words
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(those), len(path), min(members[path[:-1]]) if path else None, len(those), children[path], leaves[path], saved[path], digest(c for c in those if len(conversations[c]) == len(path)))
        for path, those in members.items()
    )


@pytest.mark.parametrize("band", [1 << 16, 3])
def test_trie_equals_a_plain_one(spark, split, band):
    rng = random.Random(5)
    shared = [(rng.choice(["user", None]), rng.choice(["one two", "three", "", None])) for _ in range(9)]
    rows = []
    for conv_id in range(60):
        turns = shared[: rng.randrange(10)] + [("user", str(rng.randrange(3)))] * rng.randrange(3)
        rows += [(conv_id, n, *turn, 1) for n, turn in enumerate(turns)]
    expected = plain_trie({c: () for c in range(62)} | {c: tuple(t[2:] for t in turns) for c, turns in grouped(rows).items()})
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURN), spark.range(62).toDF("conv_id"), shard_rows=50, band_turns=band)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_slots_are_minimal_and_never_shared():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 60, (2, 5000)).astype(np.uint64)
    slot, size = prefix_trie.slots(a, b)
    keys = set(zip(a.tolist(), b.tolist()))
    assert size == len(keys) and {s for s in slot.tolist()} == set(range(size))
    assert len(set(zip(a.tolist(), b.tolist(), slot.tolist()))) == size


def test_groups_fold_across_batches(spark):
    rows = spark.range(30_000).selectExpr("id % 3 as k", "id")
    found = sorted_rows.fold_groups(rows, ["k"], ["id"], lambda row: [row[0], 0, -1], _count, tuple, "k long, n long, last long")
    assert sorted(map(tuple, found.collect())) == [(k, 10_000, 29_997 + k) for k in range(3)]


def _count(state: list, row: tuple) -> None:
    assert row[1] > state[2]
    state[1], state[2] = state[1] + 1, row[1]
