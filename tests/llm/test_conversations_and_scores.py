"""Prefix trie, conversation repair and exact search against brute-force versions on small rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlane.llm import conversation_repair, conversation_trie
from eventlane.llm.conversation_repair import cheapest_edits, repair_report
from eventlane.llm.conversation_trie import prefix_trie
from eventlane.llm.top_scores import top_scores

TURNS = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def frame(spark, rows, schema=TURNS):
    # columns whose names the operators use themselves
    clashing = {c: F.lit("x") for c in ("a", "b", "size", "depth", "audit", "fault", "owned", "length", "grid")}
    return spark.createDataFrame(rows, schema).withColumns(clashing).repartition(5)


def trie_by_hand(conversations):
    """Nodes from a dictionary of prefixes; ``conversations`` maps ids to lists of (role, text)."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        saved[node] = sum(saved[c] for c in below[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    ends = {n: [c for c in m if len(conversations[c]) == len(n)] for n, m in members.items()}
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(ends[n]), len(below[n]), leaves[n],
             saved[n], sha(",".join(map(str, ends[n])))) for n, m in members.items()}


@pytest.mark.parametrize("cells", [conversation_trie.CELLS, 40])
def test_trie_equals_brute_force(spark, cells):  # with small matrices, nodes span many pieces
    rng = random.Random(5)
    conversations = {}
    for conv_id in rng.sample(range(20_000), 300):  # made-up turns; a third are copies of one opening
        length = rng.choice((0, 1, 3, 6, 9))
        conversations[conv_id] = [("user", "hello")] * 5 if rng.random() < 0.3 else [
            (rng.choice(("user", "assistant")), rng.choice(("", "one", "two ü"))) for _ in range(length)]
    conversations[20_001] = [("user", f"turn {i}") for i in range(700)]
    rows = [(c, None, None, None) for c in conversations] + [
        (c, i or None, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    got = prefix_trie(frame(spark, [*rows, (None, 1, "user", "no conversation")]), cells).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == trie_by_hand(conversations)


def test_trie_of_nulls_and_of_nothing(spark):
    got = prefix_trie(frame(spark, [(1, 1, None, "a"), (2, 1, "", "a"), (3, 1, "user", None), (4, 1, None, None)]))
    assert {(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in got.collect()} == {
        (1, 0, 4, 1), (1, 1, 2, 1), (3, 1, 1, 0)}
    assert prefix_trie(frame(spark, [])).count() == 0


def repairs_by_hand(turns):
    """Cheapest (cost, edits, turns) of all ways to repair, place by place. ``turns`` has (role,
    text, fault) with fault "", "cut" or "bad"."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    roles = {"u": "user", "a": "assistant"}

    def better(ways, place, way):
        if place is not None and (place not in ways or way[:2] < ways[place][:2]):
            ways[place] = way

    def inserted(ways):
        for _ in range(3):
            for place, (cost, edits, kept) in list(ways.items()):
                for initial, role in roles.items():
                    better(ways, follows.get((place, initial)), (cost + 5, edits + "I", (*kept, f"{role}:")))
        return ways

    ways = inserted({"": (0, "", ())})
    for role, text, fault in turns:
        new = {}
        for place, (cost, edits, kept) in ways.items():
            better(new, place, (cost + 2, edits + "D", kept))
            if fault != "bad":
                cost += 5 * (fault == "cut")
                better(new, follows.get((place, role[:1])), (cost, edits + "K", (*kept, f"{role}:{text}")))
                for initial, other in roles.items():
                    better(new, follows.get((place, initial)), (cost + 1, edits + "R", (*kept, f"{other}:{text}")))
        ways = inserted(new)
    cost, edits, kept = min(ways[p] for p in ("", "a") if p in ways)
    return cost, edits, sha("\n".join(kept))


def test_notes_of_long_conversations_come_back_from_disk(monkeypatch):
    monkeypatch.setattr(conversation_repair, "HELD", 3)
    notes = conversation_repair._Notes()
    for i in range(11):
        notes.add(i)
    assert notes.blocks == 3 and list(notes.backwards()) == list(range(11))[::-1]


def test_repairs_equal_brute_force(spark):
    rng, rows, want = random.Random(7), [], {}
    for conv_id in range(250):  # made-up turns with faults
        turns, seen = [], set()
        for i in range(rng.randrange(12)):
            role = rng.choice(("user", "assistant", "system", "", "tool"))
            text = rng.choice((f"Turn {i}.", f"Turn {i}! \n", f"turn {i} is cut", " \t", "Again."))
            fault = "bad" if not text.strip() or (role, text) in seen else "" if text.strip()[-1] in ".!" else "cut"
            seen.add((role, text))
            turns.append((role, text, fault))
            rows.append((conv_id, i * 2, role, text))
        rows.append((conv_id, 1, None, None))
        want[conv_id] = (max(0, len(turns) - 1), *repairs_by_hand(turns))
    got = repair_report(frame(spark, rows)).collect()
    assert {r.conv_id: (r.gaps, r.cost, r.audit, r.repaired_sha256) for r in got} == want


def test_faults_are_counted_once_and_odd_turns_are_defined(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, None, "cut"),
            (1, 8, "assistant", None), (2, 5, None, None), (None, 1, "user", "Hi.")]  # made-up turns
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(frame(spark, rows)).collect()}
    assert got[1][:5] == (3, 1, 2, 1, 4)
    assert got[2] == (0, 0, 0, 0, 0, 0, "", sha("")) and len(got) == 2
    assert cheapest_edits(frame(spark, [])).count() == 0 and repair_report(frame(spark, [])).count() == 0


def best_by_hand(vectors, asked, k):
    out = []
    for q in asked:
        scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


@pytest.mark.parametrize("size", [1.0, 1000.0, 3e5])
def test_top_scores_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr("eventlane.llm.top_scores.QUERIES", 7)
    monkeypatch.setattr("eventlane.llm.top_scores.CANDIDATES", 30)
    rng = np.random.default_rng(2)
    rows = [(i, (rng.standard_normal(4) * size).tolist()) for i in range(120)]
    rows += [(i, [size, 0.0, 0.0, -size]) for i in range(200, 290)]  # ties
    vectors = {i: np.floor(np.array(v) * 256).astype(np.int64) for i, v in rows}
    odd = [(300, None), (301, []), (302, [1.0, None, 2.0, 3.0]), (303, [1.0, float("nan"), 0.0, 0.0]),
           (304, [float("inf"), 0.0, 0.0, 0.0]), (None, [1.0, 1.0, 1.0, 1.0]), rows[0]]
    every = frame(spark, rows + odd, "vec_id long, vector array<double>")
    got = top_scores(every.where("vec_id % 10 = 0"), every, 4)
    assert sorted(map(tuple, got.collect())) == best_by_hand(vectors, [i for i in vectors if i % 10 == 0], 4)


def test_top_scores_of_few_and_extreme_vectors(spark):
    schema = "vec_id long, vector array<double>"
    few = frame(spark, [(1, [1.0]), (2, [-1.0]), (3, [1e300]), (4, [0.5, 0.5])], schema)
    got = [tuple(r)[:3] for r in top_scores(few, few).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert top_scores(few.where("false"), few).count() == top_scores(few, few.where("false")).count() == 0
