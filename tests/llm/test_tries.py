"""The prefix trie of conversations against one built turn by turn."""

import hashlib
import random

import pytest

from specflow.llm import tries

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def _expected(convs):
    """Every node from plain dictionaries; ``convs`` maps an id to its list of (role, text)."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(c for c in own if len(convs[c]) == len(node)))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                 sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _conversations():
    """Made up turns: shared openings, many copies of one conversation, one very long conversation, none."""
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "é", "hello there", "1:"]))
    convs = {(1 << 60) + c * 7: [turn() for _ in range(rng.randint(0, 5))] for c in rng.sample(range(500), 150)}
    same = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    convs |= {c: same[:] for c in range(1200, 1260)} | {1300: same + [("user", "more")], 1301: same[:2] * 150, 3: same[:2] * 140 + [("user", "x")]}
    return convs


@pytest.mark.parametrize("turns, ids", [(tries.SHARD_TURNS, tries.IDS), (25, 2)])
def test_equals_a_plain_trie(make, turns, ids, monkeypatch):
    monkeypatch.setattr(tries, "SHARD_TURNS", turns)
    monkeypatch.setattr(tries, "IDS", ids)
    convs = _conversations()
    rows = [(c, i, r or None, t or None, 1) for c, own in convs.items() for i, (r, t) in enumerate(own)]
    random.Random(1).shuffle(rows)
    got = tries.prefix_trie(make(rows, SCHEMA), make([(c,) for c in convs], "conv_id long")).collect()
    assert {tuple(r) for r in got} == _expected(convs)
    assert len(got) == len(_expected(convs))


def test_odd_rows(make):
    rows = [(1, None, "user", "first", 0), (1, 2, "user", "b", 0), (1, 2, "user", "b", 0), (None, 1, "user", "lost", 0)]
    got = tries.prefix_trie(make(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == _expected({1: [("user", "first"), ("user", "b"), ("user", "b")]})


def test_no_conversation(make):
    assert tries.prefix_trie(make([], SCHEMA)).count() == 0
