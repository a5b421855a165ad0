"""Conversation repair against a search through all edits. All conversations are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from voltline.llm import conversation_repair
from voltline.llm.conversation_repair import Costs, Strings, repair_conversations

CHEAP_INSERTS = Costs(rerole=3, delete=2, insert=1, truncated=1)


def best_by_search(turns, costs, inserts):
    """Report values and repaired turns of one conversation, by trying every combination of edits."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    seen, faults, choices = set(), [], []
    added = [[]] + [[("I", costs.insert, role, "") for role in roles] for n in range(1, inserts + 1) for roles in itertools.product(("user", "assistant"), repeat=n)]
    for _, role, text in turns:
        body = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        ways = [[("D", costs.delete, None, None)]]
        if fault not in ("blank", "duplicate"):
            more = costs.truncated if fault else 0
            ways += [[("K", more, role, text)]] + [[("R", more + costs.rerole, new, text)] for new in ("user", "assistant")]
        choices += [added, ways]
    best = None
    for parts in itertools.product(*choices, added):
        edits = list(itertools.chain(*parts))
        kept = [(role, text) for edit, _, role, text in edits if edit != "D"]
        if all(role for role, _ in kept) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept)):
            key = sum(e[1] for e in edits), "".join(e[0] for e in edits)
            best = min(best or (key, kept), (key, kept), key=lambda b: b[0])
    initials = [(role or " ")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    known = {t for t, _, _ in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best[0]), best[1]


def conversations(seed, size):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?\n", "and then", " ", "", None, "Yes."]
    for conv in range(40):
        n = rng.randint(1, size)
        yield conv, [(rng.choice([None, 0, 1, 2, 3, 5]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("costs, size, inserts, chunk_bits", [(Costs(), 6, 0, 16), (Costs(), 6, 0, 1), (CHEAP_INSERTS, 3, 2, 16), (CHEAP_INSERTS, 3, 2, 0)])
def test_repairs_are_the_cheapest(spark, monkeypatch, costs, size, inserts, chunk_bits):
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", chunk_bits)
    given = dict(conversations(size, size))
    given[None] = given[0]
    rows = [(conv, *turn, "clash", 1) for conv, turns in given.items() for turn in turns]
    random.Random(1).shuffle(rows)
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, position string, cost int").repartition(3), costs)
    report = {r["conv_id"]: tuple(r)[1:] for r in repair.report.collect()}
    turns = {}
    for row in sorted(repair.turns.collect(), key=lambda r: (r["position"], r["part"])):
        turns.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    for conv, original in given.items():
        expected, left = best_by_search(original, costs, inserts)
        assert report[conv] == expected
        assert turns.get(conv, []) == left


def test_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))
    assert repair.report.count() == repair.turns.count() == 0


@pytest.mark.parametrize("prime", [Strings.PRIME, 3])
def test_shared_strings_sort_like_plain_ones(monkeypatch, prime):
    """A modulus of 3 makes most hashes collide, which must only cost time."""
    monkeypatch.setattr(Strings, "PRIME", prime)
    rng, strings, plain = random.Random(5), Strings(), {0: ""}
    for _ in range(300):
        parent, label = rng.choice(list(plain)[-20:]), rng.choice("DK")
        plain[strings.add(parent, label)] = plain[parent] + label
    for _ in range(3000):
        a, b = rng.choice(list(plain)), rng.choice(list(plain))
        assert strings.before(a, b) == (plain[a] < plain[b])


def test_free_inserts_are_refused():
    with pytest.raises(ValueError):
        Costs(insert=0)
