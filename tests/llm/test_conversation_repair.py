"""Repairs against a plain search over all edits; all conversations here are made up."""

import hashlib
import heapq
import random

import numpy as np

from inkwell.llm.conversation_repair import END, ROW_COSTS, costs_after, repair_conversations, repair_report

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(rows):
    """Faults, cost, edits and turns of the cheapest repair, by trying edits in order of cost."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        kept = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not kept else "d" if (role, text) in seen else "t" if kept[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, state, turns = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return [faults.count(x) for x in "bdt"], cost, edits, turns
        if (i, state) in done:
            continue
        done.add((i, state))
        given, then = ("assistant", 3) if state == 2 else ("user", 2)
        heapq.heappush(heap, (cost + 3, edits + "I", i, then, (*turns, f"{given}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state, turns))
            if faults[i] in ("", "t"):
                flaw = 3 * (faults[i] == "t")
                heapq.heappush(heap, (cost + 3 + flaw, edits + "R", i + 1, then, (*turns, f"{given}:{text}")))
                if (state, (role or "")[:1]) in NEXT:
                    heapq.heappush(heap, (cost + flaw, edits + "K", i + 1, NEXT[state, role[:1]], (*turns, f"{role}:{text}")))


def made_up(rng, n):
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No", " ", "", None, "Why?", "ß!\n"]
    return [(rng.choice([None, *range(n)]), rng.choice(roles[:2] * 5 + roles), rng.choice(texts + [f"Text {i}." for i in range(12)])) for _ in range(n)]


def test_small_conversations_match_a_search_over_all_edits(spark):
    rng = random.Random(5)
    found = {conv: made_up(rng, rng.randint(1, 12)) for conv in [*range(150), None]}
    rows = [(conv, *row, "x") for conv, turns in found.items() for row in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")
    got = repair_report(repair_conversations(table)).collect()
    assert {r.conv_id for r in got} == set(found) and len(got) == len(found)
    for r in got:
        faults, cost, edits, turns = cheapest(found[r.conv_id])
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit) == (faults, cost, edits)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(turns).encode()).hexdigest()
    assert repair_report(repair_conversations(table.limit(0))).collect() == []


def test_long_conversation_is_repaired_in_pieces(spark):
    """One conversation of more rows than a piece holds, with texts that return much later."""
    rng = random.Random(6)
    rows = [(i, rng.choice(["user", "assistant", "assistant"]), rng.choice([f"Text {i}.", f"Text {i}", f"Text {i // 2}."])) for i in range(9000)]
    rows += [(i, "user", f"Text {i - 8000}.") for i in range(9000, 9500)]
    pieces = repair_conversations(spark.createDataFrame([(7, *r) for r in rows], "conv_id long, turn long, role string, text string"))
    assert pieces.count() > 2
    (got,) = repair_report(pieces).collect()
    seen, costs, codes = set(), END, []
    for _, role, text in rows:
        codes.append({"user": 2, "assistant": 3}[role] + (8 if (role, text) in seen else 12 if text[-1] != "." else 0))
        seen.add((role, text))
    for code in reversed(codes):
        costs = (ROW_COSTS[code] + costs).min(1)
    assert got.cost == costs[0] and got.duplicate == sum(c & 12 == 8 for c in codes)
    assert len(got.audit.replace("I", "")) == len(rows) and got.gaps == 0


def test_chunks_agree_with_one_pass():
    rng = np.random.default_rng(0)
    codes, last = rng.choice([1, 2, 3, 6, 14, 15], 3000), rng.random(3000) < 0.001
    after, _ = costs_after(codes, last)
    costs = END
    for i in range(len(codes) - 1, -1, -1):
        costs = END if last[i] else costs
        assert (after[i] == costs - costs.min()).all()
        costs = (ROW_COSTS[codes[i]] + costs).min(1)
