"""Planted benchmark items are found, edited or not, and other documents are left alone."""

import random

import numpy as np

from inkwell.llm.decontamination import find_contamination, smith_waterman


def test_alignment_scores():
    def plain(a, b):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        return table.max()

    rng = np.random.default_rng(0)
    passages, items = rng.integers(1, 4, (50, 30)).astype(np.uint64), rng.integers(1, 4, (50, 12)).astype(np.uint64)
    assert smith_waterman(passages, items).tolist() == [plain(a, b) for a, b in zip(passages, items)]


def test_planted_items(spark):
    """Made-up items, whole or with edited words, inside made-up documents."""
    rng = random.Random(0)
    words = [f"word{i}" for i in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, text(rng.randint(12, 40))) for i in range(30)] + [(30, None), (31, " "), (32, "?!"), (33, "quite short")]
    docs, truth = [], set()
    for doc in range(200):
        body = text(rng.randint(0, 300))
        if doc % 4 == 0:
            item, passage = items[doc % 30]
            parts = passage.upper().split()
            for _ in range(len(parts) // 8):
                parts[rng.randrange(len(parts))] = rng.choice(["changed", "two words", ""])
            body = f"{body}. {', '.join(p for p in parts if p)} {text(40)}"
            truth.add((doc, item))
        docs.append((doc, body, "x"))
    docs += [(900, None, "x"), (901, "", "x"), (None, items[3][1], "x"), (902, "it is quite short here", "x"), (903, "Quite short!", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == truth | {(None, 3), (903, 33)} and len(got) == len(truth) + 2
    assert all(0.5 <= r.score <= 1 for r in got)
    assert find_contamination(frame, benchmark.limit(0)).collect() == find_contamination(frame.limit(0), benchmark).collect() == []


def test_items_of_one_template(spark):
    """Made-up questions that differ in one word are found, also with a changed word."""
    places = ["france", "peru", "kenya", "japan", "norway", "chile", "india", "egypt"]
    items = [(i, f"what is the capital city of {place}") for i, place in enumerate(places)]
    filler = " ".join(f"other{i}" for i in range(40))
    docs = [(i, f"{filler} {text} {filler}") for i, text in items]
    docs += [(100 + i, f"{filler} {text.replace('capital', 'largest')} {filler}") for i, text in items]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    scores = {(r.doc_id, r.item_id): r.score for r in found}
    assert scores == {(i, i): 1 for i, _ in items} | {(100 + i, i): 11 / 14 for i, _ in items}
    other = spark.createDataFrame([(1, f"{filler} what is the capital city of nowhere {filler}")], "doc_id long, text string")
    assert find_contamination(other, spark.createDataFrame(items, "item_id long, text string")).collect() == []


def test_copy_after_a_repeated_phrase(spark):
    """A made-up item is found behind many repeats of a phrase that it also has."""
    item = "one two three four " + " ".join(f"word{i}" for i in range(16))
    docs = [(1, "one two three four and so on " * 30 + item), (2, "one two three four and so on " * 30)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 7, 1.0)]


def test_short_items_need_nearly_all_words(spark):
    """Made-up short questions: an everyday phrase in them is no copy, a single changed word is one."""
    items = [(1, "what is the capital of france"), (2, "the capital of france"), (3, "what is the capital city of france")]
    docs = [(1, "it was the capital of a small kingdom"), (2, "so what is the largest capital"), (3, "tell me what is the capital of france please"), (4, "and what was the capital of france then"), (5, "near the capital city of peru")]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (3, 2), (3, 3), (4, 1), (4, 2)}


def test_all_edited_copies_above_the_limit_are_found(spark):
    """Made-up copies with changed, missing and added words, against an alignment of every document with every item."""
    rng = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    items = [rng.choices(words, k=rng.randint(12, 40)) for _ in range(20)]
    items.append([f"third{i}" for i in range(18)])
    docs = [[w if i % 3 < 2 else "changed" for i, w in enumerate(items[-1])], [x for w in items[0] for x in (w, "added")]]
    for _ in range(300):
        share, copy = rng.random() * 0.6, []
        for word in rng.choice(items):
            edit = rng.random() < share
            copy += [word] if not edit else rng.choice([[], [rng.choice(words)], [word, rng.choice(words)]])
        docs.append(rng.choices(words, k=rng.randint(0, 30)) + copy + rng.choices(words, k=rng.randint(0, 30)))
    number = {w: i + 1 for i, w in enumerate({w for x in docs + items for w in x})}
    rows = lambda lists: np.array([[number[w] for w in x] + [0] * (max(map(len, lists)) - len(x)) for x in lists], np.uint64)
    expected = {}
    for i, item in enumerate(items):
        scores = smith_waterman(rows(docs), np.repeat(rows([item]), len(docs), 0)) / (2 * len(item))
        expected |= {(d, i): s for d, s in enumerate(scores.tolist()) if s >= 0.5}
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.score for r in find_contamination(frame, benchmark).collect()} == expected
    assert (0, 20) in expected and len(expected) > 150
