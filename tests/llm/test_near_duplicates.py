"""Near-duplicate groups against all pairs, and components against a plain search."""

import random
import re

from inkwell.llm.components import connected_components
from inkwell.llm.minhash_dedup import least_matches, near_duplicates


def groups(links, nodes):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(400 + i, 401 + i) for i in range(60)] + [(600, i) for i in range(601, 700)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    touched = {n for a, b in links if a != b for n in (a, b)}
    expected = groups(links, {n for link in links for n in link})
    assert {r.node: r.component for r in got} == {n: expected[n] for n in touched}
    assert len(got) == len(touched)


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_groups_match_all_pairs(spark):
    """Invented texts: chains of edits, copies in other case, short and blank ones, repeated and null ids."""
    rng = random.Random(2)
    words = [f"w{i}é" for i in range(400)]
    rows = []
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(3, 160))
        for _ in range(rng.randint(1, 7)):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
    rows += [rows[0].upper().replace("É", "é"), "", " \t", None, "one two", "One\ttwo", "one two three"]
    rng.shuffle(rows)
    rows = [(i * 3, t, "en") for i, t in enumerate(rows)]

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + 4]) for i in range(max(1, len(found) - 3))} if found else set()

    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups(links, sets)
    got = near_duplicates(spark.createDataFrame([*rows, (None, rows[0][1], "en")], "doc_id long, text string, node string"), shingle=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None) == [(i, len(s), expected[i], expected[i] == i) for i, s in sorted(sets.items())]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bounds_keep_similar_pairs():
    bounds = least_matches(0.8, 1e-6)
    assert bounds == sorted(bounds) and 0 < bounds[0] < 0.8 * 36 and bounds[-1] < 0.8 * 180
