"""Near duplicates against a plain comparison of all pairs, chains and large groups of edited copies included."""

import random
from itertools import combinations

from sellerlake.llm import near_dedup


def word_pairs(text):
    words = (text or "").lower().split()
    return {*zip(words, words[1:])} or ({(words[0],)} if words else set())


def smallest_reachable(sets, percent=80):
    """The smallest id that each id reaches over links."""
    at = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(at[a] != at[b] for a, b in links):
        for a, b in links:
            at[a] = at[b] = min(at[a], at[b])
    return at


def test_edited_copies_form_the_same_groups_as_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(900)]  # made-up words
    texts = []
    for copies, edits in ((60, 9), (25, 4), (4, 2), (1, 0)):
        base = rng.choices(vocabulary, k=130)
        for _ in range(copies):
            words = base[:]
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    chain = rng.choices(vocabulary, k=130)
    for step in range(0, 60, 6):  # each is close to the next only
        chain[step:step + 6] = rng.choices(vocabulary, k=6)
        texts.append(" ".join(chain))
    texts += [None, "", "w1", "w1", "W1 w2"]
    rng.shuffle(texts)
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in near_dedup.near_duplicates(table, width=2).collect()}
    sets = {i: word_pairs(t) for i, t in enumerate(texts)}
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(sets)
    assert all(r.n_shingles == len(sets[i]) and r.kept == (r.component_id == i) for i, r in found.items())


def test_edited_copies_of_one_text_are_compared_in_proportion_to_their_number(spark, monkeypatch):
    rng = random.Random(3)
    fresh = lambda: "".join(rng.choices("abcdefghij", k=8))  # made-up words
    base = [fresh() for _ in range(140)]
    texts = [" ".join(base)]
    for _ in range(400):
        words = base[:]
        for at in rng.sample(range(140), min(int(rng.expovariate(1 / 5)) + 1, 20)):
            words[at] = fresh()
        texts.append(" ".join(words))
    found, plain = [], near_dedup.rare_pairs
    monkeypatch.setattr(near_dedup, "rare_pairs", lambda *args: found.append(plain(*args)) or found[0])
    monkeypatch.setattr(near_dedup, "discard", lambda *tables: None)
    groups = near_dedup.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), width=2)
    sets = {i: word_pairs(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in groups.collect()} == smallest_reachable(sets)
    assert found[0].count() < len(texts)
