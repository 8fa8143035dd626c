"""Near duplicates among pages of one template, and leaks between unusual blanks, on invented texts."""

import random
import tracemalloc

import pytest

from eventsieve.llm import chosen_path, latent_leaks
from eventsieve.llm.words import WordHasher, batches_by_size


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def test_many_texts_are_hashed_in_little_memory():
    texts = [words(random.Random(i), 700) for i in range(800)]
    tracemalloc.start()
    try:
        hasher = WordHasher()
        assert sum(len(hasher(texts[part])[0]) for part in batches_by_size(texts)) == 800 * 700
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30_000_000


@pytest.mark.parametrize("limits", [{}, {"node_rows": 100, "leaf_rows": 40}])
def test_pairs_within_one_template_are_all_found(spark, limits):
    """All pages share about 80% of their shingles with each other, which is too little, and 86% with one partner."""
    rng = random.Random(8)
    template, rows = words(rng, 400), []
    for pair in range(150):
        common = words(rng, 16)
        rows += [(2 * pair + i, f"{template} {common} {words(rng, 30)}") for i in range(2)]

    def shingles(text):
        split = text.split()
        return {tuple(split[i : i + 5]) for i in range(len(split) - 4)}

    sets = [shingles(text) for _, text in rows]
    alike = [len(sets[0] & other) / len(sets[0] | other) for other in sets[1:]]
    assert alike[0] >= 0.85 and max(alike[1:]) < 0.85
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in chosen_path.near_duplicates(docs, percent=85, **limits).collect()}
    assert found == {i: i - i % 2 for i in range(300)}


def test_leaks_are_found_between_unusual_blanks(spark):
    """Non-breaking spaces part no words, here as in the passages, so places do not drift apart."""
    rng = random.Random(9)
    item = words(rng, 40) + "."
    reworded = item.split()
    for i in range(3, 30, 6):
        reworded[i] = "changed"
    texts = [words(rng, 80).replace(" ", "\u00a0") + " " + item + " " + words(rng, 50), words(rng, 37) + " " + " ".join(reworded)]
    texts += [words(rng, 200) for _ in range(30)] + [None, "", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, words(rng, 30)), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in latent_leaks.find_leaks(docs, benchmark).collect()} == {(0, 7), (1, 7)}
