"""Spelling variants against a comparison of all words."""

import random

from quakelens.llm import spelling
from quakelens.llm.spelling import spelling_forms, word_counts


def one_letter_apart(one: str, two: str) -> bool:
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two)) == 1
    short, long = sorted((one, two), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long))) and len(long) == len(short) + 1


def plain_forms(counts: dict[str, int]) -> set[tuple]:
    near = {w: sorted((v for v in counts if one_letter_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 10 * n else None for w, n in counts.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def made_up_words(rng: random.Random) -> dict[str, int]:
    """Invented words of few letters with slips of one or two letters, and counts that make chains."""
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abcdeimnrstuéß") for _ in range(rng.randint(1, 11)))
        counts[word] = 5000
        for step in (400, 30, 30, 2):
            i = rng.randrange(len(word))
            word = rng.choice((word[:i] + word[i + 1:], word[:i] + rng.choice("aest") + word[i:],
                               word[:i] + rng.choice("ñaest") + word[i + 1:])) or "a"
            counts.setdefault(word, step)
    return counts


def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch):
    counts = made_up_words(random.Random(3))
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    wanted = plain_forms(counts)
    assert sum(form is not None for *_, form, _, _ in wanted) > 50
    assert set(map(tuple, spelling_forms(frame).collect())) == wanted
    # Also when blocks are cut into parts.
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 3)
    assert set(map(tuple, spelling_forms(frame).collect())) == wanted


def test_words_are_counted_over_whole_texts(spark):
    # Made-up texts; the long word stands for broken input.
    long = "ab" * 50_000
    rows = [(1, "Straßen-Bahnhof STRAßEN", 0), (2, None, 0), (3, "", 0), (4, f"straßen bahnhof {long}x {long}x ÉCOLIER écolier", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    found = dict(map(tuple, word_counts(docs).collect()))
    assert found == {"straßen": 3, "bahnhof": 2, f"{long}x": 2}
    assert {r["word"]: r["form"] for r in spelling_forms(word_counts(docs)).collect()} == dict.fromkeys(found)
    assert spelling_forms(word_counts(docs.limit(0))).count() == 0
