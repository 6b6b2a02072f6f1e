"""Periodic runs against a search of every period."""

import hashlib
import random

import pytest

from quakelens.llm.periods import periodic_runs, run_digests, searched


def plain_runs(words: list[str], least_periods: int, least_words: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smallest = not any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period))
            if end - start >= max(least_words, least_periods * period) and smallest:
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_periods,least_words", [(2, 2), (3, 5), (4, 6)])
def test_runs_equal_a_search_of_every_period(least_periods, least_words):
    rng = random.Random(5)
    texts = []
    for _ in range(300):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = [word if i < start else words[min(start + (i - start) % period, len(words) - 1)]
                     for i, word in enumerate(words)]
        texts.append(" ".join(words))
    found, left = searched(texts, least_periods, least_words)
    for text, runs, collapsed in zip(texts, found, left):
        words = text.split()
        wanted = plain_runs(words, least_periods, least_words)
        assert [tuple(run.values()) for run in runs] == wanted
        repeated = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert collapsed == " ".join(word for i, word in enumerate(words) if i not in repeated)


def test_odd_rows_have_defined_runs(spark):
    # Made-up rows: null, empty and very long texts, repeated and null ids, and a column with a clashing name.
    rows = [(1, None, 0), (2, "", 0), (None, "so so so so so so so", 0), (3, "x " * 300_000 + "y", 0), (3, "a b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(run_digests(periodic_runs(docs)).collect(), key=str)
    empty = hashlib.sha256(b"").hexdigest()
    by_id = {(r["doc_id"], r["n_runs"]): r for r in found}
    assert len(found) == 5 and by_id[1, 0]["collapsed_sha256"] == by_id[2, 0]["collapsed_sha256"] == empty
    assert tuple(by_id[None, 1])[2:6] == (0, 7, 1, 7000) and by_id[3, 1]["length"] == 300_000
    assert by_id[3, 1]["collapsed_sha256"] == hashlib.sha256(b"x y").hexdigest()
    assert by_id[3, 0]["period"] is None and periodic_runs(docs.limit(0)).count() == 0
