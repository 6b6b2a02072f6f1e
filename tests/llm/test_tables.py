"""Operators on whole tables: odd rows, empty tables, extra columns, and groups of copies."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakelens.llm import chat, contamination, html, lines, sharding, shingles, simhash
from quakelens.llm.components import connected_components

LONG = "a line of some length that many different texts share word for word, as notices do"
TEXTS = [(1, f"{LONG}\nfirst of its kind"), (2, f"own words here\n{LONG.upper()}"), (3, None), (4, ""),
         (5, f"{LONG}\nfirst of its kind"), (6, "another text about something else entirely, with no copy anywhere")]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS], "doc_id long, text string, hash string, drop int")


def test_components_take_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_repeated_lines_stay_once(docs):
    found = {row["doc_id"]: row for row in lines.dedupe_lines(docs).collect()}
    assert found[1]["text"] == TEXTS[0][1] and found[6]["text"] == TEXTS[5][1]
    assert found[2]["text"] == "own words here" and found[5]["text"] == "first of its kind"
    assert found[3]["text"] is None and found[4]["text"] == "" and found[1]["hash"] == "x"


def test_similar_lines_equal_their_plain_jaccard_similarity(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        one = "".join(rng.choice("abcdé 東") for _ in range(rng.randint(1, 120)))
        rows.append((i, i, one, "".join(c if rng.random() > 0.02 else rng.choice("xyz") for c in one) + "end"[:rng.randint(0, 3)]))

    def plain(line: str) -> set[str]:
        return {line.strip(" ").ljust(5, "\0")[i:i + 5] for i in range(max(1, len(line.strip(" ")) - 4))}

    found = {r["a"] for r in lines.similar_pairs(spark.createDataFrame(rows, "a long, b long, one string, two string")).collect()}
    wanted = {i for i, _, a, b in rows if 5 * len(plain(a) & plain(b)) >= 4 * len(plain(a) | plain(b))}
    assert found == wanted and 30 < len(wanted) < 270


def test_nearly_all_similar_lines_share_a_group(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumnRenamed("doc_id", "id").selectExpr(
        "id _row", "id doc_id", "text")
    kept = sorted({line.strip(" ").lower() for r in docs.collect() for line in (r["text"] or "").split("\n")})
    kept = [line for line in kept if lines.LEAST_CHARS <= len(line) < 2000]
    sets = [{line[i:i + 5] for i in range(len(line) - 4)} for line in kept]
    pairs = [(a, b) for a in range(len(kept)) for b in range(a) if min(len(sets[a]), len(sets[b])) >= 0.8 * max(
        len(sets[a]), len(sets[b])) and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    groups = dict(map(tuple, lines.line_groups(docs, lines.signed_lines(docs)).collect()))

    def group(line: str) -> int:
        number = lines.line_hash(line)
        number -= (number >> 63) << 64
        return groups.get(number, number)

    assert pairs and sum(group(kept[a]) == group(kept[b]) for a, b in pairs) >= 0.9 * len(pairs)


def test_lines_just_below_the_similarity_are_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up lines that share two thirds of their text; the rest is their own.
    rng = random.Random(5)
    shared = "".join(rng.choice("abcdefghijklmnop ") for _ in range(160))
    texts = [shared + "".join(rng.choice("qrstuvwxyz") for _ in range(30)) for _ in range(200)]
    compared, similar_pairs = [], lines.similar_pairs

    def counted(pairs):
        compared.append(pairs.count())
        return similar_pairs(pairs)

    monkeypatch.setattr(lines, "similar_pairs", counted)
    found = lines.dedupe_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in found) == sorted(texts) and sum(compared) <= lines.BANDS * len(texts)


def test_parity_words_differ_in_no_more_bits_than_shingles():
    rng = random.Random(3)
    for size in (1, 40, 900):
        one = ["".join(rng.choice("abcd") for _ in range(size)) for _ in range(50)]
        two = ["".join(c if rng.random() > 0.03 else "x" for c in line) for line in one]
        a, b = ([set(sets[sets >> np.uint64(shingles.HASH_BITS) == i] & np.uint64((1 << shingles.HASH_BITS) - 1)) for i in range(50)]
                for sets in map(shingles.shingle_sets, (one, two)))
        words = [shingles.parity_words(shingles.shingle_sets(part), 50, 8) for part in (one, two)]
        bits = np.bitwise_count((words[0] ^ words[1]).view(np.uint64)).sum(axis=1)
        assert all(found <= len(x ^ y) for found, x, y in zip(bits.tolist(), a, b)) and (size == 1 or bits.any())


def test_texts_are_not_shuffled_to_learn_their_few_repeated_lines(spark, capsys):
    rows = [(i, f"{LONG}\nonly text {i} has this line of {i * i} words") for i in range(20)]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        found = lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string"))
        found.explain()
        assert "BroadcastHashJoin" in (plan := capsys.readouterr().out) and "SortMergeJoin" not in plan
        assert sum(r["n_dropped"] for r in found.collect()) == 19
    finally:
        spark.conf.set(threshold, before)


def test_edited_copies_of_a_line_leave_one(spark):
    # Made-up words; each copy changes another one of sixty.
    words = [f"word{i * 7919 % 9973}" for i in range(60)]
    copies = [" ".join(words[:i] + ["other"] + words[i + 1:]) for i in range(0, 60, 2)]
    frame = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in lines.dedupe_lines(frame).collect()}
    assert found[0] == copies[0] and sum(map(bool, found.values())) == 1


def test_a_changed_letter_does_not_hide_a_copy_of_a_line(spark):
    # Made-up notices of ordinary length; the second of each pair has one letter changed on purpose.
    notices = [f"notice {i * 7919 % 9973}: the harbour office of district {i * 31 % 97} opens at {i % 12} on working days"
               for i in range(0, 400, 20)]
    rows = [(i, t) for i, t in enumerate(notices)] + [
        (100 + i, t[:20 + 2 * i] + "#" + t[21 + 2 * i:]) for i, t in enumerate(notices)]
    found = lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any(r["text"] for r in found if r["doc_id"] >= 100)


def test_short_notices_stay_once(spark):
    rows = [(1, "All rights reserved.\none text"), (2, "another\nall rights reserved."), (3, "All rights reserved.")]
    found = lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "another", 3: ""}


def test_rows_with_equal_ids_keep_their_own_lines(spark):
    rows = [(1, f"{LONG}\n{LONG}"), (1, "only here: the second line of\nthis text is found nowhere else"),
            (2, "a whole row that is there twice"), (2, "a whole row that is there twice")]
    found = lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in found) == sorted([LONG, rows[1][1], rows[2][1], ""])


def test_copies_share_a_component(docs):
    found = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(docs).collect()}
    assert found == {1: 1, 5: 1, 2: 2, 3: 3, 4: 3, 6: 6}


def test_slots_have_no_gaps_and_a_further_shard_only_takes(spark):
    rows = sharding.shard(spark.range(500).selectExpr("id doc_id", "'x' text"), [1.0, 2.0, 1.0]).collect()
    grown = {r["doc_id"]: r["shard"] for r in
             sharding.shard(spark.range(500).selectExpr("id doc_id", "'x' text"), [1.0, 2.0, 1.0, 1.0]).collect()}
    assert all(grown[r["doc_id"]] in (r["shard"], 3) for r in rows)
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_layouts_give_the_same_turns(spark):
    # Invented records; one imitates the markup, one fits no layout.
    records = [
        '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"yo"}],"id":7}',
        '{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":"yo"}]}',
        '{"instruction":"hi","output":"yo"}', '{"prompt":"hi","completion":"yo"}', '{"other":1}']
    turns = chat.canonical_turns(spark.createDataFrame([(r,) for r in records], "record string")).collect()
    assert [r["turns"] for r in turns[:4]] == [[("user", "hi"), ("assistant", "yo")]] * 4 and turns[4]["turns"] is None


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, LONG)], "item_id long, text string")
    assert contamination.contaminated(none, items).count() == 0
    assert {r["doc_id"] for r in contamination.contaminated(docs, items).collect()} == {1, 2, 5}
    assert simhash.near_duplicates(none).count() == lines.dedupe_lines(none).count() == 0
    assert html.extract(spark.createDataFrame([], "page_id long, html string")).count() == 0
