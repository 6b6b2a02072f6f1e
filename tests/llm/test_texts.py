"""Operators that work on one text at a time, against plain versions of the same rules."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from quakelens.llm import contamination, encoding, html, language, lexicon, quality, simhash

LETTERS = ["a", "b1", " ", "  ", "\n", "\t", ".", " ", "'s", "é", "日本", "<|endoftext|>", "<|", "hello", "x" * 150]


def mixed_texts(count: int, seed: int = 7) -> list[str]:
    """Made-up texts with odd white space and signs."""
    rng = random.Random(seed)
    return ["", " ", "\n\n"] + ["".join(rng.choices(LETTERS, k=rng.randint(1, 14))) for _ in range(count)]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], encoding.TOKENIZER)


def test_encoding_equals_the_tokenizers_library(tokenizer_path, tmp_path):
    pairs = encoding.BytePairs(open(tokenizer_path, encoding="utf-8").read())
    words = [b" hello", b" a", b" help", b"hello"]
    lexicon.write_lexicon(str(tmp_path / "words"), [(w, pairs.merge(w)) for w in words])
    encoder = encoding.Encoder(pairs, lexicon.Lexicon(str(tmp_path / "words")))
    expected = Tokenizer.from_file(tokenizer_path)
    for text in mixed_texts(2000):
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == expected.encode(text, add_special_tokens=False).ids, repr(text)
        assert encoder.decode(encoder.encode(text)) == text


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    entries = {w.encode(): [i, i + 7] for i, w in enumerate(["help", "helping", "kelping", "a", "é", "ab"])}
    lexicon.write_lexicon(str(tmp_path / "words"), entries.items())
    found = lexicon.Lexicon(str(tmp_path / "words"))
    for word, ids in entries.items():
        assert np.frombuffer(found.find(word), "<u4").tolist() == ids
    assert [found.find(w) for w in (b"", b"hel", b"helpin", b"kelp", b"abc", b"z")] == [None] * 6


def test_an_empty_lexicon_finds_nothing(tmp_path):
    lexicon.write_lexicon(str(tmp_path / "words"), [])
    assert lexicon.Lexicon(str(tmp_path / "words")).find(b"a") is None


def test_least_distance_equals_the_table_of_all_distances():
    rng = random.Random(3)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(low, 80))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert contamination.least_distance(item, text) == min(row)


def test_items_are_found_with_edits_and_not_beyond():
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    search = contamination.ItemSearch([(1, item), (2, "yes it is")])
    assert search.find(f"Before it. {item.upper()}! After it.") == [(1, 0)]
    assert search.find("well " + item.replace("quick", "quikc").replace("lazy", "lzy") + " so") == [(1, 3)]
    assert search.find("the slow red fox sleeps under a lazy tree far from any river") == []
    assert search.find("yes it is") == [(2, 0)] and search.find("yes it is so") == []


def test_items_of_few_words_are_found_inside_texts():
    # Made-up questions; the third and fourth are single words to a rule that splits at spaces.
    search = contamination.ItemSearch([(1, "who wrote the iliad"), (2, "capital of oman"), (3, "水在多少度时会结冰"),
                                       (4, "地球上最长的河流是哪一条并且它流经哪些国家")])
    assert search.find("Round two. Who wrote the Iliad? Homer.") == [(1, 0)]
    assert search.find("the capital of Oman, Muscat") == [(2, 0)] and search.find("the capital of Omani banks") == []
    assert search.find("老师问水在多少度时会结冰呢") == [(3, 0)]
    assert search.find("请问地球上最长的河流是哪一条并且它流过哪些国家呢") == [(4, 1)]


def test_base_counts_equal_plain_counts():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b ", "#", "\n", "a b c ", "é\x0b", " "], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.read_text(text)[0] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(1)
    for _ in range(50):
        field = quality.LineField()
        field.weights, field.change = rng.normal(size=field.weights.shape), rng.normal(size=(2, 2))
        lines = rng.integers(0, 2, (rng.integers(1, 8), quality.FEATURES)).astype(float)
        own = lines @ field.weights

        def total(labels):
            return sum(own[i, x] for i, x in enumerate(labels)) + sum(
                field.change[a, b] for a, b in zip(labels, labels[1:]))

        every = [[n >> i & 1 for i in range(len(lines))] for n in range(1 << len(lines))]
        assert np.isclose(total(field.decode(lines).tolist()), max(map(total, every)))


def test_lines_of_a_mixed_text_are_told_apart():
    # Made-up prose and menu lines; each training text is all of one kind.
    rng = random.Random(4)

    def lines(kind: int, count: int) -> str:
        prose = ["The harbour was calm that evening, and the boats lay still in rows.", "Nobody spoke for a while."]
        menus = ["HOME | SHOP | #1 DEALS", "$$$ >>> CLICK <<< $$$"]
        return "\n".join(rng.choice(prose if kind else menus) + " and" * rng.randint(0, 3) + "." * kind for _ in range(count))

    field = quality.LineField()
    field.fit(*quality.join_spans([(k % 2, quality.read_text(lines(k % 2, rng.randint(1, 20)))[2]) for k in range(90)]))
    mixed = quality.read_text("\n".join([lines(1, 8), lines(0, 5), lines(1, 6)]))[2]
    assert field.decode(mixed).tolist() == [1] * 8 + [0] * 5 + [1] * 6


@pytest.mark.parametrize("page, text", [
    ("", ""), (None, ""), (" \n ", ""), ("plain &amp; simple", "plain & simple"),
    ("<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>One <b>bold</b>er\n word.<p>Two.<br>Three."
     "</article><aside>More</aside><footer>End</footer></body>", "Title One bolder word. Two. Three."),
    ("<div id=menu><a>A</a></div><div><p>Long enough a text to count.</p><div class='comments'><p>First!</p></div>"
     "</div><form>Name</form><script>if (a<b) x='</p>';</script>", "Long enough a text to count."),
    ("<div class='content no-sidebar'><p>An article of its own.</p></div>", "An article of its own."),
    ("<div class='page no-sidebar'><p>An article of its own.</p></div><div class='left-sidebar'>More</div>",
     "An article of its own."),
    ("<article class='post has-comments'><p>An article of its own.</p></article><div id=comments>"
     "<article class=comment>So true!</article></div>", "An article of its own."),
    ("<div data-title='The hidden cost of rain'><p>An article of its own.</p></div><p hidden>Not seen</p>"
     "<p style='display: none'>Nor this</p>", "An article of its own."),
    ("<div class=search-widget><article><p>An article of its own.</p></article></div><div class=ad>Buy!</div>",
     "An article of its own."),
    ("<div class=related><article>One card</article><article>Two cards</article></div><div><p>The text itself.</p></div>",
     "The text itself."),
])
def test_main_text(page, text):
    assert html.main_text(page) == text


def test_unseen_words_fall_back_to_shorter_pieces():
    counts = [("de", 0, "und", 9, 9), ("en", 0, "and", 9, 9), ("de", 2, "nd", 9, 30), ("en", 2, "th", 9, 30)]
    model = language.LanguageModel(counts)
    assert model.score("und").argmax() == 0 and model.score("and").argmax() == 1
    assert model.score("pathos").argmax() == 1 and not model.score("xyz").any()


def test_fingerprints_of_texts_without_words_are_zero():
    assert simhash.fingerprint(b"") == simhash.fingerprint(b" \t\n") == 0
    assert simhash.fingerprint(b"One TWO") == simhash.fingerprint(b"one  two\n") != 0
