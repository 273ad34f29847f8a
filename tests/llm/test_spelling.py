"""Spelling variants against a brute-force version, on words made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tickwise.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(texts):
    runs = [run for text in texts if text for run in re.findall("[A-Za-zÀ-ÿ]+", text)]
    n = {w: c for w, c in Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs).items() if len(w) >= 5 and c >= 3}
    near = {w: sorted((v for v in n if one_apart(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: found[0] if found and n[found[0]] >= 2 * n[w] else None for w, found in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def mixed_texts():
    draw = random.Random(5)
    words = ["".join(draw.choices(["an", "ti", "lo", "é", "ß", "ra", "ne", "s"], k=draw.randrange(2, 6))) for _ in range(150)]
    for word in words[:100]:
        at = draw.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "à" + word[at + 1 :]]
    # A chain of forms, ties, letters beyond the set, a very long word and its variant.
    chain = "aaaaa " * 3 + "aaaab " * 6 + "aaabb " * 12 + "aabbb " * 24 + "abbbb " * 48
    long = " ".join(["x" * 40_000] * 3 + ["x" * 40_001] * 6)
    texts = [None, "", "1, 2!", chain, "Three three THREE fhree fhree fhree", "Straße ÉTUDE étude żółwie żółwie żółwie", long]
    return texts + [" ".join(w.title() if draw.random() < 0.2 else w for w in draw.choices(words, k=300)) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operator uses itself."""
    return spark.createDataFrame([(text, "w", 1) for text in mixed_texts()], "text string, word string, n int").repartition(3)


def test_variants_match_brute_force(docs):
    found = [tuple(row) for row in spelling.spelling_variants(docs).collect()]
    wanted = brute(mixed_texts())
    assert len(found) == len(wanted) > 200 and set(found) == wanted
    assert ("aaaaa", "aaaab", "abbbb", 3, 1, 6) in wanted


def test_the_trie_finds_every_near_pair_once(monkeypatch):
    monkeypatch.setattr(spelling, "FEW", 4)
    words = sorted({w for text in mixed_texts()[7:] for w in text.lower().split()})
    letters = spelling.Letters(words)
    found = []
    for a, b in spelling.reachable(letters.counts(), spelling.np.arange(len(words))):
        near = letters.one_apart(a, b)
        found += [tuple(sorted(pair)) for pair in zip(a[near].tolist(), b[near].tolist())]
    assert len(found) == len(set(found))
    assert set(found) == {(j, i) for i in range(len(words)) for j in range(i) if one_apart(words[i], words[j])}


def test_texts_without_words_have_no_variants(docs):
    assert spelling.spelling_variants(docs.where("text is null")).count() == 0
    assert spelling.spelling_variants(docs.where("false")).count() == 0
