"""Each corpus operator against a brute-force version on small, odd texts made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import bpe, language_id, packing, sharding, token_counts
from tickwise.llm.components import connected_components
from tickwise.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from tickwise.llm.near_duplicates import near_duplicates, without_near_duplicates
from tickwise.llm.preferences import preference_pairs
from tickwise.llm.quality_rules import RULES, passes, text_counts
from tickwise.llm.shared_passages import best_chains, shared_passages, without_shared_passages
from tickwise.llm.shingles import shingle_sets
from tickwise.llm.superminhash import signatures

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def words(seed, n):
    draw = random.Random(seed)
    return [draw.choice("alpha beta gamma delta épsilon zeta, eta. theta iota kappa".split()) + str(draw.randrange(500)) for _ in range(n)]


def edited(text, every):
    return [w if i % every else f"new{i}" for i, w in enumerate(text, 1)]


BASE, LONG = words(1, 200), words(2, 4000)
TEXTS = [
    None, "", " \t\n ", "!!! 123", "one", "One  ", "two words", " ".join(BASE), " ".join(BASE).upper(), "\n".join(BASE) + "\n",
    " ".join(edited(BASE, 60)), " ".join(edited(BASE, 50)), " ".join(edited(BASE, 6)), " ".join(words(3, 80) + BASE[:70] + words(4, 90)),
    " ".join(LONG), " ".join(LONG[:3900]), "x" * 30_000, "the line\n" * 40, " ".join(words(5, 60)), "été\x0bété", "<|endoftext|> it's",
]


@pytest.fixture(scope="module")
def docs(spark):
    """A row for each text, a repeated row, one without an id, and columns whose names operators use themselves."""
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS, 10)]
    rows += [rows[7], (None, " ".join(BASE), "x", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, size int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i : i + 2]) for i in range(len(found) - 1)} or ({tuple(found)} if found else set())

    sets = {i: shingles(text) for i, text in enumerate(TEXTS, 10)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs, shingle_words=2).where("doc_id is not null").collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_superminhash_estimates_the_overlap():
    texts = [" ".join(LONG), " ".join(edited(LONG, 10))]
    values, cuts = shingle_sets(pa.array(texts), 1)
    a, b = (set(values[x:y].tolist()) for x, y in zip(cuts[:-1], cuts[1:]))
    first, second = signatures(values, cuts, 1000)
    assert (first == second).mean() == pytest.approx(len(a & b) / len(a | b), abs=0.05)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(100, 160)] + [(7, 5), (5, 7), (9, 9), (None, 3)], "a bigint, b bigint")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {5: 5, 7: 5}


def test_exact_duplicates_match_brute_force(docs):
    def plain(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    rows = [(row.doc_id, plain(row.text)) for row in docs.collect()]
    for row in exact_duplicates(docs).collect():
        same = [(i, text) for i, text in rows if hashlib.sha256(text.encode()).hexdigest() == row.text_sha256]
        keep = min(i for i, _ in same if i is not None)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), row.doc_id == keep)
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns and Counter(plain(r.text) for r in left.collect()) == Counter({text for _, text in rows})


def test_quality_counts_match_brute_force(docs):
    for row in text_counts(docs).collect():
        text = row.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_lines, row.n_dup_lines, row.n_repeat_words) == (len(lines), len(lines) - len(set(lines)), len(repeated))


def test_rules_become_one_expression(spark):
    good = dict(n_words=100, word_chars=500, n_symbols=0, n_stop_words=20, n_lines=4, n_dup_lines=0)
    rows = [good, good | {"n_symbols": 90}, good | {"n_stop_words": 0}, good | {"n_dup_lines": 3}, good | {"n_words": 0}]
    assert [r[0] for r in spark.createDataFrame(rows).select(passes(RULES)).collect()] == [True, False, False, False, False]


def test_preference_pairs(spark):
    # Made-up chat turns.
    schema = "conv_id bigint, turn bigint, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", None),
                                    (None, 0, "user", "lost")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (3, 5, None, "x")], schema)
    found = {row.conv_id: row for row in preference_pairs(chosen, rejected).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].prompt, found[1].prompt_turns) == ("<|user|>\nhi<|end|>\n", 1)
    for side, text in (("chosen", "yes"), ("rejected", "no")):
        (span,) = found[1][f"{side}_spans"]
        assert found[1][side][span.start : span.end] == f"{text}<|end|>\n"
    assert found[2].rejected == "" and found[3].rejected == "<|unknown|>\nx<|end|>\n" and found[3].rejected_spans == []


def test_word_bpe_equals_the_library(docs):
    library = Tokenizer.from_file(VOCABULARY)
    draw = random.Random(4)
    letters = "abAB '´s T.!#12ßéÉΣςİǅ́ \x1c\x85\x0b\n漢字Ж½😀<|>"
    odd = ["".join(draw.choice(letters) for _ in range(draw.randrange(40))) for _ in range(1500)] + [t or "" for t in TEXTS]
    encoder = bpe.encoder(bpe.read_vocabulary(VOCABULARY))
    for text, ids in zip(odd, encoder.encode(odd)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids).decode() == library.decode(expected, skip_special_tokens=False)
    assert bpe.encode_texts(docs, VOCABULARY, decoded=True).where("ids is null or decoded is null").count() == 0


def test_packing_holds_every_token_once(docs):
    ids = dict(zip(TEXTS, bpe.encoder(bpe.read_vocabulary(VOCABULARY)).encode(TEXTS)))
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), VOCABULARY, end_id=2, capacity=512).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == ids[TEXTS[int(doc) - 10]] + np.array([2], "<u4").tobytes()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 512


def test_differencing_balances():
    draw = random.Random(8)
    sizes = [draw.randrange(1, 1000) for _ in range(300)]
    groups = packing.balance(sizes, 40)
    sums = [sum(sizes[i] for i in group) for group in groups]
    assert sorted(i for group in groups for i in group) == list(range(300)) and max(sums) - min(sums) < 40
    assert len(packing.pack([5, 5, 5], 9)) == 3


def test_unigram_counts_match_brute_force(docs):
    counter = token_counts.counter(open(RANKS, encoding="ascii").read())

    def best(word):
        scores = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            scores.append(max((scores[s][0] + counter.scores[word[s:end]], -s, scores[s][1] + 1)
                              for s in range(end) if word[s:end] in counter.scores)[::2])
        return scores[-1][1]

    some = {" the", " them", " then", "été", "漢字", " antidisestablishment", "aaaaaaa", "1234", "?!"}
    assert counter.word_counts(some) == {word: best(word.encode()) for word in some}
    found = {row.doc_id: row.n_tokens for row in token_counts.token_counts(docs, RANKS).collect()}
    assert found[10] == found[11] == 0 and found[14] >= 1


def test_shards_are_near_equal_and_gapless(spark):
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (1 + i % 40)) for i in range(3000)] + [(None, None)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=5).toPandas()
    assert len(found) == 3001
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() / sizes.mean() < 1.02
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])


def test_equal_texts_that_fit_into_a_shard_stay_together(spark):
    rows = [(i, f"copy {i % 3} " * 20 if i % 10 < 3 else f"text {i} " * (1 + i % 40)) for i in range(3000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=5).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    copies = found[found["doc_id"] % 10 < 3].groupby("text_crc32")
    assert (copies["size"].sum() > sizes.mean() / 5).all() and (copies["size"].sum() < sizes.mean()).all()
    assert (copies["shard"].nunique() == 1).all() and sizes.max() / sizes.mean() < 1.02


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


def test_languages_are_told_apart_on_held_out_texts(spark):
    own = {"aa": "the and ing ation of", "bb": "der sch ung keit und", "cc": "que eau ment les ç"}
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choice(own[lang].split()) + draw.choice(own[lang].split()) for _ in range(12)), lang)
            for i, lang in enumerate(list(own) * 60)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_language_model(labelled.where("doc_id % 4 <> 0"), updates=2000)
    found = language_id.identify_languages(labelled.where("doc_id % 4 = 0"), model)
    assert found.where("lang = lang_pred and score between 0.3 and 1").count() == found.count() == 45
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id bigint, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_languages(odd, model).collect()} == {("und", 0.0)}


def test_shared_passages_are_found_and_removed(spark):
    passage, fuzzy = words(11, 60), words(12, 90)
    rows = [(1, words(13, 30) + passage + words(14, 20)), (2, words(15, 10) + passage), (3, words(16, 25) + fuzzy),
            (4, edited(fuzzy, 25) + words(17, 15)), (5, words(18, 300)), (6, passage), (7, passage[:40])]
    frame = spark.createDataFrame([(i, " ".join(text), 0) for i, text in rows] + [(8, None, None), (None, " ".join(passage), 1)],
                                  "doc_id bigint, text string, passages int")
    found = {row.doc_id: row for row in shared_passages(frame).collect()}
    assert {i: row.source_id for i, row in found.items()} == {2: 1, 4: 3, 6: 1}
    assert (found[2].start, found[2].end, found[2].source_start, found[2].source_end) == (10, 70, 30, 90)
    left = {row.doc_id: row.text for row in without_shared_passages(frame).collect()}
    assert left[2] == " ".join(rows[1][1][:10]) + " " and 6 not in left and left[1] == " ".join(rows[0][1]) and 8 in left and None in left


def test_own_words_between_shared_passages_stay(spark):
    first, second, long, longer = words(21, 60), words(22, 60), words(23, 100), words(24, 100)
    rows = [(1, first + words(25, 100) + second), (2, first + words(26, 100) + second),
            (3, long + words(27, 40) + longer), (4, long + words(28, 40) + longer)]
    frame = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id bigint, text string")
    found = sorted((row.doc_id, row.start, row.end) for row in shared_passages(frame).collect())
    assert found == [(2, 0, 60), (2, 160, 220), (4, 0, 100), (4, 140, 240)]
    left = {row.doc_id: row.text.split() for row in without_shared_passages(frame).collect()}
    assert left[2] == words(26, 100) and left[4] == words(28, 40)


def test_passages_are_found_whole_though_earlier_documents_have_parts(spark):
    passage, other = words(31, 70), words(32, 70)
    rows = [(5, words(33, 20) + passage[:49]), (10, passage + words(34, 30)), (20, words(35, 15) + passage),
            (28, other[:40]), (29, other[30:]), (30, other[:45]), (31, other[25:]), (32, other + words(36, 9)), (33, words(37, 8) + other)]
    frame = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id bigint, text string")
    found = {(row.doc_id, row.start, row.end, row.source_id) for row in shared_passages(frame).collect()}
    assert found == {(20, 15, 85, 10), (33, 8, 78, 32)}


@pytest.mark.parametrize("every", [5, 6, 8, 12])
def test_passages_with_frequent_edits_are_found(spark, every):
    rows = []
    for i in range(0, 40, 2):
        passage = words(100 + i, 55 + 5 * i)
        rows += [(i, words(200 + i, 30) + passage), (i + 1, edited(passage, every) + words(300 + i, 30))]
    frame = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id bigint, text string")
    found = {row.doc_id: row for row in shared_passages(frame).collect()}
    assert set(found) == set(range(1, 40, 2))
    assert all(row.source_id == i - 1 and row.end - row.start >= 50 + 5 * (i - 1) for i, row in found.items())


def test_inexact_passages_are_found_though_earlier_documents_have_parts(spark):
    """Each part of the passages stands in two earlier documents, too short to be a passage there."""
    rows = []
    for i in range(0, 200, 10):
        passage = words(400 + i, 80)
        rows += [(i + k, words(600 + i + k, 20) + passage[start : start + 30]) for k, start in enumerate((0, 0, 25, 25, 50, 50))]
        rows += [(i + 6, passage + words(800 + i, 30)), (i + 7, words(900 + i, 10) + edited(passage, 15))]
    frame = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id bigint, text string")
    found = {row.doc_id: row for row in shared_passages(frame).collect()}
    assert set(found) == set(range(7, 200, 10))
    assert all(row.source_id == i - 1 and (row.start, row.source_start) == (10, 0) and row.end >= 84 for i, row in found.items())


def test_chains_go_forward_in_both_texts():
    line = [(i, i + 100) for i in range(0, 50, 5)]
    assert best_chains(line + [(12, 5), (300, 20)])[0] == ((0, 100), (45, 145))
    assert math.isclose(len(best_chains([(0, 9), (5, 3)])), 2)


def test_operators_take_empty_tables(nothing):
    model = language_id.fit_language_model(nothing.withColumn("lang", F.lit("x")))
    for frame in (near_duplicates(nothing), without_near_duplicates(nothing), exact_duplicates(nothing), without_exact_duplicates(nothing),
                  text_counts(nothing), shared_passages(nothing), without_shared_passages(nothing), sharding.shard_documents(nothing),
                  bpe.encode_texts(nothing, VOCABULARY), packing.pack_documents(nothing, VOCABULARY, 2),
                  token_counts.token_counts(nothing, RANKS), language_id.identify_languages(nothing, model)):
        assert frame.count() == 0
