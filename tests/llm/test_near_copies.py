"""Near copies by the LSH forest against a plain search, on texts made up here."""

import itertools
import random

import numpy as np

from rillet.llm import lsh_forest
from rillet.llm.lsh_forest import near_copies, regions, signature
from tests.llm.test_corpus_operators import shingles


def variants(n, seed, words=60, changes=4):
    """Texts that each change a few words of one made-up text."""
    r = random.Random(seed)
    text = [f"w{r.randrange(5000)}" for _ in range(words)]
    for _ in range(n):
        own = list(text)
        for _ in range(r.randint(0, changes)):
            own[r.randrange(words)] = f"x{r.randrange(5000)}"
        yield " ".join(own)


def components(docs, width, percent):
    sets = [shingles(t, width) for t in docs]
    root = list(range(len(docs)))
    for a, b in itertools.combinations(range(len(docs)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    return [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, root, strict=True))]


def found(spark, docs, width=2, percent=80):
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    rows = sorted(near_copies(df, width, percent).collect())
    return [(r["n_shingles"], r["component_id"], r["kept"]) for r in rows]


def test_components_equal_a_plain_search(spark):
    docs = [t for seed in range(40) for t in variants(6, seed)] + [None, "", " \n", "tea", "TEA", "tea rain", "long " * 5000, "long " * 4999]
    assert found(spark, docs) == components(docs, 2, 80)


def test_groups_larger_than_a_block_are_joined_whole(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "BLOCK_DOCS", 20)
    monkeypatch.setattr(lsh_forest, "COMMON_MEMBERS", 3)
    docs = [*variants(150, 1, changes=9), *variants(90, 2, changes=12)]
    assert found(spark, docs) == components(docs, 2, 80)


def test_rows_without_ids_and_repeated_rows(spark):
    rows = [(None, "a b c", 1), (None, "a b c", 2), (7, "a b c", 3), (7, "a b c", 4), (None, "d e f", 5), (None, None, 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n long")
    got = sorted(near_copies(df, 2, 80).collect(), key=str)
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in got if r["doc_id"]) == [(7, 7, True)] * 2
    assert sorted(((r["component_id"], r["kept"]) for r in got if not r["doc_id"]), key=str) == [(7, False)] * 2 + [(None, True)] * 2


def test_a_table_without_rows(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_min_hashes_agree_as_often_as_sets_are_similar():
    r = np.random.default_rng(1)
    agreed = []
    for _ in range(200):
        shared = r.integers(0, 2**64, 80, np.uint64)
        a, b = (np.concatenate([shared, r.integers(0, 2**64, 10, np.uint64)]) for _ in range(2))
        agreed.append((signature(a) == signature(b)).mean())
    assert abs(np.mean(agreed) - (0.8 + 0.2 / 256)) < 0.01


def test_sketches_of_sixteen_bytes_tell_similar_sets():
    r = np.random.default_rng(2)
    differ = []
    for _ in range(200):
        shared = r.integers(0, 2**64, 80, np.uint64)
        sets = [np.concatenate([shared, r.integers(0, 2**64, 10, np.uint64)]) for _ in range(2)] + [r.integers(0, 2**64, 90, np.uint64)]
        a, b, other = lsh_forest.sketches(np.stack([signature(s) for s in sets]))
        assert a.nbytes == 16
        differ.append([np.bitwise_count(a ^ x).sum() for x in (b, other)])
    assert max(d[0] for d in differ) <= lsh_forest.MOST_DIFFERENT < min(d[1] for d in differ)
    assert np.abs(np.mean(differ, axis=0) - [12.8, 64]).max() < 1.5


def test_crowded_regions_ask_for_longer_prefixes(monkeypatch):
    monkeypatch.setattr(lsh_forest, "REGION", 4)
    keys = np.sort(np.array([[1, 1, 1, i // 3, i, 0, 0, 0] for i in range(9)] + [[2, 2, 2, i, 0, 0, 0, 0] for i in range(3)], np.uint8).view(">u8").ravel().astype(np.uint64))
    assert regions(keys).tolist() == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
