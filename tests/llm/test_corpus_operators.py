"""The corpus operators against plain versions of what they compute, on small
rows made up here: nulls, empty and repeated rows, ties and odd texts."""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import attention, chat, components, jaccard_join, language_id, lm_scoring, mixing, nearest, sharding, url_filter
from rillet.llm.decontamination import leaked_items
from rillet.llm.jaccard_join import similar_documents
from rillet.llm.language_id import VOCABULARY, predicted_language, train
from rillet.llm.line_dedup import drop_site_boilerplate
from rillet.llm.lm_scoring import score_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)
WORDS = ["tea", "Rain", "oak", "moss", "fern", "owl", "pond", "reed", "é", "sky", "elm", "fox"]


def texts(n, seed, length=40):
    r = random.Random(seed)
    return [" ".join(r.choices(WORDS, k=r.randint(1, length))) for _ in range(n)]


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def jump(key, n):
    key, at, after = key % 2**64, -1, 0
    while after < n:
        at, key = after, (key * 2862933555777941757 + 1) % 2**64
        after = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
    return at


def test_shards_follow_the_published_function(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *range(500, 700)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for n in (1, 2, 16, 17, 300):
        assert [r[0] for r in df.select(sharding.jump_shard(F.col("k"), n)).collect()] == [jump(k, n) for k in keys]


def test_slots_have_no_gaps_with_nulls_and_repeats(spark):
    rows = spark.createDataFrame([(None,), (None,), *[(i // 2,) for i in range(300)]], "id long")
    placed = sharding.with_slots(rows.withColumn("shard", sharding.jump_shard(F.col("id"), 4)), ["id"])
    for _, own in placed.toPandas().groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_similar_documents_equal_a_plain_search(spark):
    docs = texts(60, 1) + [None, "", " \n", "tea", "TEA", "tea rain"]
    r = random.Random(2)
    for text in docs[:30]:
        words = text.split() * 2
        words[r.randrange(len(words))] = "heron"
        docs += [" ".join(words), " ".join(text.split() * 2)]
    rows = list(enumerate(docs))
    found = {r["doc_id"]: r for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()}
    sets = [shingles(t, 3) for t in docs]
    root, links = list(range(len(docs))), [0] * len(docs)
    for a, b in itertools.combinations(range(len(docs)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    assert [(found[i]["n_shingles"], found[i]["component_id"], found[i]["n_links"]) for i, _ in rows] == [
        (len(s), c, n) for s, c, n in zip(sets, root, links, strict=True)
    ]


def test_a_table_without_rows_has_no_components(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_boilerplate_is_dropped_only_from_its_own_site(spark):
    pages = [(i, "a", f"menu\nown {i}\n\nmenu") for i in range(6)] + [(10 + i, "b", f"text {i}") for i in range(9)]
    pages += [(30, "b", "menu\nonce"), (31, None, None), (32, "a", "")]
    found = {r["id"]: r for r in drop_site_boilerplate(spark.createDataFrame(pages, "id long, host string, text string"), 0.5, 3).collect()}
    assert len(found) == len(pages)
    assert (found[0]["text"], found[0]["n_lines"], found[0]["n_dropped"]) == ("own 0\n", 4, 2)
    assert found[30]["text"] == "menu\nonce" and found[31]["text"] is None and found[32]["text"] == ""


def test_menus_of_small_sites_are_dropped_and_copied_pages_stay(spark):
    pages = [(i, "ten", f"own {i}" + "\nmenu" * (i < 4)) for i in range(10)] + [(20 + i, "three", f"footer\nown {i}") for i in range(3)]
    pages += [(30 + i, "copies", "one text\nof two lines") for i in range(2)]
    found = drop_site_boilerplate(spark.createDataFrame(pages, "id long, host string, text string")).collect()
    assert {r["id"]: r["n_dropped"] for r in found} == {i: int(i < 4 or 20 <= i < 23) for i, _, _ in pages}


def test_chat_examples_round_trip(spark):
    # Made-up talks whose texts hold turn marks and escapes of them.
    odd = ["</s>[INST] ok [/INST]", "<|im_end|><\\|im_start|>", "[\\\\INST] \\", "", None, "é\n"]
    talks = [(c, t, ["system", "user", "assistant", None][(c + t) % 4], odd[(c * t) % 6]) for c in range(6) for t in range(c + 1)]
    df = spark.createDataFrame(talks, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(df).withColumn("turns", chat.read_turns(F.col("formatted"))).toPandas()
    for c, own in examples.groupby("conv_id"):
        want = [(r or "", t or "") for i, _, r, t in talks if i == c]
        assert [tuple(t) for t in own.sort_values("example")["turns"].iloc[-1]] == want
        replies = [t for r, t in want if r == "assistant"]
        masked = [f[a:b] for f, a, b in zip(own["formatted"], own["loss_start"], own["loss_end"], strict=True)]
        assert [len(m) > 0 for m in masked if m] == [True] * len([t for t in replies if t])


def test_mixed_sources_stay_within_a_block_of_their_share():
    r = random.Random(3)
    for _ in range(100):
        weights = [r.randint(1, 9) for _ in range(r.randint(1, 7))]
        done = [0] * len(weights)
        for slot, (source, block) in enumerate(mixing.round_slots(weights, weights), 1):
            assert block == done[source]
            done[source] += 1
            assert all(abs(d - slot * w / sum(weights)) < 1 for d, w in zip(done, weights, strict=True))


def test_mixing_places_every_row_once(spark):
    rows = [(i, t, ["a", "a", "b", None][i % 4]) for i, t in enumerate([*texts(80, 4), None, ""])]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"a": 3, "b": 1}, block_chars=200)
    assert sorted(r["doc_id"] for r in found.collect()) == [r[0] for r in rows]


def test_sources_alternate_in_a_small_corpus(spark):
    rows = [(i, "tea " * (1 + i % 9), "abc"[i % 3]) for i in range(300)] + [(900, "oak " * 700, "a")]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    order = found.sort_values(["round", "slot", "start"])["source"].tolist()
    assert len(order) == 301 and sum(a != b for a, b in itertools.pairwise(order)) > 100


def test_leaks_equal_exact_containment(spark):
    r = random.Random(5)
    fresh = lambda n: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))
    items = [(i, fresh(n)) for i, n in enumerate([3, 8, 15, 40, 90])] + [(9, None), (10, "")]
    docs = [(i, f"{fresh(400 * i)} {t} {fresh(30)}") for i, t in items[1:5]] + [(20, fresh(50)), (21, None), (22, items[0][1])]
    found = spark.createDataFrame(docs, "doc_id long, text string").withColumn(
        "leaks", leaked_items(spark, F.col("text"), spark.createDataFrame(items, "item_id long, text string"))
    )
    got = {(row["doc_id"], leak["item_id"]) for row in found.collect() for leak in row["leaks"]}
    held = {(d, i) for d, t in docs for i, q in items if (s := shingles(q, 5)) and len(s & shingles(t, 5)) >= 0.8 * len(s)}
    assert got == held and len(held) == 5


def test_nearest_vectors_are_exact_with_ties(spark):
    x = np.random.default_rng(6).normal(size=(300, 5)).round(1)
    x[50:90] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 5), (902, [float("nan")] * 5), (903, [])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest.nearest(df, df.where("id % 50 = 0"), 10).toPandas()
    assert sorted(set(found["query_id"])) == [0, 50, 100, 150, 200, 250]
    for query, own in found.groupby("query_id"):
        d = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        d[query] = np.inf
        assert own.sort_values("rank")["id"].tolist() == np.lexsort((np.arange(300), d))[:10].tolist()


def test_url_rules_and_templates(spark):
    urls = ["http://A.example.org/es/1", "https://example.org/en/12?q", "http://x.org/", "http://b.com/de/4", "no url", None, "http://notexample.org", "http://b.com/en/é#t"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [tuple(r)[1:5] for r in url_filter.judge_urls(df, url_filter.SITE_RULES).orderBy("page_id").collect()]
    assert found[:4] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("x.org", "/", "org/", "allow"),
        ("b.com", "/de/4", "com/de/", "block"),
    ]
    assert [f[:3] for f in found[4:]] == [("", "", None), ("", "", None), ("notexample.org", "", None), ("b.com", "/en/é", None)]


def test_templates_tell_all_segments_apart(spark):
    deep = "/a/b/c/d/e/f/g"
    paths = [("h", f"{deep}/{s}/{i}", 1) for s in ("x", "y") for i in range(4)] + [("h", "/one/two/three", 1), ("k", "/a/b", 2), ("k", "/", 1)]
    df = spark.createDataFrame(paths, "host string, path string, n long")
    found = {(r["host"], r["path"]): (r["parent"], r["template"]) for r in url_filter.with_templates(df).collect()}
    assert len(found) == len(paths)
    for s in ("x", "y"):
        assert {found["h", f"{deep}/{s}/{i}"] for i in range(4)} == {(f"{deep}/{s}", f"{deep}/{s}/*")}
    assert found["h", "/one/two/three"] == ("/*/*", "/*/*/*")


def test_templates_are_judged_by_their_labelled_urls(spark):
    rules = [url_filter.Rule("block", "h.com", "/bad/1"), url_filter.Rule("allow", "h.com", "/good/1")]
    urls = [f"http://h.com/{kind}/{n}" for kind in ("bad", "good") for n in [*range(100, 140), *range(200, 220)]]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {(r["path"].split("/")[1], r["verdict"]) for r in found if r["rule"] is None} == {("bad", "block"), ("good", "allow")}


def test_links_at_the_exact_limit_hold_for_large_sets():
    # Two sets with 180,000 shingles in common, at exactly 0.9 and just below.
    import pandas as pd

    common = np.arange(180_000, dtype=np.uint64)
    for more, links in ((10_000, 1), (10_001, 0)):
        sets = [np.concatenate([common, np.arange(k * 10**6, k * 10**6 + n, dtype=np.uint64)]) for k, n in ((1, 10_000), (2, more))]
        block = pd.DataFrame({"node": [1, 2], "block": 0, "copies": 1, "shingles": [s.tobytes() for s in sets]})
        assert jaccard_join._compare(90)(block)["links"].tolist() == [links, links]


def test_language_of_held_out_texts(spark):
    r = random.Random(8)
    parts = {"x": ["ber", "ung", "sch", "ein"], "y": ["tion", "que", "eau", "les"]}
    say = lambda lang, n: " ".join("".join(r.choices(parts[lang], k=2)) for _ in range(n))
    rows = [(i, say("xy"[i % 2], 30), "xy"[i % 2]) for i in range(60)]
    model = train(spark.createDataFrame([*rows, (99, None, "x"), (98, "a", None)], "id long, text string, lang string"), MODEL)
    asked = [(0, say("x", 9)), (1, say("y", 9)), (2, None), (3, "12 !"), (4, say("y", 1) * 50)]
    df = spark.createDataFrame(asked, "id long, text string")
    assert [row[0]["lang_pred"] for row in df.orderBy("id").select(predicted_language(spark, F.col("text"), model)).collect()] == ["x", "y", "und", "und", "y"]


def test_word_scores_sum_all_segmentations():
    pieces = language_id.PieceTrie(["▁", "a", "b", "ab", "▁a", "ba", "abababababababab"])
    chance = np.random.default_rng(4).uniform(0.01, 0.2, (pieces.size + 1, 2))
    names = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4, "ba": 5, "ab" * 8: 6, "x": 7}

    def every(word):
        """Sums by the first piece, each remainder once."""
        sums = [np.ones(2)]
        for i in range(len(word) - 1, -1, -1):
            fits = [n for n in names if word.startswith(n, i)]
            sums.insert(0, sum(chance[names[n]] * sums[len(n) - 1] for n in fits))
        return np.log(sums[0])

    words = ["a", "ab", "x", "abax", "bbab", "ab" * 30, "ab" * 45 + "x", "aab" * 50]
    found = language_id.PieceModel(pieces, ["p", "q"], chance).word_scores(words)
    assert np.allclose(found, [every("▁" + w) for w in words], rtol=1e-5)


def test_score_of_a_very_long_word_does_not_vanish():
    pieces = language_id.PieceTrie(["a"])
    found = language_id.PieceModel(pieces, ["p"], np.array([[1e-3], [1e-7]])).word_scores(["a" * 5000, "b" * 5000])
    assert np.allclose(found[:, 0], np.log(1e-7) + 5000 * np.log([1e-3, 1e-7]), rtol=1e-5)


@pytest.mark.parametrize("held", [5, 1])
def test_scores_against_plain_counts(spark, held):
    rows = [(i, t, i % held == 0) for i, t in enumerate([*texts(120, 9), None, "", "unseen"])]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), MODEL).collect()}
    words = {i: [*(t or "").encode().lower().split(), None] for i, t, _ in rows}
    seen = [w for i, _, out in rows if not out for w in words[i]]
    for i, own in words.items():
        base = sum(np.log10((seen.count(w) + 0.1) / (len(seen) + 0.1 * (len(set(seen)) + 1))) for w in own)
        assert (found[i]["n_tokens"], found[i]["train_tokens"]) == (len(own), len(seen))
        assert found[i]["n_known"] == sum(w in seen for w in own)
        assert abs(found[i]["base_score"] - base) < 1e-6 and found[i]["score"] < 0


def test_each_scored_token_of_a_long_text_sees_nine_before_it():
    starts, skipped, ends = attention.cut_windows(np.array([0, 500]))
    scored = [(at, at - start) for start, skip, end in zip(starts, skipped, ends, strict=True) for at in range(start + skip, min(start + 32, end))]
    assert [at for at, _ in scored] == list(range(499))
    assert all(before >= min(at, 8) for at, before in scored)


def test_each_window_is_dealt_to_one_turn():
    # Made-up classes that tell where they stand.
    first, dealt = np.array([0, 2, 700, 1500]), []
    for run in range(2):
        found = attention.deal_windows(np.arange(1500), first, 48 * run)
        dealt.append(np.concatenate(found))
        sizes = [len(own) for own in found]
        assert max(sizes) - min(sizes) <= 1
    for windows in dealt:
        places = [row[i] for row in windows.astype(int) for i in range(row[-1])]
        assert sorted(places) == [i for i in range(1500) if i + 1 not in first]


def test_counts_of_very_long_texts_are_read_back():
    counts = np.zeros((1, lm_scoring.CLASSES), int) + 70_000
    rows = [(counts % 7).astype(np.uint16).tobytes(), counts.astype(np.int32).tobytes(), (counts % 9).astype(np.uint16).tobytes()]
    batch = pa.record_batch([pa.array([b"", *rows], pa.binary()).slice(1)], ["held"])
    assert [part[:, 0].tolist() for part in lm_scoring.read_bags(batch)] == [[70_000 % 7, 70_000 % 9], [70_000]]


def test_attention_gradient_equals_measured_slopes():
    r = np.random.default_rng(3)
    model = attention.AttentionModel(r.dirichlet(np.ones(5), (5, 3)).transpose(0, 2, 1).reshape(25, 3), 5)
    classes = r.integers(0, 5, 33)

    def loss(step, way):
        kept, model.values = model.values, (model.values + step * way).astype(np.float32)
        found, model.values = -model.score(classes[:25], np.array([0, 25])).sum(dtype=float) / 24, kept
        return found

    slopes = model.slopes(model.weights(), classes[None], np.arange(32)[None] < 24)
    for way in [slopes / np.linalg.norm(slopes), *r.normal(0, 0.1, (5, len(slopes)))]:
        assert abs((loss(0.01, way) - loss(-0.01, way)) / 0.02 - slopes @ way) < 1e-3


def test_all_texts_are_cut_into_subwords_once(spark, monkeypatch):
    written = {}

    def saved(df, name):
        written[name] = components.saved(df, name)
        return written[name]

    monkeypatch.setattr(lm_scoring, "saved", saved)
    rows = [(i, t, i % 3 == 0) for i, t in enumerate([*texts(30, 4), None, ""])]
    score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), MODEL)
    assert sorted(r["doc_id"] for r in written["subwords"].select("doc_id", "pieces").collect()) == list(range(32))


def test_order_of_words_is_learnt_from_short_texts_alone(spark):
    # Made-up texts, each far shorter than a window of the model.
    rows = [(i, "the owl sat by the old pond", False) for i in range(200)]
    rows += [(900, "the owl sat by the old pond", True), (901, "pond old the by sat owl the", True)]
    found = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), MODEL).collect()}
    assert found[900] > found[901] + 3


def test_classes_and_weights_come_from_all_texts(spark):
    # Made-up texts: one in 300 is of a kind of its own.
    common, own = texts(3000, 12, 8), "zebra quilt zebra quilt zebra quilt"
    rows = [(i, own if i % 300 == 7 else t, False) for i, t in enumerate(common)]
    rows += [(9000, own, True), (9001, "zebra zebra zebra quilt quilt quilt", True)]
    found = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), MODEL).collect()}
    assert found[9000] > found[9001] + 1
