"""Token alignment against whole texts encoded at once and aligned by their
decoded bytes, on texts made up here."""

import collections
import hashlib
import os

from rillet.llm import token_alignment
from rillet.llm.token_alignment import BYTE_FALLBACK, BYTE_LEVEL, Aligner, align_tokens

PATHS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in (BYTE_LEVEL, BYTE_FALLBACK)]
TEXTS = [
    "The rain in the pond, the rain on the reeds.",
    "the rain",
    "  two  spaces \n\n and\ttabs  ",
    " ",
    "é😀 ぁぁ 🧿x naïve—café",
    "no-break space and 　 wide\x1cseparators\x85",
    "<s> and <|endoftext|> are plain text, as is <0x41>",
    "日本語の文章には空白がありません。" * 20,
    "can't won't I'LL 12345 6,789.00 x=y;",
    "é combining, ‍ joined 👩‍👩‍👧",
    "▁ is not a space",
    "",
    None,
    "the rain",
    "a space at the end ",
    "and after a full stop. ",
]


def spans(tokens):
    at, found = 0, []
    for token in tokens:
        found.append((at, at + len(token)))
        at += len(token)
    return found


def aligned_whole(own, text):
    """Ids and links of a text encoded in one piece, and its groups as text."""
    if not text:
        return None
    a = own.a.encode(" " + text, add_special_tokens=False).ids
    b = own.b.encode(text)
    a_bytes, b_bytes = [own.a_bytes[i] for i in a], [own.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    a_spans, b_spans = spans(a_bytes), spans(b_bytes)
    links = [(i, j) for i, (s, e) in zip(a, a_spans, strict=True) for j, (t, f) in zip(b, b_spans, strict=True) if s < f and t < e]
    cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    within = lambda ids, own_spans, low, high: ",".join(str(i) for i, (_, e) in zip(ids, own_spans, strict=True) if low < e <= high)
    groups = [f"{within(a, a_spans, low, high)}|{within(b, b_spans, low, high)}" for low, high in zip([0, *cuts], cuts, strict=False)]
    return len(a), len(b), groups, links


def expected():
    own = Aligner(*PATHS)
    assert own.cut
    found = [aligned_whole(own, text) for text in TEXTS]
    held = collections.Counter(pair for row in found if row for pair in set(row[3]))
    highest = collections.Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    for row in found:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, groups, links = row
            best = sum(held[pair] == highest[pair[0]] for pair in links)
            yield n_a, n_b, len(groups), len(links), best, sum(held[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_segments_align_like_whole_texts(spark, monkeypatch):
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, row long")
    want = list(expected())
    assert want[10] == want[12] == (0, 0, 0, 0, 0, 0, "")
    for most_common in (200_000, 3):
        monkeypatch.setattr(token_alignment, "MOST_COMMON", most_common)
        assert [tuple(r)[1:] for r in sorted(align_tokens(rows, *PATHS).collect())] == want


def test_work_on_known_segments_does_not_grow_with_their_number():
    class Known(dict):
        def __iter__(self):
            raise AssertionError("all known segments were gone through")

        def keys(self):
            return iter(self)

    own = Aligner(*PATHS)
    own.texts(TEXTS)
    own.numbers = Known(own.numbers)
    assert [r["n_a"] > 0 for r in own.texts(["the rain", "the reeds"])] == [True, True]


def test_a_table_without_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0


def test_a_full_store_keeps_the_segments_that_come_again(monkeypatch):
    batches = [["the rain on the reeds", *(f"word{i}x{k} of its own" for k in range(10)), TEXTS[i % len(TEXTS)]] for i in range(30)]
    digests = lambda own, texts: [r["groups_sha256"] for r in own.texts(texts)]
    whole = Aligner(*PATHS)
    want = [digests(whole, texts) for texts in batches]
    monkeypatch.setattr(token_alignment, "KEPT_SEGMENTS", 40)
    own = Aligner(*PATHS)
    assert [digests(own, texts) for texts in batches] == want
    assert len(own.numbers) == len(own.groups) < len(whole.numbers) / 2
    own._forget()
    assert " reeds" in own.numbers and len(own.numbers) <= 20
    assert digests(own, batches[0]) == want[0]
