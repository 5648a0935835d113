"""Aligning the tokens of two tokenizers over the same text.

A byte-level BPE (a `tokenizers` file) and a BPE with byte fallback (a
sentencepiece model) both encode a text behind one space. Where the bytes of its
tokens, one after the other, spell the text, their lengths say where each ends,
also inside a character. Byte offsets where tokens of both sides end cut the text
into groups.

Neither vocabulary has an entry that continues past a space into the next word,
so a text can be cut in front of each space that follows a word, and equal
segments are encoded and aligned once per task instead of once per occurrence.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.llm.components import saved
from rillet.llm.frequent import most_frequent

BYTE_LEVEL, BYTE_FALLBACK = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A text is cut in front of a space that follows a word, unless it ends there: alone,
#: that space would be taken for the one that sentencepiece adds.
SEGMENT_START = re.compile("(?<=[^\\s▁])(?= .)", re.DOTALL)
#: Segments that a Python worker keeps, at about 350 bytes each.
KEPT_SEGMENTS = 400_000
#: Texts whose new segments are encoded together.
TEXTS = 100
#: Aligned texts whose pairs of ids are counted or looked up together.
PAIR_TEXTS = 1000
#: Counts of so many pairs of ids are sent to the executors (17 bytes each);
#: the counts of all others are joined.
MOST_COMMON = 200_000


def byte_level_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others follow from
    U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentencepiece piece."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes start, one after the other, and the last one's end."""
    return np.concatenate([[0], np.cumsum(sizes)])


def places_of(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of parts that start there and have these sizes, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - starts_of(sizes)[:-1], sizes)


class Aligner:
    """Both tokenizers, and the segments that were aligned last or are met often,
    which have numbers."""

    def __init__(self, byte_level: str, byte_fallback: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=byte_fallback)
        alphabet = byte_level_alphabet()
        spelled = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode() for t in spelled]
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        #: Each id in decimal digits and a comma, filled up with zero bytes.
        written = np.array([f"{i}," for i in range(max(len(self.a_bytes), len(self.b_bytes)))], "S")
        self.written = written.view(np.uint8).reshape(len(written), -1)
        self.digits = np.char.str_len(written) - 1
        #: Whether no token goes on where a text is cut.
        self.cut = not any(re.search("[^\\s▁] ", t.decode(errors="replace")) for t in (*self.a_bytes, *self.b_bytes))
        self.numbers: dict[str, int] = {}
        #: Per segment: its groups as text, each with a semicolon behind it, how many
        #: tokens of both sides and groups it has, how many batches of texts held it,
        #: and where its linked ids start in `links`.
        self.groups: list[bytes] = []
        self.sizes, self.uses, self.starts = array("q"), array("q"), array("q", [0])
        #: Linked ids of all segments, as `a << 32 | b`.
        self.links = array("q")

    def _forget(self) -> None:
        """Keep half of the segments at most: those that most batches of texts held,
        and more than one."""
        uses, starts = np.array(self.uses), np.array(self.starts)
        kept = np.argsort(-uses, kind="stable")[: KEPT_SEGMENTS // 2]
        kept = kept[(uses[kept] > 1) & (np.cumsum(np.diff(starts)[kept]) <= 4 * KEPT_SEGMENTS)]
        segments, n = list(self.numbers), np.diff(starts)[kept]
        self.numbers = {segments[k]: i for i, k in enumerate(kept.tolist())}
        self.groups = [self.groups[k] for k in kept.tolist()]
        self.links = array("q", np.array(self.links)[places_of(starts[kept], n)].tobytes())
        self.sizes = array("q", np.array(self.sizes).reshape(-1, 3)[kept].tobytes())
        self.uses, self.starts = array("q", np.ones(len(kept), np.int64).tobytes()), array("q", starts_of(n).astype(np.int64).tobytes())

    def _add(self, segments: list[str], a_rows: list[list[int]], b_rows: list[list[int]]) -> None:
        """Align new segments. One that the tokens of a side don't spell has no
        groups."""
        spell_a, spell_b = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        for k, segment in enumerate(segments):
            if not b"".join(map(spell_a, a_rows[k])) == segment.encode() == b"".join(map(spell_b, b_rows[k])):
                a_rows[k] = b_rows[k] = []
        n_a, n_b = (np.fromiter(map(len, rows), np.int64, len(rows)) for rows in (a_rows, b_rows))
        a, b = (np.fromiter(chain.from_iterable(rows), np.int64, n.sum()) for rows, n in ((a_rows, n_a), (b_rows, n_b)))
        # Each link is the stretch between two ends of tokens, of either side.
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        ends = np.union1d(a_ends, b_ends)
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = (a[a_at] << 32) | b[b_at]
        last = np.flatnonzero((a_ends[a_at] == ends) & (b_ends[b_at] == ends))
        a_stops, b_stops = a_at[last] + 1, b_at[last] + 1
        groups = np.searchsorted(a_stops, np.cumsum(n_a), side="right")
        # Tokens in the order in which they are written: by group, those of `a` first.
        a_place = np.arange(len(a)) + np.repeat(np.concatenate([[0], b_stops])[:-1], np.diff(a_stops, prepend=0))
        b_place = np.arange(len(b)) + np.repeat(a_stops, np.diff(b_stops, prepend=0))
        ids = np.empty(len(a) + len(b), np.int64)
        ids[a_place], ids[b_place] = a, b
        written, digits = self.written[ids], self.digits[ids]
        for places, mark in ((a_place[a_stops - 1], "|"), (b_place[b_stops - 1], ";")):
            written[places, digits[places]] = ord(mark)
        text = written.tobytes().translate(None, b"\0")
        text_ends = starts_of(digits + 1)[starts_of(n_a + n_b)].tolist()

        self.numbers.update(zip(segments, range(len(self.groups), len(self.groups) + len(segments)), strict=True))
        self.groups += [text[i:j] for i, j in pairwise(text_ends)]
        self.sizes.frombytes(np.stack([n_a, n_b, np.diff(groups, prepend=0)], axis=1).tobytes())
        self.uses.frombytes(bytes(8 * len(segments)))
        self.starts.frombytes((len(self.links) + np.concatenate([[0], last + 1])[groups]).tobytes())
        self.links.frombytes(links.tobytes())

    def texts(self, texts: list[str | None]) -> list[dict]:
        """The alignment of each whole text."""
        if len(self.numbers) > KEPT_SEGMENTS or len(self.links) > 8 * KEPT_SEGMENTS:
            self._forget()
        rows = [(SEGMENT_START.split(" " + text) if self.cut else [" " + text]) if text else [] for text in texts]
        new = [s for s in set().union(*rows) if s not in self.numbers]
        if new:
            found = self.a.encode_batch_fast(new, add_special_tokens=False)
            self._add(new, [a.ids for a in found], self.b.encode([s[1:] for s in new], num_threads=1))
        return self._joined(rows)

    def _joined(self, rows: list[list[str]]) -> list[dict]:
        sizes, starts, links, uses = (np.frombuffer(x, np.int64) if len(x) else np.zeros(0, np.int64) for x in (self.sizes, self.starts, self.links, self.uses))
        numbers = [self.numbers[s] for s in chain.from_iterable(rows)]
        own = np.array(numbers, np.int64)
        uses[own] += 1
        own_sizes, n = sizes.reshape(-1, 3)[own], starts[own + 1] - starts[own]
        pairs, first_link = links[places_of(starts[own], n)], starts_of(n)
        found = []
        for start, end in pairwise(starts_of([len(row) for row in rows]).astype(int).tolist()):
            if start == end or not own_sizes[start:end, 2].all():
                found.append({"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": [], "times": []})
                continue
            n_a, n_b, n_groups = own_sizes[start:end].sum(axis=0).tolist()
            linked = pairs[first_link[start] : first_link[end]]
            distinct, times = np.unique(linked, return_counts=True)
            digest = hashlib.sha256(b"".join([self.groups[i] for i in numbers[start:end]])[:-1]).hexdigest()
            counts = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": len(linked)}
            found.append(counts | {"groups_sha256": digest, "pairs": distinct, "times": times})
        return found


@lru_cache(1)
def aligner(byte_level: str, byte_fallback: str) -> Aligner:
    """One aligner for all batches of a Python worker."""
    return Aligner(byte_level, byte_fallback)


KIND = pa.struct(
    [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<int>"


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, PAIR_TEXTS at a time: their lists of pairs are long."""
    return (batch.slice(i, PAIR_TEXTS) for i in range(0, len(batch), PAIR_TEXTS))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """`key, n, best`: how many rows of `aligned` hold each pair linked, and
    whether no pair with the same first id is in more."""

    def count(batches):
        for part in chain.from_iterable(map(parts, batches)):
            pairs, n = np.unique(part["pairs"].flatten().to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.record_batch([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["key", "n"])

    counts = aligned.select("pairs").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    counts = saved(counts, "pair-counts")
    first = F.shiftright("key", 32)
    highest = counts.groupBy(first.alias("a")).agg(F.max("n").alias("highest"))  # at most one row per vocabulary entry
    return counts.join(F.broadcast(highest), first == F.col("a")).select("key", "n", (F.col("n") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, byte_level: str, byte_fallback: str) -> DataFrame:
    """Per row of `docs` (doc_id, text): `doc_id, n_a, n_b, n_groups, n_links,
    n_best, count_sum, groups_sha256`.

    `n_a` and `n_b` count the tokens of both sides, `n_groups` the groups, and
    `n_links` the pairs of tokens that share a byte. A pair of ids counts once
    for each row that holds it linked: `count_sum` adds these counts up over a
    row's links, and `n_best` counts the links that are the most frequent of
    their first id, ties included. `groups_sha256` is the hex digest of the ids
    of all groups, written `a1,a2|b1;a3|b2,b3`.

    A text that is null or empty, or that one of the tokenizers does not give
    back unchanged, has no tokens: zeros and an empty string. Rows may repeat.
    """
    spark = docs.sparkSession

    def aligned(batches):
        own = aligner(byte_level, byte_fallback)
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                part = batch.slice(i, TEXTS)
                found = pa.array(own.texts(part["text"].to_pylist()), KIND)
                yield pa.record_batch([part["doc_id"], part["row"], *found.flatten()], ["doc_id", "row", *KIND.names])

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    rows = saved(rows.mapInArrow(aligned, StructType([*rows.schema[:2], *StructType.fromDDL(ALIGNED)])), "aligned-tokens")
    counts = saved(pair_counts(rows), "best-pairs")
    top = most_frequent(counts, MOST_COMMON).toArrow().sort_by("key")
    common = spark.sparkContext.broadcast([top[c].to_numpy() for c in ("key", "n", "best")])
    kind = pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64()), ("rare", pa.list_(pa.struct([("key", pa.int64()), ("times", pa.int32())])))])

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint, rare: array<struct<key: bigint, times: int>>>")
    def looked_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        found = [sums(part["pairs"], part["times"]) for part in parts(pa.record_batch([pairs, times], ["pairs", "times"]))]
        return pa.concat_arrays(found) if found else pa.array([], kind)

    def sums(pairs: pa.Array, times: pa.Array) -> pa.Array:
        keys, n, best = common.value
        row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy(zero_copy_only=False))
        key, often = (x.flatten().to_numpy(zero_copy_only=False) for x in (pairs, times))
        place = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
        known = keys[place] == key if len(keys) else np.zeros(len(key), bool)
        n_best, count_sum = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        np.add.at(count_sum, row[known], often[known] * n[place[known]])
        np.add.at(n_best, row[known], often[known] * best[place[known]])
        rare = pa.StructArray.from_arrays([pa.array(key[~known]), pa.array(often[~known], pa.int32())], fields=list(kind[2].type.value_type))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=len(pairs)))])
        return pa.StructArray.from_arrays([pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rare)], fields=list(kind))

    found = rows.select("*", looked_up("pairs", "times").alias("sums")).select("*", "sums.*").drop("pairs", "times", "sums")
    found = saved(found, "common-pairs")
    rare = found.select("row", F.inline("rare")).join(counts, "key").groupBy("row")
    rare = rare.agg(F.sum(F.col("times") * F.col("n")).alias("rare_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("rare_best"))
    more = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return found.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", more("n_best", "rare_best"), more("count_sum", "rare_sum"), "groups_sha256"
    )


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of all documents. The environment variable
    `TOKENIZER_DIR` names the folder of both vocabularies."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, BYTE_FALLBACK)]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *paths)
