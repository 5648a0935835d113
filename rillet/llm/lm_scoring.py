"""Score whole texts with a language model that the same corpus trains.

Words are cut into the subwords of a fixed public vocabulary. The most frequent
subwords are classes of their own and the others share one. Everything is learnt
from all training texts: the counts of words, subwords and pairs of classes, the
kinds of text, and the attention weights. Tasks train these weights on their own
texts, and after each turn the mean of their weights goes on.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.attention import TURNS, WINDOW, AttentionModel, cut_windows, deal_windows, text_bags
from rillet.llm.components import saved
from rillet.llm.frequent import most_frequent
from rillet.llm.shingles import LOWER, find_words, text_chunks, word_hashes

VOCABULARY = "piece_bpe_32k.model"
CLASSES, KINDS = 512, 8
#: Most rounds in which the kinds of text are fitted.
KIND_ROUNDS = 30
#: A task trains on at least so many windows, if need be on the same ones again.
TASK_WINDOWS = 32_000
#: Written subwords are read in runs of whole texts of about so many.
RUN_PIECES = 1 << 20
#: Fractions are summed as whole multiples of 1 / UNIT, so that the order of the
#: tasks does not matter.
UNIT = 1 << 20
#: Words whose subwords a Python worker keeps, at about 40 bytes each.
CACHED_WORDS = 1_500_000
#: The most frequent words' counts are sent to the executors (5 MB); those of
#: all others are joined.
COMMON_WORDS = 300_000
#: Stands for the end of a text among the words' hashes.
END_WORD = 0


class Encoded(NamedTuple):
    """A run of texts: hashes of its words, each text's first word, its
    subwords with an end before and after each text, each text's first one."""

    words: np.ndarray
    first_word: np.ndarray
    pieces: np.ndarray
    first_piece: np.ndarray


class Subwords:
    """Subwords of words, looked up by the words' hashes."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.end = self.model.get_piece_size()
        self.clear()

    def clear(self) -> None:
        self.known, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.pieces = np.array([self.end], np.uint16)
        self.starts, self.lengths = np.zeros(1, np.int64), np.ones(1, np.int64)

    def rows_of(self, hashes: np.ndarray, text_of: Callable[[int], str]) -> np.ndarray:
        """Where the words with these sorted hashes stand in `starts`."""
        place = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, hashes[-1:] + np.uint64(1))[place] != hashes)
        if len(new) and len(self.known) + len(new) > CACHED_WORDS and len(self.known):
            self.clear()
            return self.rows_of(hashes, text_of)
        if len(new):
            found = self.model.encode([text_of(i) for i in new.tolist()], num_threads=1)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            starts = len(self.pieces) + np.cumsum(lengths) - lengths
            self.rows = np.insert(self.rows, place[new], len(self.starts) + np.arange(len(new)))
            self.known = np.insert(self.known, place[new], hashes[new])
            self.pieces = np.concatenate([self.pieces, np.fromiter(chain.from_iterable(found), np.uint16, int(lengths.sum()))])
            self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])
            place = np.searchsorted(self.known, hashes)
        return self.rows[place]

    def encode(self, texts: pa.Array) -> Iterator[Encoded]:
        for _, data, offsets in text_chunks(texts):
            starts, ends, first = find_words(data, offsets)
            words = word_hashes(data, starts, ends)
            distinct, at, place = np.unique(words, return_index=True, return_inverse=True)
            lower = LOWER[data].tobytes()
            rows = self.rows_of(distinct, lambda i: lower[starts[at[i]] : ends[at[i]] + 1].decode("utf-8", "replace"))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            sequence = np.zeros(len(words) + 2 * (len(first) - 1), np.int64)
            sequence[np.arange(len(words)) + 2 * text + 1] = rows[place]
            lengths = self.lengths[sequence]
            before = np.concatenate([[0], np.cumsum(lengths)])
            pieces = self.pieces[np.repeat(self.starts[sequence] - before[:-1], lengths) + np.arange(before[-1])]
            yield Encoded(words, first, pieces, before[first + 2 * np.arange(len(first))])


@lru_cache(1)
def subwords(vocabulary: str) -> Subwords:
    """One for all tasks of a Python worker."""
    return Subwords(vocabulary)


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    before = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
    return before[first[1:]] - before[first[:-1]]


def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of written texts: their subwords, and each text's first one."""
    for batch in batches:
        texts = batch.column("pieces").cast(pa.large_binary())
        if not len(texts):
            continue
        first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] // 2
        pieces = np.frombuffer(texts.buffers()[2], np.uint16, int(first[-1]))
        row = 0
        while row < len(texts):
            end = max(int(np.searchsorted(first, first[row] + RUN_PIECES, side="right")) - 1, row + 1)
            yield pieces[first[row] : first[end]], first[row : end + 1] - first[row]
            row = end


def summed(texts: DataFrame, size: int, work: Callable[[Iterator], np.ndarray]) -> np.ndarray:
    """The sum of the `size` whole numbers that `work` makes of each task's
    batches of texts."""

    def rows(batches):
        found = work(batches)
        held = np.flatnonzero(found)
        for i in range(0, len(held), 100_000):
            keys = held[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(found[keys].astype(np.int64))], ["key", "n"])

    found = texts.mapInArrow(rows, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(size, np.int64)
    sums[found["key"].to_numpy()] = found["n"].to_numpy()
    return sums


def count_pieces(texts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """How often all texts hold each subword, and how many windows they fill."""

    def count(batches):
        found = np.zeros(size + 1, np.int64)
        for pieces, first in read_runs(batches):
            found[:size] += np.bincount(pieces, minlength=size)
            found[size] += len(cut_windows(first, 0)[0])
        return found

    found = summed(texts, size + 1, count)
    return found[:size], int(found[size])


def read_bags(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Written counts of classes, a row for each text: those of 16 bits, then the
    longest texts' of 32."""
    sizes = pc.binary_length(batch.column("held"))
    for kind in (np.uint16, np.int32):
        held = batch.column("held").filter(pc.equal(sizes, np.dtype(kind).itemsize * CLASSES))
        if len(held):
            first = int(np.frombuffer(held.buffers()[1], np.int32)[held.offset])
            yield np.frombuffer(held.buffers()[2], kind, len(held) * CLASSES, first).reshape(-1, CLASSES)


def text_kinds(texts: DataFrame, class_of: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Logarithms of class shares (class, kind) for the KINDS groups that explain
    all texts best, by expectation maximisation. `totals` counts the classes."""
    shared = texts.sparkSession.sparkContext.broadcast(class_of)

    def bags(batches):
        for pieces, first in read_runs(batches):
            held = text_bags(shared.value[pieces], first, CLASSES)
            small = held.max(axis=1) < 1 << 16
            for own in (held[small].astype(np.uint16), held[~small].astype(np.int32)):
                size = own.itemsize * CLASSES
                yield pa.RecordBatch.from_arrays([pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(own), [None, pa.py_buffer(own)]).cast(pa.binary())], ["held"])

    held_classes = saved(texts.mapInArrow(bags, "held binary"), "held-classes")
    everywhere = (totals + 0.1) / (totals + 0.1).sum()
    lean = np.random.default_rng(5).normal(0, 0.3, (CLASSES, KINDS))
    logs, sizes = np.log(everywhere)[:, None] + lean - everywhere @ lean, np.zeros(KINDS)
    before = np.zeros((CLASSES + 1, KINDS))
    for _ in range(KIND_ROUNDS):

        def expect(batches, logs=logs, sizes=sizes):
            found = np.zeros((CLASSES + 1, KINDS))
            for held in chain.from_iterable(map(read_bags, batches)):
                for i in range(0, len(held), 1000):
                    bags = held[i : i + 1000].astype(float)
                    fit = bags @ logs + sizes
                    shares = np.exp(fit - fit.max(axis=1, keepdims=True))
                    shares /= shares.sum(axis=1, keepdims=True)
                    found[:-1] += bags.T @ shares
                    found[-1] += shares.sum(axis=0)
            return np.rint(found.ravel() * UNIT)

        found = summed(held_classes, before.size, expect).reshape(before.shape) / UNIT
        sums = found[:-1] + everywhere[:, None]
        logs, sizes = np.log(sums / sums.sum(axis=0)), np.log(found[-1] / max(found[-1].sum(), 1) + 1e-9)
        if np.abs(found - before).sum() <= 1e-3 * found.sum():
            break
        before = found
    return logs


def count_pairs(texts: DataFrame, class_of: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """How often one class follows another (a, b, kind) in each kind of text."""
    shared = texts.sparkSession.sparkContext.broadcast((class_of, kinds))

    def count(batches):
        class_of, kinds = shared.value
        pairs = np.zeros(CLASSES * CLASSES * KINDS, np.int64)
        for pieces, first in read_runs(batches):
            classes = class_of[pieces]
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            kind = np.argmax(text_bags(classes, first, CLASSES) @ kinds, axis=1)[text]
            inner = text[1:] == text[:-1]
            np.add.at(pairs, ((classes[:-1] * CLASSES + classes[1:]) * KINDS + kind[1:])[inner], 1)
        return pairs

    return summed(texts, CLASSES * CLASSES * KINDS, count).reshape(CLASSES, CLASSES, KINDS)


def train_attention(texts: DataFrame, model: AttentionModel, class_of: np.ndarray, windows: int) -> None:
    """Train the model's weights on all `windows` of the texts."""
    if not windows:
        return
    context = texts.sparkSession.sparkContext
    tasks, passes = max(windows // TASK_WINDOWS, 1), -(-TASK_WINDOWS // windows)
    classes, shared = context.broadcast(class_of), context.broadcast(model)
    names = [f"turn{i}" for i in range(TURNS)]

    def deal(batches):
        before = 0
        for pieces, first in read_runs(batches):
            found = deal_windows(classes.value[pieces], first, before)
            before += sum(map(len, found))
            yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()], pa.binary()) for own in found], names)

    # A turn reads the column with its own windows.
    dealt = saved(texts.coalesce(tasks).mapInArrow(deal, ", ".join(f"{name} binary" for name in names)), "windows").coalesce(tasks)
    for turn in range(TURNS):
        own = [names[(turn - k) % TURNS] for k in range(passes)]

        def train(batches, turn=turn, own=own, values=model.values):
            model = shared.value
            model.values = values.copy()
            runs = (b"".join([batch[name][i].as_py() for name in own]) for batch in batches for i in range(len(batch)))
            n = model.train((np.frombuffer(run, np.uint16).reshape(-1, WINDOW + 2) for run in runs), turn)
            return np.rint(np.append(model.values * float(n), n) * UNIT)

        found = summed(dealt.select(*dict.fromkeys(own)), len(model.values) + 1, train)
        if found[-1]:
            model.values = (found[:-1] / found[-1]).astype(np.float32)


def count_words(docs: DataFrame) -> DataFrame:
    """`word, n`: how often all texts hold each word, by its hash."""

    def count(batches):
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column("text")):
                words, counts = np.unique(word_hashes(data, *find_words(data, offsets)[:2]), return_counts=True)
                columns = [np.append(words.view(np.int64), END_WORD), np.append(counts, len(offsets) - 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def following_chances(pairs: np.ndarray) -> np.ndarray:
    """Chances of class b after a in each kind of text, from their counts
    (a, b, kind), smoothed towards the kind's shares of b and towards what
    follows a anywhere."""
    everywhere = pairs.sum(axis=(0, 2)) + 0.1
    own = pairs.sum(axis=0) + 20 * (everywhere / everywhere.sum())[:, None]
    own /= own.sum(axis=0)
    after = pairs.sum(axis=2)
    after = (after + 5 * everywhere / everywhere.sum()) / (after.sum(axis=1, keepdims=True) + 5)
    near = (own + after[:, :, None]) / 2
    return ((pairs + 20 * near) / (pairs.sum(axis=1, keepdims=True) + 20)).reshape(-1, pairs.shape[2])


def encoded_texts(docs: DataFrame, vocabulary: str, common: DataFrame, mass: float) -> DataFrame:
    """Per row of `docs` (doc_id, text, held_out), written once: a number `row`,
    the subwords as `pieces`, 16 bits each, the number of words and ends, and how
    many of them are in `common` (word, n), with the sum of their log10 shares of
    `mass`. `rare` has the hashes of the other words."""
    common = common.toArrow()
    hashes = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((hashes[order], common["n"].to_numpy()[order]))
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("rare", pa.list_(pa.int64())), ("pieces", pa.binary())])

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base: double, rare: array<bigint>, pieces: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        common, n = shared.value
        found = []
        for run in subwords(vocabulary).encode(texts):
            place = np.minimum(np.searchsorted(common, run.words), max(len(common) - 1, 0))
            known = common[place] == run.words if len(common) else np.zeros(len(run.words), bool)
            base = np.where(known, np.log10(((n[place] if len(n) else 0) + 0.1) / mass), 0)
            rare = np.flatnonzero(~known)
            columns = [np.diff(run.first_word) + 1, text_sums(known, run.first_word).astype(np.int64), text_sums(base, run.first_word)]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, run.first_word).astype(np.int32)), pa.array(run.words[rare].view(np.int64)))
            buffers = [None, pa.py_buffer((2 * run.first_piece).astype(np.int32)), pa.py_buffer(run.pieces)]
            pieces = pa.Array.from_buffers(pa.binary(), len(run.first_piece) - 1, buffers)
            found.append(pa.StructArray.from_arrays([*map(pa.array, columns), lists, pieces], fields=list(kind)))
        return pa.concat_arrays(found) if found else pa.array([], kind)

    rows = docs.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), encode("text").alias("found"))
    return saved(rows.select("doc_id", "held_out", "row", "found.*"), "subwords")


def trained_model(texts: DataFrame, vocabulary: str) -> tuple[AttentionModel, np.ndarray, np.ndarray]:
    """The model that `texts` (pieces) train, the class of each subword, and the
    logarithm of its share in its class."""
    size = sentencepiece.SentencePieceProcessor(model_file=vocabulary).get_piece_size() + 1
    seen, windows = count_pieces(texts, size)
    class_of = np.full(size, CLASSES - 1)
    frequent = np.argsort(-seen, kind="stable")[: CLASSES - 1]
    class_of[frequent] = np.arange(CLASSES - 1)
    kinds = text_kinds(texts, class_of, np.bincount(class_of, weights=seen, minlength=CLASSES))
    model = AttentionModel(following_chances(count_pairs(texts, class_of, kinds)), CLASSES)
    train_attention(texts, model, class_of, windows)
    pieces = seen + 0.01
    return model, class_of, np.log(pieces / np.bincount(class_of, weights=pieces, minlength=CLASSES)[class_of])


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Scores of `docs` (doc_id, text, held_out), learnt from the rows that are
    not `held_out`; a null text is empty.

    Tokens are the words in lower case and one end per text. `n_known` counts
    those that training texts hold, `train_tokens` all tokens of these.
    `base_score` is the text's log10 probability by smoothed word counts, and
    `score` by the attention model. Each row gets its own result, repeated ones
    included.
    """
    words = saved(count_words(docs.where("NOT held_out")), "word-counts")
    total, distinct = (int(x or 0) for x in words.agg(F.sum("n"), F.count("n")).first())
    mass = total + 0.1 * (distinct + 1)
    encoded = encoded_texts(docs, vocabulary, most_frequent(words, COMMON_WORDS), mass)
    model, class_of, in_class = trained_model(encoded.where("NOT held_out").select("pieces"), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((model, class_of, in_class))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model, class_of, in_class = shared.value
        found = [np.zeros(0)]
        for pieces, first in read_runs([pa.record_batch([texts], ["pieces"])]):
            inner = in_class[pieces]
            inner[first[:-1]] = 0
            found.append(text_sums(model.score(class_of[pieces], first) + inner, first) / np.log(10))
        return pa.array(np.concatenate(found))

    scored = saved(encoded.select("doc_id", "held_out", "row", "n_tokens", "n_known", "base", score("pieces").alias("score")), "scored-texts")
    ends = words.where(F.col("word") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    count = F.coalesce("n", F.lit(0))
    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10((count + 0.1) / mass)).alias("rare_base"), F.sum((count > 0).cast("long")).alias("rare_known"))
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + float(np.log10((ends + 0.1) / mass))).alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Scores of all documents, learnt from nine tenths of them. `tokenizers`
    is the folder that holds VOCABULARY (default: TOKENIZER_DIR)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
