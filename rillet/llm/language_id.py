"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them, so the score does not hang on one segmentation.
The piece probabilities are learnt by expectation maximisation: what each piece
is expected to contribute to the words of a language is counted on the
executors, and only these counts, one per language and piece, come back.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
CHARACTER_BITS = 21
#: Pieces are learnt from parts of words of at most so many characters; texts are
#: scored with their words whole.
LONGEST_PART = 64
#: Characters after which sums over segmentations are brought back to one.
RESCALE = 32
#: Characters without a piece of their own, as a share of all pieces.
UNKNOWN = 1e-7
#: Words whose scores a task keeps, and characters that it scores at once.
CACHED_WORDS = 400_000
BATCH_CHARS = 2_000_000
UNDETERMINED = "und"


class PieceTrie:
    """The vocabulary as a tree of characters, walked for many words at once.
    `keys` holds each edge as parent << CHARACTER_BITS | character, sorted."""

    def __init__(self, pieces: list[str]):
        self.size, self.longest = len(pieces), max(map(len, pieces), default=1)
        edges: dict[int, int] = {}
        ends = {}
        for i, piece in enumerate(pieces):
            node = 0
            for c in piece:
                node = edges.setdefault(node << CHARACTER_BITS | ord(c), len(edges) + 1)
            ends[node] = i
        self.keys = np.array(sorted(edges), np.int64)
        self.nodes = np.array([edges[k] for k in self.keys.tolist()], np.int64)
        self.piece = np.array([ends.get(i, -1) for i in range(len(edges) + 1)], np.int64)

    def spans(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words of one length, in the order of i and j: which of them have
        a piece from i to j, and the piece. A single character always has one,
        if need be the unknown one, `size`."""
        length = len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.int64)
        for i in range(length):
            rows, node = np.arange(len(words)), np.zeros(len(words), np.int64)
            for j in range(i + 1, length + 1):
                key = node << CHARACTER_BITS | chars[rows, j - 1]
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                on = self.keys[place] == key
                if j == i + 1:
                    alone = np.full(len(words), -1)
                    alone[on] = self.piece[self.nodes[place[on]]]
                    yield i, j, rows, np.where(alone < 0, self.size, alone)
                rows, node = rows[on], self.nodes[place[on]]
                if not len(rows):
                    break
                piece = self.piece[node]
                if j > i + 1 and (piece >= 0).any():
                    yield i, j, rows[piece >= 0], piece[piece >= 0]


def read_pieces(path: str) -> PieceTrie:
    """Pieces of a sentencepiece model without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return PieceTrie(list(dict.fromkeys(map(model.id_to_piece, plain))))


class PieceModel:
    """Scores of words under all languages at once. `chance` has a row per
    piece and a column per language, and a last row for unknown characters."""

    def __init__(self, pieces: PieceTrie, languages: list[str], chance: np.ndarray):
        self.pieces, self.languages, self.chance = pieces, languages, chance
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)), np.float32)

    def forward(self, spans: Iterable, length: int, n: int) -> np.ndarray:
        """Sums over the segmentations of each prefix, scaled against
        underflow: every character counts 2**10 times."""
        sums = np.zeros((length + 1, n, len(self.languages)))
        sums[0] = 1
        for i, j, at, ids in spans:
            sums[j, at] += sums[i, at] * self.chance[ids] * 1024.0 ** (j - i)
        return sums

    def whole_scores(self, words: list[str]) -> np.ndarray:
        """Logarithms of the summed probabilities of words of one length. Every
        RESCALE characters the sums are divided by the one reached there."""
        length = len(words[0])
        reach = min(self.pieces.longest, length) + 1
        sums = np.zeros((reach, len(words), len(self.languages)))  # of place i in row i % reach
        sums[0] = 1
        logs = np.zeros(sums.shape[1:])
        last = 0
        for i, j, at, ids in self.pieces.spans(words):
            if i != last:
                sums[last % reach] = 0
                last = i
                if i % RESCALE == 0:
                    scale = np.maximum(sums[i % reach], 1e-300)
                    logs += np.log(scale)
                    sums /= scale
            sums[j % reach, at] += sums[i % reach, at] * self.chance[ids] * 1024.0 ** (j - i)
        return logs + np.log(np.maximum(sums[length % reach], 1e-300)) - length * np.log(1024)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural logarithms of the words' probabilities per language."""
        marked = [WORD_START + word for word in words]
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        for _, at in by_length(marked):
            scores[at] = self.whole_scores([marked[i] for i in at])
        return scores

    def expected_counts(self, words: dict[str, int]) -> np.ndarray:
        """How often each piece is expected in `words` (with their counts),
        as each language would cut them."""
        counts = np.zeros_like(self.chance)
        listed = list(words)
        for length, rows in by_length(listed):
            spans = list(self.pieces.spans([listed[i] for i in rows]))
            sums = self.forward(spans, length, len(rows))
            after = np.zeros_like(sums)
            after[length] = np.array([words[listed[i]] for i in rows])[:, None] / np.maximum(sums[length], 1e-300)
            for i, j, at, ids in reversed(spans):
                flow = self.chance[ids] * 1024.0 ** (j - i) * after[j, at]
                after[i, at] += flow
                np.add.at(counts, ids, flow * sums[i, at])
        return counts

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Logarithms of the whole texts' probabilities per language."""
        counted = [Counter(text.split()) for text in texts]
        every = set().union(*counted)
        if len(self.known) + len(every) > CACHED_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        new = sorted(every.difference(self.known))
        if new:
            self.scores = np.concatenate([self.scores, self.word_scores(new)])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        result = np.zeros((len(texts), len(self.languages)))
        for row, words in enumerate(counted):
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            result[row] = np.fromiter(words.values(), float, len(words)) @ self.scores[at].astype(float)
        return result


def by_length(words: list[str]) -> list[tuple[int, np.ndarray]]:
    """Places of the words of each length, at most 4,096 words or 262,144
    characters (or one longer word) at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
    found = []
    for group in groups:
        if len(group):
            length = int(lengths[group[0]])
            step = max(1, min(4096, 262_144 // max(length, 1)))
            found += [(length, group[i : i + step]) for i in range(0, len(group), step)]
    return found


def marked_parts(word: str) -> list[str]:
    """A word marked at its start, cut into parts to learn from."""
    word = WORD_START + word
    return [word] if len(word) <= LONGEST_PART else [word[i : i + LONGEST_PART] for i in range(0, len(word), LONGEST_PART)]


def train(labelled: DataFrame, vocabulary: str, sample_docs: int = 1000, rounds: int = 3) -> PieceModel:
    """Learn from `labelled` (id, text, lang), rows without lang left out.

    Of each language about `sample_docs` documents are used, picked by a hash
    of their id; the languages found become the possible answers. Only the
    expected counts of pieces reach the driver.
    """
    pieces = read_pieces(vocabulary)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    chance = np.full((pieces.size + 1, len(languages)), 1 / (pieces.size + 1))
    if not languages:
        return PieceModel(pieces, languages, chance)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_docs / n))])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")
    for _ in range(rounds):
        model = sample.sparkSession.sparkContext.broadcast((pieces, languages, chance))

        def count(batches):
            words = {}
            for batch in batches:
                for lang, text in zip(batch["lang"], batch["text"], strict=True):
                    words.setdefault(lang, Counter()).update(text.split())
            for lang, counted in words.items():
                found = Counter()
                for word, n in counted.items():
                    for part in marked_parts(word):
                        found[part] += n
                names, own = model.value[0], model.value[1].index(lang)
                counts = PieceModel(names, [lang], model.value[2][:, [own]]).expected_counts(found)[:, 0]
                held = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": own, "piece": held, "n": counts[held]})

        counts = sample.mapInPandas(count, "lang int, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        chance = np.full_like(chance, 0.01)
        chance[-1] = 0
        chance[counts["piece"], counts["lang"]] += counts["n"]
        chance /= chance.sum(axis=0)
        chance[-1] = np.maximum(chance[-1] / 1000, UNKNOWN)
    return PieceModel(pieces, languages, chance)


def predicted_language(spark: SparkSession, text: Column, model: PieceModel) -> Column:
    """The most probable language of the whole `text` and its probability
    among all, as (lang_pred, score). A null text or one without a letter is
    `und` with score 0, and so is everything if no language was learnt."""
    shared = spark.sparkContext.broadcast((model.pieces, model.languages, model.chance))
    kept: list[PieceModel] = []
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(PieceModel(*shared.value))
        found = [{"lang_pred": UNDETERMINED, "score": 0.0}] * len(texts)
        waiting, size = [], 0
        for row, value in enumerate(texts):
            text = value.as_py() or ""
            if kept[0].languages and any(map(str.isalpha, text)):
                waiting.append((row, text))
                size += len(text)
            if waiting and (size > BATCH_CHARS or row == len(texts) - 1):
                for (at, _), scores in zip(waiting, kept[0].text_scores([t for _, t in waiting]), strict=True):
                    best = int(np.argmax(scores))
                    found[at] = {"lang_pred": kept[0].languages[best], "score": float(1 / np.exp(scores - scores[best]).sum())}
                waiting, size = [], 0
        return pa.array(found, kind)

    # Else a filter on the result would have Spark compute it twice.
    return predict.asNondeterministic()(text)


def identify_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document, learnt from the four fifths of the
    labelled ones that are not `held_out`. `tokenizers` is the folder that
    holds VOCABULARY (default: the environment variable TOKENIZER_DIR)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    )
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = train(docs.where("NOT held_out").select(F.col("doc_id").alias("id"), "text", "lang"), vocabulary)
    return docs.select("doc_id", "held_out", predicted_language(spark, F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")
