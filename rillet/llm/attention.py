"""A small causal self-attention language model in numpy.

There are several tables of how often one token class follows another, each for
another kind of text. One attention layer reads the classes so far and weighs the
tables for the next one. Texts are read in windows that overlap: the first
OVERLAP places of a window only give context to the others, so that each token
is scored once.

Attention weights are max(1 + s / 64, 0.5) ** 64 instead of exp(s), which they are
close to for small s; six squarings take a fraction of the time. 0.5 ** 64 is less
than single precision tells from 0 here, and smaller numbers would be slow.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WINDOW, OVERLAP, WIDTH = 32, 8, 12
#: Training takes so many turns, each over its share of all windows.
TURNS = 8
BATCH_WINDOWS = 64
#: Which places (first axis) each place reads.
CAUSAL = np.tri(WINDOW, dtype=np.float32).T.copy()
SCALE = np.float32(WIDTH**-0.5 / 64)


def cut_windows(first: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over several texts: where each starts, how many of its first
    places are not scored, and where its text ends. Text i has the places from
    first[i] to first[i + 1], of which the last is only predicted."""
    lengths = np.diff(first) - 1
    counts = np.maximum(-(-(lengths - overlap) // (WINDOW - overlap)), 1)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[text] + number * (WINDOW - overlap), np.where(number > 0, overlap, 0), first[text + 1] - 1


def deal_windows(classes: np.ndarray, first: np.ndarray, before: int = 0) -> list[np.ndarray]:
    """Windows over several texts that don't overlap, dealt out to the TURNS after
    `before` others. Each is a row of WINDOW + 1 classes and the number of places
    inside its text, of 16 bits each."""
    starts, _, ends = cut_windows(first, 0)
    at = np.minimum(starts[:, None] + np.arange(WINDOW + 1), len(classes) - 1)
    windows = np.column_stack([classes[at], np.minimum(ends - starts, WINDOW)]).astype(np.uint16)
    return [windows[(turn - before) % TURNS :: TURNS] for turn in range(TURNS)]


def text_bags(classes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """How often each text holds each class: one row per text."""
    n = len(first) - 1
    text = np.repeat(np.arange(n), np.diff(first))
    return np.bincount(text * size + classes, minlength=n * size).reshape(n, size).astype(np.float32)


def lifted(matrix: np.ndarray) -> np.ndarray:
    """Maps columns with a last one like `matrix` maps rows, and keeps the one."""
    found = np.zeros((WIDTH + 1, WIDTH + 1), np.float32)
    found[:-1, :-1], found[-1, -1] = matrix.T, 1
    return found


def attention_weights(base: np.ndarray, causal: np.ndarray) -> np.ndarray:
    """The 64th powers of `base`, which is clipped in place."""
    if base.min() < 0.5 or base.max() > 3:
        np.clip(base, 0.5, 3, out=base)
    found = base * causal
    for _ in range(6):
        np.multiply(found, found, out=found)
    return found


class AttentionModel:
    """`follows[a * classes + b, kind]`: chance of class b after class a.

    All weights stand in the vector `values`. Arrays inside the layer have the
    axes feature, window, place. A last feature of ones adds a constant to matrix
    products, or the sum of the attention weights."""

    def __init__(self, follows: np.ndarray, classes: int):
        self.follows, self.classes = follows.astype(np.float32), classes
        kinds = follows.shape[1]
        draw = np.random.default_rng(7).normal
        self.shapes = {"embed": (classes, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, kinds)}
        drawn = [draw(0, 0.3, shape).ravel() for shape in self.shapes.values()]
        self.shapes |= {"bias": (1, kinds), "place": (WINDOW, WIDTH)}
        self.values = np.concatenate([*drawn, np.zeros(kinds + WINDOW * WIDTH)]).astype(np.float32)

    def weights(self) -> dict[str, np.ndarray]:
        """Views of `values` by name."""
        ends = np.cumsum([a * b for a, b in self.shapes.values()])
        return {name: part.reshape(shape) for (name, shape), part in zip(self.shapes.items(), np.split(self.values, ends[:-1]), strict=True)}

    def attend(self, w: dict[str, np.ndarray], inputs: np.ndarray, skip: int = 0) -> tuple[np.ndarray, ...]:
        """Of windows of classes: what the layer reads, the queries, keys and
        values it makes of that, the attention weights and their bases (window,
        place read, place), their sums, and what the layer adds to the places
        from `skip` on."""
        x = np.ones((WIDTH + 1, *inputs.shape), np.float32)
        np.add(np.take(w["embed"], inputs, axis=0).transpose(2, 0, 1), w["place"].T[:, None], out=x[:WIDTH])
        flat = x.reshape(WIDTH + 1, -1)
        queries, keys, values = ((lifted(m) @ flat).reshape(x.shape) for m in (w["query"] * SCALE, w["key"], w["value"]))
        base = keys.transpose(1, 2, 0) @ queries[..., skip:].swapaxes(0, 1)
        attention = attention_weights(base, CAUSAL[:, skip:])
        found = np.empty((WIDTH + 1, len(inputs), WINDOW - skip), np.float32)
        np.matmul(values.swapaxes(0, 1), attention, out=found.swapaxes(0, 1))
        total = found[WIDTH] + np.float32(1e-9)
        found = found[:WIDTH]
        found /= total
        return x, queries, keys, values, attention, base, total, found

    def mix(self, w: dict[str, np.ndarray], state: np.ndarray, previous: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights of the tables (kind, place), the targets' chances in each, and
        in all."""
        weights = w["out"].T @ state
        weights += w["bias"].T
        weights -= weights.max(axis=0)
        np.exp(weights, out=weights)
        weights /= weights.sum(axis=0)
        chances = np.ascontiguousarray(np.take(self.follows, previous * self.classes + targets, axis=0).T)
        return weights, chances, (weights * chances).sum(axis=0)

    def score(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each place of `classes` the logarithm of its chance, given
        those before it in its text; 0 for the first of each text."""
        w = self.weights()
        result = np.ones(len(classes), np.float32)
        starts, skipped, ends = cut_windows(first)
        padded = np.concatenate([classes, np.zeros(WINDOW + 1, classes.dtype)])
        for skip in (0, OVERLAP):
            windows = np.flatnonzero(skipped == skip)
            for i in range(0, len(windows), BATCH_WINDOWS):
                rows = windows[i : i + BATCH_WINDOWS]
                at = starts[rows, None] + np.arange(WINDOW + 1)
                read = padded[at]
                x, *_, found = self.attend(w, read[:, :-1], skip)
                found += x[:WIDTH, :, skip:]
                chance = self.mix(w, found.reshape(WIDTH, -1), read[:, skip:-1].ravel(), read[:, skip + 1 :].ravel())[2]
                at = at[:, skip:-1].ravel()
                inside = at < np.repeat(ends[rows], WINDOW - skip)
                result[at[inside] + 1] = chance[inside]
        return np.log(result)

    def train(self, runs: Iterable[np.ndarray], turn: int, batch: int = 64, rate: float = 0.01) -> int:
        """Adam over runs of windows as `deal_windows` has them; returns their
        number. Texts shorter than a window count as far as they go."""
        random = np.random.default_rng(turn)
        w = self.weights()
        mean, square = np.zeros_like(self.values), np.zeros_like(self.values)
        fade = rate * min(1.0, 2 * (1 - (turn + 0.5) / TURNS))
        step = taken = 0
        for windows in runs:
            taken += len(windows)
            order = np.arange(len(windows))
            random.shuffle(order)
            for rows in np.array_split(order, -(-len(order) // batch)) if len(order) else []:
                step += 1
                own = windows[rows].astype(np.int64)
                slope = self.slopes(w, own[:, :-1], np.arange(WINDOW) < own[:, -1:])
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                self.values -= fade * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return taken

    def slopes(self, w: dict[str, np.ndarray], rows: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Gradient, in the order of `values`, of the mean negative logarithm of
        the chances of the rows' classes, as far as they are `inside` their text."""
        inputs = np.ascontiguousarray(rows[:, :-1])
        places = inputs.ravel()
        x, queries, keys, values, attention, base, total, found = self.attend(w, inputs)
        state = (x[:WIDTH] + found).reshape(WIDTH, -1)
        weights, chances, chance = self.mix(w, state, places, rows[:, 1:].ravel())
        chances /= chance
        dmix = weights - weights * chances
        dmix *= inside.ravel() / np.float32(inside.sum())
        dx = w["out"] @ dmix
        # A place's weights add up to one: what all of them gain is taken off each.
        shared = np.empty_like(x)
        np.divide(dx.reshape(found.shape), total, out=shared[:WIDTH])
        np.negative((shared[:WIDTH] * found).sum(axis=0), out=shared[WIDTH])
        dscores = values.transpose(1, 2, 0) @ shared.swapaxes(0, 1)
        dscores *= attention
        dscores /= base
        flat, slopes = x.reshape(WIDTH + 1, -1)[:WIDTH], {}
        for name, read, by, scale in (("query", keys, dscores, 64 * SCALE), ("key", queries, dscores.swapaxes(1, 2), 64), ("value", shared, attention.swapaxes(1, 2), 1)):
            own = np.empty_like(x)
            np.matmul(read.swapaxes(0, 1), by, out=own.swapaxes(0, 1))
            own = own.reshape(WIDTH + 1, -1)[:WIDTH]
            slopes[name] = flat @ own.T * np.float32(scale)
            dx += (w[name] * np.float32(scale)) @ own
        slopes["embed"] = np.stack([np.bincount(places, d, self.classes) for d in dx], axis=1)
        slopes |= {"out": state @ dmix.T, "bias": dmix.sum(axis=1), "place": dx.reshape(found.shape).sum(axis=1).T}
        return np.concatenate([slopes[name].ravel() for name in self.shapes], dtype=np.float32)
