"""Toxicity scores of whole texts from a small recurrent network.

Each word enters as a hashed word vector plus the mean of its hashed character
4-gram vectors.  A bidirectional gated recurrent network reads windows of words, an
attention layer pools each window, and a text scores as its most toxic window.
Training runs in NumPy on a bounded sample of labelled texts; scoring runs in tasks
over all overlapping windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE = 64, 48
BUCKETS, WIDTH, HIDDEN = 16384, 12, 8
CACHED_WORDS = 200_000
"""A task forgets its word inputs when it holds this many, which bounds its memory."""

_NOT_WORD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_NOT_WORD).split()


def window_starts(n_words: int) -> range:
    """Starts of the overlapping windows that cover ``n_words`` words."""
    return range(0, max(n_words - (WINDOW - STRIDE), min(n_words, 1)), STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class AttentionGru:
    """Parameters and passes of the network; a window is a row of word inputs and a mask."""

    def __init__(self, seed: int = 7, dtype=np.float32) -> None:
        rng = np.random.default_rng(seed)
        h = HIDDEN

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(dtype)

        self.p = {"word": draw(BUCKETS, WIDTH, scale=0.1), "chars": draw(BUCKETS, WIDTH, scale=0.1),
                  "look": draw(2 * h, scale=0.3), "out": draw(2 * h, scale=0.3),
                  "bias": np.full(1, -1, dtype)}
        for side in "fb":
            self.p |= {f"W{side}": draw(WIDTH, 3 * h, scale=0.5), f"U{side}": draw(h, 3 * h, scale=0.3),
                       f"b{side}": np.zeros(3 * h, dtype)}
        self._ids: dict[bytes, int] = {}
        self._inputs = np.empty((0, 6 * h), dtype)

    def __getstate__(self) -> dict:
        return {"p": self.p, "_ids": {}, "_inputs": self._inputs[:0]}

    @staticmethod
    def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word buckets, character-gram buckets in one run, and where each word's grams start."""
        grams, starts = [], []
        for w in words:
            starts.append(len(grams))
            w = b"^" + w + b"$"
            grams += [crc32(w[i:i + 4]) for i in range(max(len(w) - 3, 1))]
        return (np.array([crc32(w) for w in words], np.int64) % BUCKETS,
                np.array(grams, np.int64) % BUCKETS, np.array(starts, np.int64))

    def embed(self, feats: tuple) -> np.ndarray:
        word, grams, starts = feats
        counts = np.diff(np.append(starts, len(grams)))[:, None].astype(self.p["word"].dtype)
        return self.p["word"][word] + np.add.reduceat(self.p["chars"][grams], starts) / counts

    def _run(self, x: np.ndarray, mask: np.ndarray, side: str, keep: bool = False) -> tuple:
        """Hidden states of one direction; x holds the input part of the gates, time first."""
        h, u = HIDDEN, self.p[f"U{side}"]
        state = np.zeros((x.shape[1], h), x.dtype)
        out, saved = np.empty((*x.shape[:2], h), x.dtype), []
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            a = state @ u
            gates = _sigmoid(x[t, :, :2 * h] + a[:, :2 * h])
            z, r = gates[:, :h], gates[:, h:]
            new = np.tanh(x[t, :, 2 * h:] + r * a[:, 2 * h:])
            step = (1 - z) * mask[t][:, None]
            if keep:
                saved.append((t, state, z, r, a[:, 2 * h:], new))
            state = state + step * (new - state)
            out[t] = state
        return out, saved

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        look = np.where(mask > 0, states @ self.p["look"], -1e9)
        weight = np.exp(look - look.max(axis=0))
        weight = weight / weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        return weight, pooled, pooled @ self.p["out"] + self.p["bias"]

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Window logits from both directions' gate inputs (time, window, 6 * HIDDEN)."""
        h = 3 * HIDDEN
        states = np.concatenate([self._run(x[:, :, :h], mask, "f")[0],
                                 self._run(x[:, :, h:], mask, "b")[0]], axis=2)
        return self._pool(states, mask)[2]

    def gate_inputs(self, embedded: np.ndarray) -> np.ndarray:
        return np.concatenate([embedded @ self.p[f"W{s}"] + self.p[f"b{s}"] for s in "fb"], axis=-1)

    def gradients(self, feats: tuple, index: np.ndarray, mask: np.ndarray,
                  target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss of windows and its gradient; ``index`` (time, window) points into ``feats``."""
        h, p = HIDDEN, self.p
        embedded = self.embed(feats)
        x = self.gate_inputs(embedded)[index]
        runs = [self._run(x[:, :, :3 * h], mask, "f", True), self._run(x[:, :, 3 * h:], mask, "b", True)]
        states = np.concatenate([r[0] for r in runs], axis=2)
        weight, pooled, logit = self._pool(states, mask)
        prob = _sigmoid(logit)
        loss = float(np.mean(np.logaddexp(0, logit) - target * logit))
        d_logit = (prob - target) / len(target)
        g = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * p["out"]
        d_weight = (states * d_pooled).sum(axis=2)
        d_look = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["look"] = np.einsum("tb,tbh->h", d_look, states)
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * p["look"]
        d_x = np.zeros_like(x)
        for k, side in enumerate("fb"):
            u, g_u = p[f"U{side}"], np.zeros_like(p[f"U{side}"])
            d_h = np.zeros_like(runs[k][1][0][1])
            for t, before, z, r, a_new, new in reversed(runs[k][1]):
                d_h = d_h + d_states[t, :, k * h:(k + 1) * h]
                on = mask[t][:, None]
                d_new = d_h * (1 - z) * on * (1 - new * new)
                d_z = d_h * (before - new) * on * z * (1 - z)
                d_r = d_new * a_new * r * (1 - r)
                d_a = np.concatenate([d_z, d_r, d_new * r], axis=1)
                d_x[t, :, 3 * h * k:3 * h * (k + 1)] = np.concatenate([d_z, d_r, d_new], axis=1)
                g_u += before.T @ d_a
                d_h = d_h * (1 - (1 - z) * on) + d_a @ u.T
            g[f"U{side}"] = g_u
        d_gate = np.zeros((len(embedded), 6 * h), x.dtype)
        np.add.at(d_gate, index.ravel(), d_x.reshape(-1, 6 * h))
        d_embedded = np.zeros_like(embedded)
        for k, side in enumerate("fb"):
            part = d_gate[:, 3 * h * k:3 * h * (k + 1)]
            g[f"W{side}"], g[f"b{side}"] = embedded.T @ part, part.sum(axis=0)
            d_embedded += part @ p[f"W{side}"].T
        word, grams, starts = feats
        counts = np.diff(np.append(starts, len(grams)))
        g["word"], g["chars"] = np.zeros_like(p["word"]), np.zeros_like(p["chars"])
        np.add.at(g["word"], word, d_embedded)
        np.add.at(g["chars"], grams, np.repeat(d_embedded / counts[:, None], counts, axis=0))
        return loss, g

    def _word_ids(self, words: list[bytes]) -> list[int]:
        fresh = [w for w in dict.fromkeys(words) if w not in self._ids]
        if fresh:
            known, need = len(self._ids), len(self._ids) + len(fresh)
            if need > len(self._inputs):
                grown = np.empty((max(2 * need, 4096), self._inputs.shape[1]), self._inputs.dtype)
                grown[:known] = self._inputs[:known]
                self._inputs = grown
            self._inputs[known:need] = self.gate_inputs(self.embed(self.features(fresh)))
            self._ids.update(zip(fresh, range(known, need), strict=True))
        return list(map(self._ids.__getitem__, words))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The highest window probability of each text; without words, that of the bias alone."""
        best = np.full(len(texts), -np.inf)
        owner, lanes = [], []

        def flush() -> None:
            if lanes:
                length = np.array([len(lane) for lane in lanes])
                index = np.zeros((WINDOW, len(lanes)), np.int64)
                for k, lane in enumerate(lanes):
                    index[:len(lane), k] = lane
                mask = (np.arange(WINDOW)[:, None] < length).astype(self._inputs.dtype)
                np.maximum.at(best, owner, self.logits(self._inputs[index], mask))
                owner.clear()
                lanes.clear()

        for k, text in enumerate(texts):
            words = text_words(text)
            if len(self._ids) > CACHED_WORDS:
                flush()
                self._ids, self._inputs = {}, self._inputs[:0]
            for first in range(0, len(words), STRIDE * 1024):
                ids = self._word_ids(words[first:first + STRIDE * 1024 + WINDOW - STRIDE])
                for start in window_starts(len(ids)):
                    owner.append(k)
                    lanes.append(ids[start:start + WINDOW])
                if len(lanes) >= 2048:
                    flush()
        flush()
        return _sigmoid(np.where(np.isfinite(best), best, self.p["bias"][0]))


def _batch(lanes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word ids of some windows, the windows as positions in them, and their mask."""
    length = np.array([len(lane) for lane in lanes])
    mask = np.arange(WINDOW) < length[:, None]
    used, place = np.unique(np.concatenate(lanes), return_inverse=True)
    index = np.zeros(mask.shape, np.int64)
    index[mask] = place
    return used, index.T, mask.T.astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, steps: int = 350, texts_a_step: tuple[int, int] = (24, 12),
          windows_a_text: int = 8, seed: int = 7) -> AttentionGru:
    """Fit the network with Adam; in each step a text learns through its most toxic window.

    A step looks at up to ``windows_a_text`` random windows of each of its clean and
    toxic texts (``texts_a_step``).
    """
    model, rng = AttentionGru(seed), np.random.default_rng(seed)
    words = [text_words(t) for t in texts]
    usable = np.array([len(w) > 0 for w in words], bool)
    classes = [(c, n) for y, n in enumerate(texts_a_step) if len(c := np.flatnonzero(usable & (toxic == y)))]
    if not classes:
        return model
    ids = {w: k for k, w in enumerate(dict.fromkeys(w for text in words for w in text))}
    docs = [np.fromiter(map(ids.__getitem__, text), np.int64, len(text)) for text in words]
    buckets, grams, starts = model.features(list(ids))
    ends = np.append(starts[1:], len(grams))

    def feats(used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = ends[used] - starts[used]
        first = np.cumsum(size) - size
        return buckets[used], grams[np.arange(size.sum()) + np.repeat(starts[used] - first, size)], first

    mean = {k: np.zeros_like(v) for k, v in model.p.items()}
    square = {k: np.zeros_like(v) for k, v in model.p.items()}
    for step in range(1, steps + 1):
        picked = np.concatenate([rng.choice(c, n) for c, n in classes])
        lanes, owner = [], []
        for k, doc in enumerate(picked):
            places = np.array(window_starts(len(docs[doc])))
            for s in rng.permutation(places)[:windows_a_text]:
                lanes.append(docs[doc][s:s + WINDOW])
                owner.append(k)
        used, index, mask = _batch(lanes)
        logit = model.logits(model.gate_inputs(model.embed(feats(used)))[index], mask)
        order = np.lexsort((-logit, owner))
        top = order[np.unique(np.array(owner)[order], return_index=True)[1]]
        used, index, mask = _batch([lanes[k] for k in top])
        _, grads = model.gradients(feats(used), index, mask, toxic[picked].astype(np.float32))
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model.p[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                           / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def held_out(doc_id: str = "doc_id"):
    """Rows whose labels are never learned: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_texts: int = 1500,
                 clean_texts: int = 2500) -> AttentionGru:
    """Learn from a bounded sample of labelled texts outside the held-out third.

    The sample takes up to ``toxic_texts`` and ``clean_texts`` texts in the order of a
    hash of the id.  Rows without text, id or label teach nothing.
    """
    known = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
             .where(~held_out()).withColumn("_order", F.xxhash64("doc_id")))
    sample = None
    for value, most in ((0, clean_texts), (1, toxic_texts)):
        part = known.where(F.col("_toxic") == value).orderBy("_order", "doc_id").limit(most)
        sample = part if sample is None else sample.union(part)
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
            .select("_order", "text", "_toxic").toPandas().sort_values(["_order", "text"]))
    return train(rows["text"].tolist(), rows["_toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: AttentionGru, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up).

    Columns of these names are replaced; null, empty and wordless texts score what the
    network gives without any input.  Every window of a text counts, at any length.
    """
    base = docs.drop("score", "predicted")
    shared = base.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=shared.value.score(batch["text"].tolist()).astype(float))

    schema = base.withColumn("score", F.lit(0.0)).schema
    return base.mapInPandas(run, schema).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
