"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads a window of words, each as a word input and a character
input, in both directions, and pools its states by learned attention. It is
trained in numpy on a bounded sample of labelled documents. Scoring passes over
every overlapping window of a whole text; the most toxic window decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.llm.tables import table
from terrascreen.llm.words import blocks, word_hashes

WINDOW, STRIDE = 32, 16
HIDDEN, INPUTS = 8, 3
WORD_BITS, CHAR_BITS = 18, 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Evidence:
    """How much more often hashed words and character trigrams occur in toxic documents, as log odds."""

    def __init__(self, texts: list[str | None], toxic: np.ndarray, prior: float = 8.0):
        self.words, self.chars = np.zeros(1 << WORD_BITS, np.float32), np.zeros(1 << CHAR_BITS, np.float32)
        counts = [np.zeros((2, len(t))) for t in (self.words, self.chars)]
        for a, b in blocks(texts):
            words, chars, first, starts, ends = self._keys(texts[a:b])
            for i in range(b - a):
                label = int(toxic[a + i])
                counts[0][label, np.unique(words[first[i] : first[i + 1]])] += 1
                if first[i] < first[i + 1]:
                    counts[1][label, np.unique(chars[starts[first[i]] : ends[first[i + 1] - 1]])] += 1
        rate = min(max(float(toxic.mean()) if len(toxic) else 0.5, 0.01), 0.99)
        for out, (clean, bad) in zip((self.words, self.chars), counts, strict=True):
            out[:] = np.log((bad + prior * rate) / (clean + prior * (1 - rate))) - np.log(rate / (1 - rate))

    @staticmethod
    def _keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        hashes, first, raw, starts, ends = word_hashes(texts)
        c = np.concatenate((raw, [10, 10])).astype(np.uint32)
        chars = (c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - CHAR_BITS)
        return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), chars, first, starts, ends

    def inputs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """A row of inputs for each word, and the first word of each text."""
        words, chars, first, starts, ends = self._keys(texts)
        sums = np.concatenate(([0.0], np.cumsum(self.chars[chars], dtype=np.float64)))
        spelling = (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)
        return np.stack([self.words[words], spelling, np.ones(len(words))], 1).astype(np.float32), first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every overlapping window, and the text it is from. Each text has one at least."""
    n = np.diff(first)
    each = np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(n)), each)
    k = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    return first[:-1][text] + k * STRIDE, text


def gather(x: np.ndarray, first: np.ndarray, start: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Inputs by position and window; what is past a text's end is zero."""
    place = start[None, :] + np.arange(WINDOW)[:, None]
    padded = np.concatenate((x, np.zeros((1, INPUTS), np.float32)))
    return padded[np.where(place < first[text + 1][None, :], place, len(x))]


class Network:
    """Two gated recurrent layers, one per direction, and attention over their states."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        self.p = {f"{k}{d}": (r.normal(size=s) * 0.3).astype(np.float32) for d in "fb" for k, s in
                  (("x", (INPUTS, 3 * HIDDEN)), ("h", (HIDDEN, 3 * HIDDEN)))}
        self.p |= {"attend": (r.normal(size=2 * HIDDEN) * 0.3).astype(np.float32),
                   "out": (r.normal(size=2 * HIDDEN) * 0.3).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States of one direction, by position; ``x`` is by position and window."""
        wx, wh, m = self.p["x" + d], self.p["h" + d], HIDDEN
        h, out = np.zeros((x.shape[1], m), np.float32), np.empty((*x.shape[:2], m), np.float32)
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            g, a = x[t] @ wx, h @ wh
            gates = _sigmoid(g[:, : 2 * m] + a[:, : 2 * m])
            reset, stay = gates[:, :m], gates[:, m:]
            new = np.tanh(g[:, 2 * m :] + reset * a[:, 2 * m :])
            if keep is not None:
                keep.append((t, h, reset, stay, new, a[:, 2 * m :]))
            h = out[t] = new + stay * (h - new)
        return out

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        e = states @ self.p["attend"]
        e = np.exp(e - e.max(0))
        weight = e / e.sum(0)
        return weight, np.einsum("tb,tbh->bh", weight, states)

    def logits(self, x: np.ndarray) -> np.ndarray:
        states = np.concatenate((self._run(x, "f"), self._run(x, "b")), 2)
        return self._pool(states)[1] @ self.p["out"] + self.p["bias"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._run(x, d, kept[d]) for d in "fb"], 2)
        weight, pooled = self._pool(states)
        error = (_sigmoid(pooled @ self.p["out"] + self.p["bias"]) - y) / len(y)
        out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        back = error[:, None] * self.p["out"]
        by_place = np.einsum("tbh,bh->tb", states - pooled, back) * weight
        out["attend"] = np.einsum("tb,tbh->h", by_place, states)
        slope = weight[:, :, None] * back + by_place[:, :, None] * self.p["attend"]
        m = HIDDEN
        for d, side in (("f", slice(0, m)), ("b", slice(m, 2 * m))):
            wx, wh = np.zeros_like(self.p["x" + d]), np.zeros_like(self.p["h" + d])
            later = np.zeros((x.shape[1], m), np.float32)
            for t, h, reset, stay, new, an in reversed(kept[d]):
                later = later + slope[t][:, side]
                new_in = later * (1 - stay) * (1 - new * new)
                gate_in = np.concatenate((new_in * an * reset * (1 - reset), later * (h - new) * stay * (1 - stay)), 1)
                wx += x[t].T @ np.concatenate((gate_in, new_in), 1)
                a = np.concatenate((gate_in, new_in * reset), 1)
                wh += h.T @ a
                later = later * stay + a @ self.p["h" + d].T
            out["x" + d], out["h" + d] = wx, wh
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, random: np.random.Generator, rate: float = 0.02) -> None:
        """Adam over batches that hold both labels alike."""
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        sides = [np.flatnonzero(y == label) for label in (0, 1)]
        for step in range(1, steps + 1):
            rows = np.concatenate([random.choice(side, 96) for side in sides])
            for k, g in self.gradients(x[:, rows], y[rows]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


class ToxicityModel:
    """Evidence tables, network and the curve from a text's highest window to a probability."""

    def __init__(self, texts: list[str | None], toxic: np.ndarray, weight: np.ndarray, steps: int = 300, seed: int = 5):
        """``weight``: how many labelled documents each one of the sample stands for."""
        self.network, self.curve = Network(seed), np.array([0.0, 0.0])
        self.evidence = Evidence(texts, toxic)
        rate = float(np.average(toxic, weights=weight)) if len(toxic) else 0.0
        if not 0 < rate < 1:  # one label only: there is nothing to tell apart
            self.curve[1] = -9.0 if rate == 0 else 9.0
            return
        random = np.random.default_rng(seed)
        # Each part is read with evidence from the other parts, or every document would speak for its own label.
        part, folds = np.arange(len(texts)) % 4, []
        for k in range(4):
            mine, rest = np.flatnonzero(part == k), np.flatnonzero(part != k)
            x, first = Evidence([texts[i] for i in rest], toxic[rest]).inputs([texts[i] for i in mine])
            start, text = windows(first)
            folds.append((mine, gather(x, first, start, text), text))
        x = np.concatenate([f[1] for f in folds], 1)
        doc = np.concatenate([f[0][f[2]] for f in folds])
        rank = x[:, :, 0].max(0)
        for turn in range(2):  # a toxic document's most telling window is the one to learn from
            order = np.lexsort((-rank, doc))
            top = order[np.concatenate(([True], doc[order][1:] != doc[order][:-1]))]
            others = np.flatnonzero(toxic[doc] == 0)
            rows = np.concatenate((top, random.choice(others, min(len(others), 2 * len(top)), replace=False)))
            self.network.fit(x[:, rows], toxic[doc[rows]].astype(np.float32), steps // 2, random)
            rank = self._logits(x)
        highest = np.full(len(texts), -np.inf)
        np.maximum.at(highest, doc, rank)
        self._fit_curve(highest, toxic, weight)

    def _logits(self, x: np.ndarray, batch: int = 4096) -> np.ndarray:
        return np.concatenate([self.network.logits(x[:, a : a + batch]) for a in range(0, x.shape[1], batch)])

    def _fit_curve(self, highest: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
        a, w = np.stack((highest, np.ones(len(highest))), 1), weight / weight.sum()
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(a @ self.curve, -30, 30)))
            slope = a.T @ (w * (p - toxic)) + 1e-4 * self.curve
            self.curve -= np.linalg.solve((a * (w * p * (1 - p))[:, None]).T @ a + 1e-4 * np.eye(2), slope)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each whole text is toxic."""
        out = []
        for a, b in blocks(texts):
            x, first = self.evidence.inputs(texts[a:b])
            start, text = windows(first)
            highest = np.full(b - a, -np.inf)
            for i in range(0, len(start), 4096):
                part = slice(i, i + 4096)
                np.maximum.at(highest, text[part], self.network.logits(gather(x, first, start[part], text[part])))
            out.append(1 / (1 + np.exp(-np.clip(highest * self.curve[0] + self.curve[1], -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Fit the model on at most ``per_label`` toxic and as many clean labelled documents, chosen by a hash of their ids.

    Both tables have ``doc_id``; ``labels`` has ``toxic`` 0 or 1, and rows with another value are left out. Where labels
    of a document differ, the higher counts.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 0").orderBy(order, "doc_id").limit(per_label).unionByName(
        known.where("toxic = 1").orderBy(order, "doc_id").limit(per_label))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()  # at most 2 * per_label ids
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    toxic = rows["toxic"].to_numpy(np.int64) if len(rows) else np.zeros(0, np.int64)
    weight = np.array([totals[t] / max(1, min(totals[t], per_label)) for t in toxic.tolist()])
    return ToxicityModel(rows["text"].tolist(), toxic, weight)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``. Null and empty texts get the score of a text without words.

    Repeated rows are each scored; other columns are ignored.
    """
    def scored(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": model.scores(part["text"].tolist())})

    kind = docs.select(F.col(id_col).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        scored, f"doc_id {kind}, score double")


def clean_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns, in one pass without a join."""
    def kept(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(pa.array(model.scores(part.column("text").to_pylist()) < threshold))

    return docs.mapInArrow(kept, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2



def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every one of ``documents``, learnt from ``labels`` outside the held-out quarter."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
