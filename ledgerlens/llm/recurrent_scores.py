"""Log-likelihood of whole texts under a small gated recurrent language model.

All words of the training texts are counted.  The most frequent ones are dealt into
classes of 64 by rank; the model predicts the next class from its state and then the word within the
class.  All other words fall into classes by length and script, and share their class's probability by
their counts, so that every word has a probability, unseen ones too.

Training reads every training text once, in several steps.  In each step, tasks side by side stream through
their shares with backpropagation cut after a few words, and their weights are averaged before the next step.  The
number of tasks grows with the texts, so each learns from about as many words on any input.

Scoring carries the state from window to window through a whole text, however long.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import flat_text
from ledgerlens.llm.passages import stored

CLASS = 64
HEAD = 63 * CLASS
TAILS = 16
KNOWN = 1 << 16
HIDDEN = 16
#: Texts are read in so many lanes side by side, and weights change after so many words in each.
LANES, WINDOW = 256, 20
#: Times that weights are averaged, and words that one task learns from in between.
STEPS, TRAINER_WORDS = 4, 1_000_000
#: States whose next classes are predicted together when texts are scored.
PIECE = 2048
END = np.uint64(0x5EED << 8)
Weights = dict[str, np.ndarray]


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word after lower-casing A-Z, and one END for each text; the last four bits are its tail class."""
    data, offsets = flat_text.utf8(texts)
    data = flat_text.lower_ascii(data)
    starts, ends, firsts = flat_text.words(data, offsets)
    hashes = flat_text.span_hash(flat_text.running(data), starts, ends)
    wide = np.r_[0, np.cumsum(data > 127)]
    tail = np.minimum((ends - starts) // 3, 7) + 8 * (wide[ends] > wide[starts])
    codes = np.full(len(starts) + len(texts), END)
    codes[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(firsts))] = (
        hashes & ~np.uint64(15) | tail.astype(np.uint64))
    return codes, firsts + np.arange(len(firsts))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def folded() -> tuple[np.ndarray, np.ndarray]:
            words, place = np.unique(np.concatenate([w for w, _ in waiting]), return_inverse=True)
            return words, np.bincount(place, np.concatenate([n for _, n in waiting]), len(words)).astype(np.int64)

        for part in flat_text.slices(batches):
            waiting.append(np.unique(word_codes(part.column("text"))[0], return_counts=True))
            if sum(len(w) for w, _ in waiting) > 1_000_000:
                waiting = [folded()]
                if len(waiting[0][0]) > 500_000:
                    yield from _rows(*waiting.pop())
        if waiting:
            yield from _rows(*folded())

    return documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rows(words: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(words), 50_000):
        yield pa.record_batch([pa.array(words[i:i + 50_000].view(np.int64)), pa.array(counts[i:i + 50_000])], ["word", "n"])


class Vocabulary:
    """The most frequent words, sorted by code, with their counts and their places in the model."""

    def __init__(self, frequent: list[tuple[int, int]]) -> None:
        words = np.array([w for w, _ in frequent], np.int64).view(np.uint64)
        order = np.argsort(words)
        self.words, self.counts = words[order], np.array([n for _, n in frequent], np.int64)[order]
        self.symbol = np.where(order < HEAD, order, HEAD + (self.words & np.uint64(15)).astype(np.int64))

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each word, and its count if it is among the frequent ones, else 0."""
        symbols, counts = HEAD + (codes & np.uint64(15)).astype(np.int64), np.zeros(len(codes), np.int64)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
            known = self.words[place] == codes
            symbols[known], counts[known] = self.symbol[place[known]], self.counts[place[known]]
        return symbols, counts


def initial_weights(symbol_counts: np.ndarray, seed: int = 5) -> Weights:
    """Weights with which the model gives every word its share of the training texts, whatever comes before."""
    rng, classes = np.random.default_rng(seed), HEAD // CLASS
    words = np.log(symbol_counts[:HEAD].reshape(classes, CLASS) + 0.5)
    totals = np.r_[(symbol_counts[:HEAD].reshape(classes, CLASS) + 0.5).sum(1), symbol_counts[HEAD:] + 0.5]

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    return {"input": small(HEAD + TAILS + 1, 2 * HIDDEN), "state": small(HIDDEN, 2 * HIDDEN),
            "class": np.zeros((HIDDEN, classes + TAILS), np.float32), "class_bias": np.log(totals).astype(np.float32),
            "word": np.zeros((classes, HIDDEN, CLASS), np.float32), "word_bias": words.astype(np.float32)}


def _step(w: Weights, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New state, gate and candidate after reading one symbol in each lane."""
    a = w["input"][symbols] + h @ w["state"]
    gate, new = 1 / (1 + np.exp(-a[:, :HIDDEN])), np.tanh(a[:, HIDDEN:])
    return h + gate * (new - h), gate, new


def _softmax(logits: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of one place in each row, and what gives all probabilities: exponentials and their sums."""
    # One maximum for all rows is quicker than one for each, and nearly always does.
    top = logits.max(initial=0)
    exps = logits - top
    np.exp(exps, out=exps)
    sums = exps @ np.ones(exps.shape[1], exps.dtype)
    if sums.min(initial=1) < 1e-20:
        top = logits.max(1)
        exps = np.exp(logits - top[:, None])
        sums = exps.sum(1)
    return logits[np.arange(len(logits)), places] - top - np.log(sums), exps, sums


def _of_class(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < HEAD, symbols // CLASS, symbols - HEAD + HEAD // CLASS)


def _by_class(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each class that is predicted word by word."""
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(HEAD // CLASS + 1))
    for c in np.flatnonzero(np.diff(edges)):
        yield int(c), order[edges[c]:edges[c + 1]]


def log_likelihood(w: Weights, h: np.ndarray, symbols: np.ndarray, grads: Weights | None = None
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Natural log-probability of ``symbols`` after states ``h``; with ``grads``, also the loss's slope there."""
    classes = _of_class(symbols)
    slope = np.zeros_like(h)
    if grads is None:  # piece by piece, so that a piece stays in the processor's cache
        total = np.concatenate([_softmax(h[i:i + PIECE] @ w["class"] + w["class_bias"], classes[i:i + PIECE])[0]
                                for i in range(0, len(h), PIECE)])
    else:
        total, d, sums = _softmax(h @ w["class"] + w["class_bias"], classes)
        d /= sums[:, None]
        d[np.arange(len(d)), classes] -= 1
        grads["class"], grads["class_bias"] = h.T @ d, d.sum(0)
        slope = d @ w["class"].T
        grads["word"], grads["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
    for c, at in _by_class(classes):
        state, word = h[at], symbols[at] % CLASS
        logs, d, sums = _softmax(state @ w["word"][c] + w["word_bias"][c], word)
        total[at] += logs
        if grads is not None:
            d /= sums[:, None]
            d[np.arange(len(at)), word] -= 1
            grads["word"][c], grads["word_bias"][c] = state.T @ d, d.sum(0)
            slope[at] += d @ w["word"][c].T
    return total, slope


def train(w: Weights, moments: Weights, stream: np.ndarray, rate: float = 0.2) -> None:
    """One pass of truncated backpropagation over a stream of texts' symbols, each text ended by symbol -1."""
    length = -(-len(stream) // LANES)
    filled = np.r_[-1, stream, np.full(length * LANES - len(stream), -1)]
    reads, goals = filled[:-1].reshape(LANES, length), filled[1:].reshape(LANES, length)
    inside = (np.arange(length * LANES) < len(stream)).reshape(LANES, length)
    h = np.zeros((LANES, HIDDEN), np.float32)
    for at in range(0, length, WINDOW):
        read, kept = reads[:, at:at + WINDOW], []
        for t in range(read.shape[1]):
            before = np.where(read[:, t, None] < 0, np.float32(0), h)  # a new text starts from rest
            h, gate, new = _step(w, read[:, t], before)
            kept.append((before, gate, new, h))
        states, grads = np.concatenate([k[3] for k in kept]), {}
        goal, real = goals[:, at:at + WINDOW].T.ravel(), inside[:, at:at + WINDOW].T.ravel()
        goal, slope = np.where(goal < 0, w["end"][0], goal).astype(np.int64), np.zeros_like(states)
        slope[real] = log_likelihood(w, states[real], goal[real], grads)[1]
        slope, back = slope.reshape(-1, LANES, HIDDEN), np.zeros_like(h)
        grads["state"], inputs = np.zeros_like(w["state"]), []
        for t in range(len(kept) - 1, -1, -1):
            before, gate, new, _ = kept[t]
            d = slope[t] + back
            inner = np.concatenate([d * (new - before) * gate * (1 - gate), d * gate * (1 - new * new)], 1)
            grads["state"] += before.T @ inner
            back = np.where(read[:, t, None] < 0, np.float32(0), d * (1 - gate) + inner @ w["state"].T)
            inputs.append(inner)
        symbols = np.where(read < 0, len(w["input"]) - 1, read).T[::-1].ravel()
        order = np.argsort(symbols, kind="stable")
        used, begins = np.unique(symbols[order], return_index=True)
        sums = np.add.reduceat(np.concatenate(inputs)[order], begins)
        for name, at_rows, g in [("input", used, sums), *((k, slice(None), g) for k, g in grads.items())]:
            g = g / LANES
            moments[name][at_rows] += g * g
            w[name][at_rows] -= (rate * g / np.sqrt(moments[name][at_rows] + 1e-6)).astype(np.float32)


def average(sets: Iterable[dict], like: Weights) -> dict:
    """One set of weights for several, each counted by the words it has ``seen``; weights are bytes, as in ``like``."""
    seen, sums = 0, {k: np.zeros(v.size) for k, v in like.items()}
    for one in sets:
        seen += one["seen"]
        for k, v in like.items():
            sums[k] += np.frombuffer(one[k], v.dtype) * float(one["seen"])
    return {"seen": seen} | {k: (sums[k] / max(seen, 1)).astype(v.dtype).tobytes() for k, v in like.items()}


def fit(documents: DataFrame, vocabulary: Vocabulary, weights: Weights, trainers: int) -> Weights:
    """Train copies of ``weights`` in ``trainers`` tasks and average them by the words that each has seen.

    Texts are dealt out evenly, without a key.  Tasks average groups of copies, and then groups of averages, until so few
    are left that they can meet in the driver.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        w = {k: v.copy() for k, v in start.items()}
        moments, seen, waiting = {k: np.zeros_like(v) for k, v in w.items()}, 0, []

        def learn() -> int:
            stream = np.concatenate(waiting)
            train(w, moments, stream)
            waiting.clear()
            return len(stream)

        for part in flat_text.slices(batches):
            codes, firsts = word_codes(part.column("text"))
            symbols = known.look_up(codes)[0]
            symbols[firsts[1:] - 1] = -1
            waiting.append(symbols)
            if sum(map(len, waiting)) > 500_000:
                seen += learn()
        if waiting:
            seen += learn()
        yield pa.record_batch([pa.array([seen]), *[pa.array([w[k].tobytes()]) for k in names]], ["seen", *names])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = average((row for batch in batches for row in batch.to_pylist()), shared.value[1])
        yield pa.record_batch([pa.array([one[k]]) for k in ["seen", *names]], ["seen", *names])

    names = sorted(weights)
    schema = "seen long, " + ", ".join(f"`{k}` binary" for k in names)
    copies = documents.select("text").repartition(trainers).mapInArrow(run, schema)
    while trainers > 8:
        trainers = math.isqrt(trainers)
        copies = copies.repartition(trainers).mapInArrow(merge, schema)
    merged = average((r.asDict() for r in copies.collect()), weights)
    if not merged["seen"]:
        return weights
    return {k: np.frombuffer(merged[k], v.dtype).reshape(v.shape) for k, v in weights.items()}


def score_texts(w: Weights, symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text's symbols, all texts side by side, the longest first."""
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], firsts[:-1][order]
    out, h = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32)
    last = np.full(len(order), len(w["input"]) - 1)  # the symbol for a text's beginning
    for at in range(0, int(lengths[0]) if len(order) else 0, WINDOW):
        states, goals, lanes = [], [], []
        for t in range(at, at + WINDOW):
            n = int(np.searchsorted(-lengths, -t))  # texts longer than t
            if not n:
                break
            h = _step(w, last[:n], h[:n])[0]
            last = symbols[starts[:n] + t]
            states.append(h)
            goals.append(last)
            lanes.append(np.arange(n))
        logs, _ = log_likelihood(w, np.concatenate(states), np.concatenate(goals))
        out += np.bincount(np.concatenate(lanes), logs, len(order))
    back = np.empty(len(order))
    back[order] = out
    return back


def score_likelihood(documents: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``documents`` (doc_id, text).

    Counts and recurrent weights are learnt from all rows for which ``training`` holds.  ``base_score`` is the log10 probability by smoothed counts alone.  Every text has one token more than words, its end; null texts are empty.  Without any training text all
    words are equally unknown.
    """
    texts = documents.select("doc_id", "text")
    learnt = texts.where(F.coalesce(training, F.lit(False)))
    counts = stored(count_words(learnt), "word-counts")
    frequent = [(r["word"], r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(KNOWN).collect()]
    vocabulary, head = Vocabulary(frequent), [w for w, _ in frequent[:HEAD]]
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tails = np.zeros((TAILS, 2), np.int64)
    for r in counts.groupBy(F.col("word").bitwiseAND(F.lit(15)).alias("tail")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        tails[r["tail"]] = r["n"], r["v"]
    for w, n in frequent[:HEAD]:
        tails[w & 15] -= n, 1
    symbol_counts = np.r_[[n for _, n in frequent[:HEAD]], np.zeros(HEAD - len(head)), tails[:, 0]].astype(np.float64)
    weights = initial_weights(symbol_counts)
    end = vocabulary.look_up(np.array([END]))[0]
    weights["end"] = end.astype(np.float32)
    step = F.pmod(F.xxhash64("doc_id", "text"), F.lit(STEPS))
    for i in range(STEPS if words else 0):
        weights = fit(learnt.where(step == i), vocabulary, weights, -(-words // (STEPS * TRAINER_WORDS)))
    weights["end"] = end.astype(np.float32)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, weights, tails))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, w, sizes = shared.value
        divisor = np.log10(sizes[:, 0] + 0.5 * (sizes[:, 1] + 1))
        waiting: list[tuple] = []

        def scored() -> pa.RecordBatch:
            symbols, lengths = np.concatenate([x[1] for x in waiting]), np.concatenate([x[2] for x in waiting])
            logs = score_texts(w, symbols, np.r_[0, np.cumsum(lengths)]) / math.log(10)
            own = np.concatenate([x[3] for x in waiting])
            columns = [pa.concat_arrays([x[0] for x in waiting]), pa.array(lengths),
                       *[pa.array(np.concatenate([x[i] for x in waiting])) for i in (4, 5)], pa.array(logs + own),
                       pa.concat_arrays([x[6] for x in waiting])]
            waiting.clear()
            return pa.record_batch(columns, names)

        for part in flat_text.slices(batches):
            codes, firsts = word_codes(part.column("text"))
            symbols, n = known.look_up(codes)
            text, tail = np.repeat(np.arange(part.num_rows), np.diff(firsts)), symbols >= HEAD
            logs = np.where(n > 0, np.log10(n + 0.5), 0)
            own = np.where(tail, logs - divisor[np.where(tail, symbols - HEAD, 0)], 0)
            rare = np.flatnonzero(n == 0)
            offsets = np.searchsorted(rare, firsts).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[rare].view(np.int64)))
            size = part.num_rows
            waiting.append((part.column("doc_id"), symbols.astype(np.int32), np.diff(firsts), np.bincount(text, own, size),
                            np.bincount(text, n > 0, size).astype(np.int64), np.bincount(text, logs, size), lists))
            if sum(len(x[1]) for x in waiting) > 2_000_000:
                yield scored()
        if waiting:
            yield scored()

    names = ["doc_id", "n_tokens", "n_known", "logs", "score", "rare"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, logs double, score double, "
                                        "rare array<long>").withColumn("row", F.monotonically_increasing_id()), "scored")
    # Words beyond the broadcast table meet their counts in a join; none of them is frequent, so no key is hot.
    looked = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
              .agg(F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_logs")))
    more, size = F.coalesce("_logs", F.lit(0.0)), math.log10(words + 0.5 * (distinct + 1))
    return rows.drop("rare").join(looked, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(words).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * size).alias("base_score"), (F.col("score") + more).alias("score"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learnt from four fifths of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_likelihood(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
