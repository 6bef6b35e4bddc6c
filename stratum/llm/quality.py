"""Document quality from a byte-level convolutional network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.labelled import labelled_sample

BLOCK = 128  #: bytes; two neighbouring blocks make a chunk, so chunks overlap by half
WIDTH = 4  #: bytes that a filter sees
FILTERS = 16
HIDDEN = 16
EPOCHS = 10
BATCH = 32
STEP = 0.01


@dataclass
class ByteConvNet:
    """Filters over bytes, max-pooled per chunk; a hidden layer scores the chunks, their mean the document."""

    filters: np.ndarray  #: (WIDTH, 256, FILTERS): what a byte at each place adds to each filter
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, positive_share: float, seed: int = 7) -> "ByteConvNet":
        rng = np.random.default_rng(seed)
        share = min(max(positive_share, 0.01), 0.99)
        return cls(
            rng.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
            rng.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
            np.zeros(HIDDEN, np.float32),
            np.zeros(HIDDEN, np.float32),
            np.array([np.log(share / (1 - share))], np.float32),
        )

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def responses(self, text: bytes) -> np.ndarray:
        """Filter responses in blocks (blocks, BLOCK, FILTERS); zero bytes fill up the last one."""
        n = max(1, -(-len(text) // BLOCK)) * BLOCK
        octets = np.frombuffer(text.ljust(n + WIDTH - 1, b"\0"), np.uint8)
        total = self.filters[0].take(octets[:n], axis=0)
        for i in range(1, WIDTH):
            total += self.filters[i].take(octets[i : i + n], axis=0)
        return total.reshape(-1, BLOCK, FILTERS)

    def chunks(self, peaks: np.ndarray) -> np.ndarray:
        return np.maximum(peaks[:-1], peaks[1:]) if len(peaks) > 1 else peaks

    def score(self, text: bytes) -> float:
        """Probability of the positive class, over all chunks of the text; memory stays bounded for long ones."""
        span = BLOCK * 2048
        peaks = np.concatenate(
            [self.responses(text[i : i + span + WIDTH - 1])[: span // BLOCK].max(axis=1) for i in range(0, max(1, len(text)), span)]
        )
        hidden = np.maximum(self.chunks(peaks) @ self.hidden + self.hidden_bias, 0)
        return float(1 / (1 + np.exp(-np.clip((hidden @ self.out).mean() + self.out_bias[0], -30, 30))))

    def gradients(self, text: bytes, label: int) -> list[np.ndarray]:
        """Gradients of the log loss of one document, in the order of ``parts``."""
        responses = self.responses(text)
        where = responses.argmax(axis=1)
        peaks = np.take_along_axis(responses, where[:, None], 1)[:, 0]
        place = where + np.arange(len(where))[:, None] * BLOCK
        if len(peaks) > 1:
            place = np.where(peaks[:-1] >= peaks[1:], place[:-1], place[1:])
        pooled = self.chunks(peaks)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        logit = (hidden @ self.out).mean() + self.out_bias[0]
        error = np.float32(1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label)
        back = (hidden > 0) * self.out * (error / len(pooled))
        to_pool = back @ self.hidden.T
        octets = np.frombuffer(text.ljust(len(responses) * BLOCK + WIDTH - 1, b"\0"), np.uint8)
        filters = np.zeros_like(self.filters)
        for i in range(WIDTH):
            cell = octets[place + i].astype(np.int64) * FILTERS + np.arange(FILTERS)
            filters[i] = np.bincount(cell.ravel(), to_pool.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        return [filters, pooled.T @ back, back.sum(axis=0), hidden.mean(axis=0) * error, np.array([error])]


def fit_quality(sample: pd.DataFrame, seed: int = 7) -> ByteConvNet:
    """Fit a network to rows ``text`` (bytes), ``label`` (0 or 1) by Adam. Without both labels it stays constant."""
    labels = sample["label"].to_numpy(int)
    net = ByteConvNet.fresh(labels.mean() if len(labels) else 0.5, seed)
    if len(set(labels)) < 2:
        return net
    rng, texts = np.random.default_rng(seed), sample["text"].tolist()
    net.out[:] = rng.normal(0, 0.3, HIDDEN)
    means, squares = ([np.zeros_like(p) for p in net.parts()] for _ in range(2))
    step, steps = 0, EPOCHS * -(-len(texts) // BATCH)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            step += 1
            batch = [net.gradients(texts[k], labels[k]) for k in order[i : i + BATCH]]
            rate = STEP * (1 - step / (steps + 1))
            for part, mean, square, *grads in zip(net.parts(), means, squares, *batch):
                grad = sum(grads) / len(grads)
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                part -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return net


def quality_score(net: ByteConvNet, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(net.score)

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 32_768) -> ByteConvNet:
    """Fit to ``labels.quality`` on at most ``max_rows`` texts of up to ``max_bytes`` bytes.

    Rows with crc32(doc_id) mod 5 = 0 are held out: they never take part in the fit.
    """
    learn = labels.where(~held_out(F.col("doc_id")))
    return fit_quality(labelled_sample(docs, learn, F.col("quality"), max_rows, max_bytes))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; only its text decides the score.

    ``predicted`` is 1 from ``threshold`` on. Null and empty texts have a score too; a null id counts as
    not held out. Repeated rows are scored alike, and other columns are ignored.
    """
    net = fit_on_labels(docs, labels)
    return docs.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        quality_score(net, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, unchanged."""
    return docs.where(quality_score(fit_on_labels(docs, labels), F.col("text")) >= threshold)
