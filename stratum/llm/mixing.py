"""Mixing a corpus to target domain weights, with soft domain membership of every document."""

from __future__ import annotations

from binascii import crc32
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.labelled import labelled_sample
from stratum.llm.tables import left_join_few, stored

BUCKETS = 1 << 16
STEPS = 100
_WORD_BREAKS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def features(text: bytes) -> np.ndarray:
    """Hash buckets of a text's distinct words."""
    return np.unique(np.fromiter(map(crc32, set(text.lower().translate(_WORD_BREAKS).split())), np.int64) % BUCKETS)


@dataclass
class DomainClassifier:
    """Multinomial logistic regression on word presence."""

    domains: list[str]
    weights: np.ndarray  #: (BUCKETS, domains)
    bias: np.ndarray

    def posteriors(self, text: bytes) -> list[float]:
        logits = self.weights[features(text)].sum(axis=0) + self.bias
        odds = np.exp(logits - logits.max())
        return (odds / odds.sum()).tolist()


def fit_domains(sample: pd.DataFrame, domains: list[str], penalty: float = 1e-3) -> DomainClassifier:
    """Fit to rows ``text`` (bytes), ``label`` (one of ``domains``); a domain without rows gets a small prior."""
    n, d = len(sample), len(domains)
    truth = np.zeros((n, d))
    truth[np.arange(n), [domains.index(x) for x in sample["label"]]] = 1
    model = DomainClassifier(domains, np.zeros((BUCKETS, d)), np.log((truth.sum(axis=0) + 0.5) / (n + 0.5 * d)))
    if not n:
        return model
    words = [features(t) for t in sample["text"]]
    rows, cells = np.repeat(np.arange(n), [len(w) for w in words]), np.concatenate(words)
    seen = np.full((BUCKETS, d), 1e-8)
    for _ in range(STEPS):
        logits = np.stack([np.bincount(rows, model.weights[cells, k], n) for k in range(d)], axis=1) + model.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - truth) / n
        slope = np.stack([np.bincount(cells, error[rows, k], BUCKETS) for k in range(d)], axis=1)
        slope += penalty / n * model.weights
        seen += slope**2
        model.weights -= 0.1 * slope / np.sqrt(seen)
        model.bias -= 0.5 * error.sum(axis=0)
    return model


def domain_membership(model: DomainClassifier, text: Column) -> Column:
    """Struct of a text's ``tokens`` (words between blanks) and its ``posteriors`` in the order of the domains."""

    @F.pandas_udf("tokens bigint, posteriors array<double>")
    def member(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tokens": [len(t.split()) for t in texts], "posteriors": [model.posteriors(t) for t in texts]})

    return member(F.coalesce(text, F.lit("")).cast("binary"))


def fit_rates(members: DataFrame, weights: list[float], max_rate: float, rounds: int = 20, tolerance: float = 1e-4):
    """A function from posteriors to the document's rate in the mix, fitted over all of ``members``.

    Minimises the squared gap between each domain's expected tokens (the sum of rate x tokens x posterior)
    and its target by projected gradient steps on the rates, which stay between 0 and ``max_rate``. Each
    round is one aggregate over the cluster that returns one number per domain. Rates start at 1 and take
    the same steps wherever posteriors are the same, so the steps taken are all the state there is.

    The targets share out the largest total for which the domain with the largest weight needs no repeats.
    """
    d = range(len(weights))
    p = [F.element_at("posteriors", k + 1) for k in d]
    shares = np.array(weights, float) / sum(weights)
    sums = members.agg(
        *[F.sum(F.col("tokens") * p[k]) for k in d],
        *[F.sum(F.col("tokens") * p[a] * p[b]) for a in d for b in d],
    ).first()
    sums = np.array([float(x or 0) for x in sums])
    supply, scale = sums[: len(d)], np.linalg.pinv(sums[len(d) :].reshape(len(d), len(d)))
    main = int(shares.argmax())
    target = shares * supply[main] / shares[main]
    steps: list[list[float]] = []

    def rate(posteriors: list[Column]) -> Column:
        value = F.lit(1.0)
        for step in steps:
            move = sum((x * float(s) for x, s in zip(posteriors, step)), F.lit(0.0))
            value = F.greatest(F.lit(0.0), F.least(F.lit(float(max_rate)), value - move))
        return value

    for _ in range(rounds):
        now = members.agg(*[F.sum(F.col("tokens") * p[k] * rate(p)) for k in d]).first() if steps else supply
        step = scale @ (np.array([float(x or 0) for x in now]) - target)
        if abs(step).max() < tolerance:
            break
        steps.append(step.tolist())
    return rate


def mixing_rates(
    docs: DataFrame, labels: DataFrame, domain: str, weights: dict[str, float], max_rate: float = 4.0, max_rows: int = 4000
) -> DataFrame:
    """``doc_id, tokens, posteriors, rate, copies`` of every document: how often it enters the mix.

    ``domain`` is a SQL expression over ``labels`` that names a document's domain, a key of ``weights`` (target
    shares of tokens); the classifier learns from at most ``max_rows`` such texts. ``copies`` rounds the rate
    up or down by a draw from the hash of id and text, so it is right on average and the same in every run.
    Null and empty texts have no tokens; they take the rate of their posteriors. Repeated rows are rated alike.
    """
    rated = _rated(docs, labels, domain, weights, max_rate, max_rows)
    names = F.array(*map(F.lit, weights))
    return rated.select("doc_id", "tokens", F.map_from_arrays(names, "posteriors").alias("posteriors"), "rate", "copies")


def mix(
    docs: DataFrame, labels: DataFrame, domain: str, weights: dict[str, float], max_rate: float = 1.0, max_rows: int = 4000
) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixing_rates`` says; at ``max_rate`` 1 none is repeated."""
    rated = _rated(docs, labels, domain, weights, max_rate, max_rows)
    changed = stored(rated.where("copies <> 1").select("_row", F.col("copies").alias("_copies")).distinct(), "mixing-changes")
    rows = left_join_few(docs.withColumn("_row", _row()), changed, ["_row"])
    times = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("_copies").cast("int")))).alias("_time")
    repeated = rows.where("_copies > 0").select(*docs.columns, times).drop("_time")
    return rows.where("_copies is null").select(docs.columns).union(repeated)


def _rated(docs, labels, domain, weights, max_rate, max_rows) -> DataFrame:
    known = F.when(F.expr(domain).isin(*weights), F.expr(domain))
    sample = labelled_sample(docs, labels, known, max_rows, 65_536)
    member = domain_membership(fit_domains(sample, list(weights)), F.col("text"))
    members = stored(docs.select("doc_id", _row().alias("_row"), member.alias("m")).select("doc_id", "_row", "m.*"), "members")
    rate = fit_rates(members, list(weights.values()), max_rate)([F.element_at("posteriors", k + 1) for k in range(len(weights))])
    draw = F.pmod("_row", F.lit(1 << 20)) / float(1 << 20)
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw))


def _row() -> Column:
    return F.xxhash64("doc_id", "text")
