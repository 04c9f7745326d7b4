"""Text quality learnt from trusted good texts and unlabelled ones.

No text has to be labelled as bad.  The unlabelled texts are a mixture of good
and bad ones; once the share of good ones among them is estimated, the loss over
bad texts follows as the loss over all less that over good ones.  That
difference can't be negative for a sound model, so training doesn't push it
below zero, which would only fit noise.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.vocabulary import in_portions

CHARACTERS = ["lower case", "upper case", "other letter", "digit", "space", "line end", "mark of a sentence", "other sign"]
HIDDEN, STEPS, RATE = 8, 400, 0.03
# Chance that the estimated share of good texts is off by more than its margin.
DOUBT = 0.1


@functools.cache
def character_kinds() -> np.ndarray:
    """Place in ``CHARACTERS`` of every code point."""

    def kind(c: str) -> int:
        if c.isalpha():
            return 0 if c.islower() else 1 if c.isupper() else 2
        if c.isdigit():
            return 3
        if c.isspace():
            return 5 if c in "\r\n" else 4
        return 6 if c in ".,;:'\"!?()-" else 7

    return np.array([kind(chr(c)) for c in range(sys.maxunicode + 1)], np.uint8)


def describe(texts: list[str | None]) -> np.ndarray:
    """How each whole text is written, as a row of numbers: characters by kind, word lengths and repetition."""
    table, rows = character_kinds(), []
    for text in texts:
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        words, lines = (text or "").split(), (text or "").splitlines()
        n, different = max(len(words), 1), len(set(words))
        again = sum(map(str.__eq__, words, words[1:]))
        edges = [w for w in words if not w[-1].isalnum()]
        rows.append([
            *np.bincount(table[codes], minlength=len(CHARACTERS)) / max(len(codes), 1),
            np.log1p(len(words)),
            np.log1p(sum(map(len, words)) / n),
            # Long texts repeat more words; the exponent makes them comparable.
            np.log1p(different) / np.log1p(n),
            again / n,
            len(edges) / n,
            np.log1p(len(set(edges))) / np.log1p(n),
            len(set(lines)) / max(len(lines), 1),
            float(not words),
        ])
    return np.array(rows, np.float64).reshape(len(texts), -1)


@dataclass
class QualityModel:
    """A small network over the numbers of :func:`describe`, and the estimated share of good texts."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    good_share: float

    def score(self, described: np.ndarray) -> np.ndarray:
        """How likely each text is good."""
        x = np.clip((described - self.mean) / self.spread, -8, 8)
        return 1 / (1 + np.exp(-forward(self.weights, x)[1]))


def forward(weights: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, inner_bias, outer, outer_bias = weights
    hidden = np.tanh(x @ inner + inner_bias)
    return hidden, np.clip(hidden @ outer + outer_bias, -30, 30)


def minimise_risk(good: np.ndarray, unlabelled: np.ndarray, share: float | None) -> list[np.ndarray]:
    """Weights of least risk, given the share of good texts; without it, those that tell good from unlabelled texts."""
    random, dims = np.random.default_rng(0), good.shape[1]
    weights = [random.normal(0, dims**-0.5, (dims, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    x = np.vstack([good, unlabelled])
    # Weights of the loss of calling a text bad (of good and of unlabelled ones), and of the loss of calling a good one good.
    as_bad = np.concatenate([np.full(len(good), -(share or 0) / len(good)), np.full(len(unlabelled), 1 / len(unlabelled))])
    as_good = np.concatenate([np.full(len(good), (share or 1) / len(good)), np.zeros(len(unlabelled))])
    # Few texts say little, so weights stay small.
    decay = 1 / len(good)
    for step in range(1, STEPS + 1):
        hidden, out = forward(weights, x)
        called_good = 1 / (1 + np.exp(-out))
        slope = as_bad * called_good
        if as_bad @ np.logaddexp(0, out) < 0:
            # The risk over bad texts fell below zero: only climb back.
            slope = -slope
        else:
            slope = slope - as_good * (1 - called_good)
        inner = slope[:, None] * weights[2] * (1 - hidden**2)
        for n, gradient in enumerate([x.T @ inner, inner.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]):
            gradient = gradient + decay * weights[n] * (n % 2 == 0)
            first[n], second[n] = 0.9 * first[n] + 0.1 * gradient, 0.999 * second[n] + 0.001 * gradient**2
            weights[n] = weights[n] - RATE * first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_share(good: list[np.ndarray], unlabelled: list[np.ndarray]) -> float:
    """Share of good texts among the unlabelled ones; each comes in two parts, and no text is in both.

    Above any score there are at least as many unlabelled texts as the good
    ones among them, so each score gives an upper limit.  The one that is
    lowest with its margin of error counts.  Scores come from a model that saw
    the other part.  If a part has no good texts, the share is taken as a half.
    """
    if not all(map(len, good)) or not all(map(len, unlabelled)):
        return 0.5
    limits = []
    for half in (0, 1):
        weights = minimise_risk(good[half], unlabelled[half], None)
        of_good, of_all = (np.sort(forward(weights, x[1 - half])[1]) for x in (good, unlabelled))
        above_good = 1 - np.arange(len(of_good)) / len(of_good)
        above_all = 1 - np.searchsorted(of_all, of_good) / len(of_all)
        margin = sum(np.sqrt(np.log(4 / DOUBT) / 2 / len(s)) for s in (of_good, of_all))
        best = np.argmin((above_all + margin) / above_good)
        limits.append(above_all[best] / above_good[best])
    return float(np.clip(np.mean(limits), 0.01, 0.99))


def learn_quality(
    documents: DataFrame, is_trusted: Column, id_col: str = "doc_id", text_col: str = "text", trusted_texts: int = 10_000, unlabelled_texts: int = 10_000
) -> QualityModel | None:
    """A model of what sets trusted texts apart from the rest of ``documents``.

    It is fitted to at most ``trusted_texts`` rows for which ``is_trusted``
    holds and ``unlabelled_texts`` of all rows, chosen by the hash of their id and
    read whole.  With fewer than four trusted rows there is nothing to learn from,
    and the model is None.
    """
    described = describe_texts(F.col(text_col))
    chance = F.xxhash64(id_col)
    rows = documents.select(id_col, text_col, F.coalesce(is_trusted, F.lit(False)).alias("trusted"))

    def sample(some: DataFrame, most: int) -> list[np.ndarray]:
        # A little more than needed is drawn first, so that few texts are described and sorted.
        share = min(1.0, 1.2 * most / max(some.count(), 1))
        drawn = some.where(F.pmod(chance, F.lit(1_000_000)) < share * 1_000_000).select(chance.alias("chance"), described.alias("described"))
        picked = drawn.orderBy("chance").limit(most).collect()
        return [np.array([r["described"] for r in picked if r["chance"] // 1_000_000 % 2 == half]) for half in (0, 1)]

    good, unlabelled = sample(rows.where("trusted"), trusted_texts), sample(rows, unlabelled_texts)
    if sum(map(len, good)) < 4:
        return None
    everything = np.vstack([x for x in unlabelled if len(x)])
    mean, spread = everything.mean(0), everything.std(0) + 1e-3
    scaled = lambda parts: [np.clip((x.reshape(-1, len(mean)) - mean) / spread, -8, 8) for x in parts]
    good, unlabelled = scaled(good), scaled(unlabelled)
    share = estimate_share(good, unlabelled)
    return QualityModel(mean, spread, minimise_risk(np.vstack(good), np.vstack(unlabelled), share), share)


def describe_texts(text: Column) -> Column:
    """:func:`describe` as a column."""

    @F.arrow_udf("array<double>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row for portion in in_portions(texts) for row in describe(portion)], pa.list_(pa.float64()))

    return described.asNondeterministic()(text)


def score_quality(text: Column, model: QualityModel | None) -> Column:
    """How likely the whole ``text`` is a good one, from 0 to 1.

    A null text counts as an empty one.  Without a model every text gets 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([model.score(describe(portion)) for portion in in_portions(texts)]), pa.float64())

    return score(text)
