"""Languages of texts by character models with interpolated Kneser-Ney smoothing.

One model per language gives each letter's probability after the letters before
it. All languages share sorted arrays of n-gram hashes, so a text's n-grams are
looked up once for all of them. The language with the lowest cross-entropy per
character wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.llm.word_hashes import mix, text_slices

ORDER = 4
DISCOUNT = 0.75
TRAINING_DOCUMENTS = 400  # per language, about
CHECKED_SHARE = 5  # one in so many training documents sets the calibration instead
ACCEPTED_SHARE = 0.999
NO_LANGUAGE = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' characters in lower case, with other characters than letters as
    spaces and a space before each text; and where each text starts."""
    lower = [" " + text.lower() for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32)
    return np.where(_letters()[codes], codes, 32).astype(np.uint64), np.cumsum([0, *map(len, lower)])


def _grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """The hash of the ``order`` symbols that end at each place; before the start are spaces."""
    hashes = np.zeros(len(symbols), np.uint64)
    for back in range(order - 1, -1, -1):
        earlier = np.full(len(symbols), 32, np.uint64)
        earlier[back:] = symbols[: len(symbols) - back]
        hashes = (hashes + earlier + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return mix(hashes)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The places of ``wanted`` in the sorted ``keys``, or len(keys)."""
    at = np.searchsorted(keys, wanted)
    return np.where(keys[np.minimum(at, len(keys) - 1)] == wanted, at, len(keys)) if len(keys) else np.zeros(len(wanted), np.int64)


@dataclass
class LanguageModels:
    """Per order, sorted hashes of n-grams with each language's log-probability of
    the last letter, and sorted hashes of contexts with the log-weight of the
    shorter n-gram where the longer one was never seen."""

    languages: list[str]
    keys: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    floor: float
    temperature: float = 1.0
    limits: np.ndarray | None = None

    def _log_probabilities(self, symbols: np.ndarray, places: np.ndarray, order: int, hashes: dict[int, np.ndarray]) -> np.ndarray:
        if not order:
            return np.full((len(places), len(self.languages)), self.floor, np.float32)
        if order not in hashes:
            hashes[order] = _grams(symbols, order)
        at = _find(self.keys[order - 1], hashes[order][places])
        found = self.scores[order - 1][at]
        if len(unseen := np.flatnonzero(at == len(self.keys[order - 1]))):
            lower = self._log_probabilities(symbols, places[unseen], order - 1, hashes)
            if order - 1 and order - 1 not in hashes:
                hashes[order - 1] = _grams(symbols, order - 1)
            before = np.maximum(places[unseen] - 1, 0)
            context = _find(self.contexts[order - 1], hashes[order - 1][before]) if order > 1 else np.zeros(len(unseen), np.int64)
            found[unseen] = lower + self.weights[order - 1][context]
        return found

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Nats per character of each text in each language."""
        symbols, starts = _symbols(texts)
        scores = self._log_probabilities(symbols, np.arange(len(symbols)), ORDER, {})
        return -np.add.reduceat(scores, starts[:-1], dtype=np.float64) / np.diff(starts)[:, None]


def fit(texts: dict[str, list[str]]) -> LanguageModels:
    """Models of the texts of each language, uncalibrated."""
    languages = sorted(texts)
    joined = {lang: _symbols(texts[lang] or [""])[0] for lang in languages}
    alphabet = len(np.unique(np.concatenate(list(joined.values()))))
    made = LanguageModels(languages, [], [], [], [], floor=-float(np.log(alphabet + 1)))
    hashes = {lang: [_grams(symbols, order) for order in range(1, ORDER + 1)] for lang, symbols in joined.items()}
    for order in range(1, ORDER + 1):
        keys, first = np.unique(np.concatenate([hashes[lang][order - 1] for lang in languages]), return_index=True)
        sources = np.concatenate([np.arange(len(joined[lang])) for lang in languages])[first]
        owner = np.repeat(np.arange(len(languages)), [len(joined[lang]) for lang in languages])[first]
        context, lower = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint64)
        for number, lang in enumerate(languages):  # each n-gram's context and ending, from a place where it occurs
            own = owner == number
            if order > 1:
                context[own] = hashes[lang][order - 2][np.maximum(sources[own] - 1, 0)]
                lower[own] = hashes[lang][order - 2][sources[own]]
        contexts, of = np.unique(context, return_inverse=True)
        scores = np.zeros((len(keys) + 1, len(languages)), np.float32)
        weights = np.zeros((len(contexts) + 1, len(languages)), np.float32)
        for number, lang in enumerate(languages):
            counts = np.zeros(len(keys))
            if order == ORDER:
                seen, n = np.unique(hashes[lang][order - 1], return_counts=True)
            else:  # how many different letters come before, not how often it occurs
                longer, at = np.unique(hashes[lang][order], return_index=True)
                seen, n = np.unique(hashes[lang][order - 1][at], return_counts=True)
            counts[np.searchsorted(keys, seen)] = n
            totals = np.bincount(of, counts, len(contexts))
            kinds = np.bincount(of, counts > 0, len(contexts))
            weight = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
            below = np.exp(made.scores[-1][_find(made.keys[-1], lower), number]) if order > 1 else np.full(len(keys), np.exp(made.floor))
            chance = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[of], 1) + weight[of] * below
            scores[:-1, number] = np.log(chance)
            weights[:-1, number] = np.log(weight)
        made.keys.append(keys)
        made.scores.append(scores)
        made.contexts.append(contexts)
        made.weights.append(weights)
    return made


def calibrate(models: LanguageModels, texts: dict[str, list[str]]) -> None:
    """Set how sure a lead in cross-entropy is, and the highest cross-entropy that a
    text of each language may have, from texts that the models haven't seen."""
    models.limits = np.full(len(models.languages), np.inf)
    costs, truth = [], []
    for number, lang in enumerate(models.languages):
        if texts.get(lang):
            costs.append(models.cross_entropies(texts[lang]))
            truth += [number] * len(texts[lang])
            models.limits[number] = np.quantile(costs[-1][:, number], ACCEPTED_SHARE)
    if costs:
        costs = np.concatenate(costs)
        loss = lambda t: -np.log(np.maximum(_shares(costs, t)[np.arange(len(costs)), truth], 1e-12)).mean()
        models.temperature = min(np.geomspace(0.01, 10, 31), key=loss)


def _shares(costs: np.ndarray, temperature: float) -> np.ndarray:
    power = np.exp((costs.min(axis=1, keepdims=True) - costs) / temperature)
    return power / power.sum(axis=1, keepdims=True)


def train(labelled: DataFrame) -> LanguageModels:
    """Models of the languages in ``labelled`` (text, lang).

    They are fitted to a random sample of about ``TRAINING_DOCUMENTS`` texts per
    language, so the sample is bounded however large the table is. Rows with a null
    text or language don't count.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), "lang").where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {lang: min(1.0, TRAINING_DOCUMENTS / n) for lang, n in counts.items()}, seed=11)
    fitted: dict[str, list[str]] = {lang: [] for lang in counts}
    checked: dict[str, list[str]] = {lang: [] for lang in counts}
    for number, row in enumerate(sample.toLocalIterator()):
        (fitted if number % CHECKED_SHARE else checked)[row["lang"]].append(row["text"])
    usable = {lang: fitted[lang] or checked[lang] for lang in counts if fitted[lang] or checked[lang]}
    if not usable:
        return LanguageModels([], [], [], [], [], floor=0.0)
    models = fit(usable)
    calibrate(models, checked)
    return models


def with_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` (text, ...) with a struct ``language``: lang, score (0 to 1, how sure
    the choice is) and accepted (whether the text looks like that language at all).

    The whole text counts. A text without a letter, or null, has lang ``und`` and
    score 0, and so have all texts if no language was learned. An existing column named
    language is replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts):
        known, found = shared.value, []
        column = pa.array(texts, pa.string())
        for start, end in text_slices(column):
            costs = known.cross_entropies(column[start:end].to_pylist())
            best = costs.argmin(axis=1)
            rows = np.arange(len(best))
            found.append(pd.DataFrame({"lang": np.array(known.languages, object)[best], "score": _shares(costs, known.temperature)[rows, best], "accepted": costs[rows, best] <= known.limits[best]}))
        return pd.concat(found) if found else pd.DataFrame({"lang": [], "score": [], "accepted": []})

    text: Column = F.col("text").cast("string")
    none = F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not models.languages:
        return docs.withColumn("language", none)
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", F.when(readable, predict(F.coalesce(text, F.lit("")))).otherwise(none))
