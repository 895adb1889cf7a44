"""Identify a text's language as the one whose character model gives it the lowest cross-entropy.

N-grams are counted over all labelled text. A 10% holdout set is first excluded from the counts to
calibrate two things: each language's cross-entropy rejection threshold, and the softmax temperature that
converts code lengths to probabilities. The final models then use all the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from epiweave.concurrency import run_concurrently
from epiweave.llm.arrays import find_first_indices
from epiweave.llm.columns import with_fields
from epiweave.llm.kneser_ney import CharacterModel, EncodedTexts, code_lengths, estimate
from epiweave.llm.texts import map_text_batches, slices, valid_text
from epiweave.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAMS = 8_000_000

_TEMPERATURES = 2.0 ** np.arange(13)
_STEPS_PER_BIT = 50


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and rejection thresholds (bits per character), with a softmax temperature."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    limits: tuple[float, ...]
    temperature: float

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        encoded = EncodedTexts(texts)
        is_scorable = encoded.has_letter & bool(self.models)
        bits = (
            code_lengths(self.models, encoded)
            if self.models
            else np.zeros((len(texts), 1))
        )
        best_idx = np.where(is_scorable, bits.argmin(axis=1), -1)
        entropy = bits.min(axis=1) / np.maximum(encoded.lengths, 1)
        columns = {
            "lang_pred": pa.array(
                np.array([*self.languages, UNDETERMINED], object)[best_idx], pa.string()
            ),
            "score": np.where(
                is_scorable,
                2 ** -_negative_log_probs(bits, self.temperature).min(axis=1),
                0.0,
            ),
            "cross_entropy": pa.array(entropy, mask=~is_scorable),
            "rejected": entropy > np.array([*self.limits, -np.inf])[best_idx],
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits per character, and ``rejected``.

    A text is rejected if its cross-entropy exceeds the predicted language's threshold; it is then likely noise
    or an unknown language. Only ``text`` is read, without truncation, and ties are broken by language name.
    A text that is null or has no letters is ``und``, scores 0 and is rejected, as is every text if the
    identifier has no models. Rows are scored independently, regardless of length or duplicates. Other columns
    are preserved regardless of their names, and empty input produces empty output.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_fields(
        docs,
        map_text_batches(identifier.predict, schema),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def fit_language_identifier(
    labelled: DataFrame, *, false_rejections: float = 0.01, max_ngrams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Train on all rows with a non-null ``text`` and ``lang``, without deduplicating them.

    Args:
        false_rejections: The target false rejection rate per language. A language with too few holdout
            texts to calibrate this rate rejects none.
        max_ngrams: Limits the size of the models, which every task holds in memory. Above this limit, the
            rarest n-grams are pruned with a warning and their probability mass backs off to shorter ones.
    """
    # Split by text hash so that duplicates cannot leak between the training and holdout sets.
    examples = labelled.select(
        col("lang").cast("string").alias("lang"),
        valid_text().alias("text"),
        (pmod(xxhash64("text"), lit(10)) == 0).alias("held_back"),
    ).dropna()
    counts = _ngram_counts(examples)
    train_counts = counts.where("seen > 0").withColumn("count", col("seen"))
    fit_jobs = [partial(estimate, df, max_ngrams) for df in (counts, train_counts)]
    models, calibration_models = run_concurrently(labelled.sparkSession, fit_jobs)
    limits, temperature = _calibrate(
        examples.where("held_back"), calibration_models, false_rejections
    )
    return LanguageIdentifier(
        tuple(models),
        tuple(models.values()),
        tuple(limits.get(lang, np.inf) for lang in models),
        temperature,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "held_back"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group.items())
            )
            for texts in slices(batch["text"].filter(in_group)):
                for ngrams in EncodedTexts(texts).ngrams():
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    keys = {
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(
                        {**keys, "ngram": ngrams.view(np.int64), "count": counts}
                    )


def _ngram_counts(examples: DataFrame) -> DataFrame:
    """Count n-grams per language, both overall (``count``) and in the training split (``seen``)."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, held_back boolean, ngram long, count long"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(
        F.sum("count").alias("count"),
        F.sum(when(col("held_back"), 0).otherwise(col("count"))).alias("seen"),
    )
    return materialize(counts, "ngrams")


def _negative_log_probs(bits: np.ndarray, temperature: float) -> np.ndarray:
    """Return the negative log2 probability of each language for each text, using a temperature-scaled softmax."""
    excess_bits = (bits - bits.min(axis=1, keepdims=True)) / temperature
    return excess_bits + np.log2((2**-excess_bits).sum(axis=1, keepdims=True))


def _calibrate(
    holdout: DataFrame, models: dict[str, CharacterModel], false_rejections: float
) -> tuple[dict[str, float], float]:
    """Return each language's cross-entropy threshold and the temperature that minimizes holdout log loss."""
    languages = pa.array(list(models), pa.string())
    language_models = tuple(models.values())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_labels = find_first_indices(batch["lang"], languages)
            for texts in slices(batch["text"]):
                encoded = EncodedTexts(texts)
                labels = batch_labels[: len(texts)]
                batch_labels = batch_labels[len(texts) :]
                bits, label_idx = code_lengths(language_models, encoded), (
                    np.arange(len(texts)),
                    labels,
                )
                step = np.ceil(
                    bits[label_idx] / np.maximum(encoded.lengths, 1) * _STEPS_PER_BIT
                )
                losses = {
                    f"loss_{n}": _negative_log_probs(bits, temp)[label_idx]
                    for n, temp in enumerate(_TEMPERATURES)
                }
                yield pa.record_batch(
                    {"lang": languages.take(labels), "step": step, **losses}
                ).filter(encoded.has_letter)

    loss_cols = [f"loss_{n}" for n in range(len(_TEMPERATURES))]
    schema = ", ".join(
        ["lang string", *(f"{name} double" for name in ["step", *loss_cols])]
    )
    binned = (
        holdout.where(col("lang").isin(list(models)))
        .mapInArrow(score_batches, schema)
        .groupBy("lang", "step")
    )
    histogram = binned.agg(
        count("*").alias("texts"), *(F.sum(name).alias(name) for name in loss_cols)
    ).toPandas()
    limits = {}
    for lang, bins in histogram.sort_values("step").groupby("lang"):
        quantile_rank = math.ceil((bins["texts"].sum() + 1) * (1 - false_rejections))
        limits[lang] = (
            min(bins["step"][bins["texts"].cumsum() >= quantile_rank], default=np.inf)
            / _STEPS_PER_BIT
        )
    return limits, float(
        _TEMPERATURES[np.argmin(histogram[loss_cols].sum().to_numpy())]
    )
