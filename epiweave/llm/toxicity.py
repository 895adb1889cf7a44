"""Grade text toxicity with cumulative-link ordinal regression on hashed terms, stems and bigrams.

A text's score is the sum of the weights of its distinct terms, their stems and its distinct bigrams, minus a length
penalty that offsets chance matches in long texts. Features are selected by a likelihood-ratio test (Dunning, 1993),
and each weight's sign is constrained by the associated class. Features with weaker evidence are regularised more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    signum,
    sort_array,
    struct,
    xxhash64,
)

from epiweave.llm.arrays import (
    distinct,
    build_list_array,
    parent_indices,
    find_first_indices,
    mix64,
    window_hashes,
)
from epiweave.llm.columns import with_fields
from epiweave.llm.ordinal import OrdinalFit, fit_ordinal, sigmoid, solve
from epiweave.llm.texts import (
    Words,
    hash_words,
    map_text_batches,
    split_terms,
    valid_text,
)
from epiweave.operators.ordering import number_rows
from epiweave.workspace import materialize

MAX_EXAMPLES = 20_000

# Stems are formed by stripping suffixes of these lengths, so weights generalise to unseen forms of a word.
_ENDINGS, _SHORTEST_STEM = (1, 2, 3), 3
_NO_STEM = 0
# Critical value of the test statistic at p = 0.01. Bigrams are far more numerous, so their statistic is discounted.
_LEAST_EVIDENCE, _PAIR_DISCOUNT = 6.6, 8
# A feature must be more than this many times as frequent in one class as in the other.
_MIN_LIFT = 8
# L1 and L2 penalties at a test statistic of 10.
_LASSO, _RIDGE = 0.1, 0.2
_SHORT_TEXT_TERMS, _TYPICAL_TERMS = 32, 128
_TELLING_WEIGHT, _INSULT_WEIGHT = 0.05, 1


def hash_feature(phrase: str) -> int:
    """Return the feature hash of a term or bigram. Term hashes are even and bigram hashes are odd."""
    terms, bigrams, _ = _hash_features(split_terms(pa.array([phrase])))
    return int(bigrams[0] if len(bigrams) else terms[0, 0])


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model holding feature weights, grades from 0 (clean) upwards and thresholds between adjacent grades.

    ``allowance`` is a length penalty, subtracted from the score for each doubling of the distinct term count.
    """

    features: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()
    grades: tuple[int, ...] = (0, 1)
    thresholds: tuple[float, ...] = (np.inf,)
    allowance: float = 0.0

    def weight_of(self, text: str) -> float:
        """Return the total weight of the terms, stems and bigrams in ``text``."""
        return float(self._weigh(pa.array([text]))[1].sum())

    def count_insults(self, texts: pa.StringArray) -> pa.Array:
        """Count the distinct terms and bigrams in each text whose weight marks them as clearly abusive."""
        text_ids, weights, _ = self._weigh(texts)
        return pa.array(
            np.bincount(text_ids[weights >= _INSULT_WEIGHT], minlength=len(texts))
        )

    def _weigh(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and weight of each distinct term (with stems) and bigram, plus term counts per text."""
        words = split_terms(texts)
        features = np.array(self.features, np.int64)
        weights = np.append(self.weights, 0.0)
        (terms, bigrams, bigram_text_ids), (text_ids, codes) = (
            _hash_features(words),
            words.sets(),
        )
        term_weights = sum(
            weights[find_first_indices(hashes, features)] for hashes in terms
        )[codes]
        packed_keys = bigram_text_ids << 32 | find_first_indices(bigrams, features)
        bigram_text_ids, feature_indices = np.divmod(
            distinct(packed_keys[packed_keys >= 0]), 1 << 32
        )
        term_counts = np.bincount(text_ids, minlength=len(texts))
        return (
            np.concatenate([text_ids, bigram_text_ids]),
            np.concatenate([term_weights, weights[feature_indices]]),
            term_counts,
        )

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        text_ids, weights, term_counts = self._weigh(texts)
        scores = np.bincount(
            text_ids, weights, len(texts)
        ) - self.allowance * _log_length_ratios(term_counts)
        p_above = sigmoid(scores[:, None] - np.array(self.thresholds))
        median = np.array(self.grades, np.int32)[(p_above >= 0.5).sum(axis=1)]
        expected = p_above @ np.diff(self.grades)
        return pa.StructArray.from_arrays(
            [expected, median, p_above[:, 0].copy()], ["severity", "grade", "p_toxic"]
        )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the expected ``severity``, the median ``grade``, ``p_toxic`` (probability of grade > 0) and ``is_toxic``.

    Each row, including duplicates, is scored independently on its full text and is toxic if ``p_toxic >= threshold``.
    Null or empty text scores the same as text with no weighted features. Other columns are preserved regardless of
    name, and empty input returns an empty DataFrame.
    """
    prediction = map_text_batches(
        model.predict, "severity double, grade int, p_toxic double"
    )
    return with_fields(docs, prediction, "severity", "grade", "p_toxic").withColumn(
        "is_toxic", col("p_toxic") >= threshold
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic, leaving the columns unchanged."""
    scored = score_toxicity(
        docs.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.filter(~col("is_toxic")).select("row.*")


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    *,
    split_into: int = 1,
    max_examples: int = MAX_EXAMPLES,
) -> SeverityModel:
    """Fit a model on the documents labelled in ``grades`` (``doc_id``, ``grade``); 0 is clean and higher is worse.

    Rows with a null id or grade are ignored, conflicting grades resolve to the highest, and documents are
    deduplicated by term set. If either class is missing, or no feature separates the classes, the returned
    model classifies every text as clean.

    Args:
        split_into: For binary labels only: split the toxic examples into this many grades of roughly equal
            size, by the number of distinct insults that a model fitted on the binary labels finds in them.
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of the id.
    """
    labels_by_doc = grades.filter(
        col("doc_id").isNotNull() & (col("grade") >= 0)
    ).groupBy("doc_id")
    sample = (
        labels_by_doc.agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", valid_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    fingerprinted = with_fields(
        labelled_docs,
        map_text_batches(_fingerprint_term_sets, "terms long, size long"),
        "terms",
        "size",
    )
    examples = fingerprinted.groupBy("terms", "size").agg(
        F.max("grade").alias("grade"), F.min("text").alias("text")
    )
    examples = number_rows(examples, [asc("terms")])
    table = examples.select("position", "grade", "size").toArrow().sort_by("position")
    labels = table["grade"].to_numpy()
    log_lengths = _log_length_ratios(table["size"].to_numpy())
    if labels.all() or not labels.any():
        return SeverityModel()

    fit = fit_ordinal(
        _select_discriminative_features(examples, labels > 0), labels, log_lengths
    )
    if not fit.weights.any():
        return SeverityModel()
    if split_into > 1 and len(fit.thresholds) == 1:
        insult_counts = examples.select(
            "position",
            map_text_batches(_build_model(fit, labels).count_insults, "long").alias(
                "insults"
            ),
        )
        labels = _split_grade(
            labels > 0,
            insult_counts.toArrow().sort_by("position")["insults"].to_numpy(),
            split_into,
        )
        fit = solve(
            fit.features.filter(abs(fit.weights) >= _TELLING_WEIGHT),
            labels,
            log_lengths,
        )
    return _build_model(fit, labels)


def _build_model(fit: OrdinalFit, grades: np.ndarray) -> SeverityModel:
    nonzero = np.flatnonzero(fit.weights)
    params = (
        fit.features["feature"].to_numpy()[nonzero],
        fit.weights[nonzero],
        np.unique(grades),
        fit.thresholds,
    )
    return SeverityModel(*(tuple(values.tolist()) for values in params), fit.allowance)


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vocabulary hashes (one row for terms, one per suffix length), bigram hashes and bigram text indices."""
    terms = words.vocabulary_hashes()
    text_ids = parent_indices(words.counts())
    forms = [terms]
    bigram_starts = np.flatnonzero(text_ids[:-1] == text_ids[1:])
    for suffix_length in _ENDINGS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, -suffix_length)
        forms.append(
            np.where(
                pc.utf8_length(stems).to_numpy() < _SHORTEST_STEM,
                _NO_STEM,
                hash_words(stems, seed=1),
            )
        )
    bigrams = window_hashes(terms[words.codes], 2)[bigram_starts]
    return (
        np.stack(forms).view(np.int64) & -2,
        bigrams.view(np.int64) | 1,
        text_ids[bigram_starts],
    )


def _fingerprint_term_sets(texts: pa.StringArray) -> pa.StructArray:
    """Return the hash and size of each text's set of distinct terms."""
    words = split_terms(texts)
    hashes = np.zeros(len(texts), np.uint64)
    text_ids, codes = words.sets()
    np.add.at(hashes, text_ids, mix64(words.vocabulary_hashes())[codes])
    term_counts = np.bincount(text_ids, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [hashes.view(np.int64), term_counts], ["terms", "size"]
    )


def _extract_features(texts: pa.StringArray) -> pa.StructArray:
    words = split_terms(texts)
    (terms, bigrams, bigram_text_ids), (text_ids, codes) = (
        _hash_features(words),
        words.sets(),
    )
    forms = build_list_array(
        terms.T[codes].ravel(), np.repeat(text_ids, len(terms)), len(texts)
    )
    return pa.StructArray.from_arrays(
        [forms, build_list_array(bigrams, bigram_text_ids, len(texts))],
        ["forms", "pairs"],
    )


def _select_discriminative_features(
    examples: DataFrame, is_toxic: np.ndarray
) -> DataFrame:
    """Select the features that are significantly more frequent in one class, in the schema ``fit_ordinal`` expects."""
    totals = {"toxic": int(is_toxic.sum()), "clean": int((~is_toxic).sum())}
    grade = col("grade")
    extracted = map_text_batches(
        _extract_features, "forms array<long>, pairs array<long>"
    )
    features = concat(
        array_remove(extracted["forms"], _NO_STEM), array_distinct(extracted["pairs"])
    )
    exploded, exploded_distinct = (
        examples.withColumn("feature", explode(arr))
        for arr in (features, array_distinct(features))
    )
    class_counts = count_if(grade > 0).alias("toxic"), count_if(grade == 0).alias(
        "clean"
    )
    doc_counts = exploded_distinct.groupBy("feature").agg(*class_counts)
    pooled_rate = (col("toxic") + col("clean")) / len(is_toxic)
    rates = {label: col(label) / total for label, total in totals.items()}
    statistic = 2 * sum(
        coalesce(col(label) * log(rate / pooled_rate), lit(0.0))
        for label, rate in rates.items()
    )
    adjusted_statistic = statistic - _PAIR_DISCOUNT * col("feature").bitwiseAND(1)
    has_high_lift = greatest(*rates.values()) > _MIN_LIFT * least(*rates.values())
    selected = doc_counts.filter(
        has_high_lift & (adjusted_statistic >= _LEAST_EVIDENCE)
    ).select(
        "feature",
        signum(rates["toxic"] - rates["clean"]).alias("sign"),
        (_LASSO * (10 / adjusted_statistic) ** 4).alias("lasso"),
        (_RIDGE * 10 / adjusted_statistic).alias("ridge"),
    )
    example_indices = sort_array(collect_list(col("position").cast("int") - 1)).alias(
        "examples"
    )
    inverted_index = (
        exploded.join(materialize(selected, "telling"), "feature")
        .groupBy(*selected.columns)
        .agg(example_indices)
    )
    return materialize(inverted_index, "features")


def _split_grade(
    is_toxic: np.ndarray, insult_counts: np.ndarray, num_grades: int
) -> np.ndarray:
    bin_edges = np.unique(
        np.quantile(
            insult_counts[is_toxic],
            np.arange(1, num_grades) / num_grades,
            method="lower",
        )
    )
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, insult_counts), 0)


def _log_length_ratios(term_counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(term_counts, _SHORT_TEXT_TERMS) / _TYPICAL_TERMS)
