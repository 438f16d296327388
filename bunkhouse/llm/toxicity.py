"""Toxicity severity scoring with ordinal regression on hashed word counts."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    inline,
    least,
    log,
    try_divide,
    when,
    xxhash64,
)

from bunkhouse.llm.corpus import text_or_empty
from bunkhouse.llm.ordinal import SparseMatrix, fit_ordinal, sigmoid
from bunkhouse.sources.scratch import materialize_with_metric

# Words are hashed into this many features, which bounds the model size.
NUM_FEATURES = 2**22
MAX_EXAMPLES = 20_000
# Select a feature if its G-test is significant at the 0.1% level and it is at least twice as frequent in one class.
CHI_SQUARED_THRESHOLD = 10.83
MIN_RATE_RATIO = 2
L1_PENALTY = 0.3

ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Non-ASCII spaces, punctuation, symbols and emoji.
OTHER_SEPARATORS = re.compile(
    "[\x80-\xbf\u2000-\u2bff\u3000-\u303f\ufe00-\ufe6f\U0001f000-\U0001faff]"
)


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model with ``weights`` for the selected ``features`` and thresholds between adjacent ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, scores: np.ndarray) -> np.ndarray:
        return -np.diff(
            sigmoid(scores[:, None] - self.thresholds), axis=1, prepend=1, append=0
        )


def _hash_words(text: str) -> tuple[np.ndarray, float]:
    """Return each word's feature index and a length normalization factor: 1 for 100 words, 0.1 for 10,000."""
    text = (
        text.lower() if text.isascii() else OTHER_SEPARATORS.sub(" ", text).casefold()
    )
    words = text.encode().translate(ASCII_SEPARATORS).split()
    return (
        np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % NUM_FEATURES,
        (100 / max(len(words), 1)) ** 0.5,
    )


def _word_features(texts: pa.Array) -> pa.Array:
    features, values = [], []
    for text in texts:
        indices, scale = _hash_words(text.as_py())
        distinct, counts = np.unique(indices, return_counts=True)
        features.append(distinct.astype(np.int32))
        values.append((counts * scale).astype(np.float32))
    columns = [
        pa.array(features, pa.list_(pa.int32())),
        pa.array(values, pa.list_(pa.float32())),
    ]
    return pa.StructArray.from_arrays(columns, ["feature", "value"])


def _select_features(entries: DataFrame, num_clean: int, num_toxic: int) -> DataFrame:
    """Select the features whose document frequency differs significantly between clean and toxic examples."""
    doc_counts = (
        expr("count_if(grade <= 0) AS in_clean"),
        expr("count_if(grade > 0) AS in_toxic"),
    )
    in_clean = col("in_clean")
    in_toxic = col("in_toxic")
    pooled_rate = (in_clean + in_toxic) / max(num_clean + num_toxic, 1)

    def deviance(doc_count: Column, class_size: int) -> Column:
        cells = (
            (doc_count, pooled_rate * class_size),
            (class_size - doc_count, (1 - pooled_rate) * class_size),
        )
        return sum(
            when(obs > 0, 2 * obs * log(try_divide(obs, exp))).otherwise(0)
            for obs, exp in cells
        )

    rates = (in_clean / max(num_clean, 1), in_toxic / max(num_toxic, 1))
    is_significant = (
        deviance(in_clean, num_clean) + deviance(in_toxic, num_toxic)
        >= CHI_SQUARED_THRESHOLD
    )
    has_large_effect = greatest(*rates) >= MIN_RATE_RATIO * least(*rates)
    return (
        entries.groupBy("feature")
        .agg(*doc_counts)
        .filter(is_significant & has_large_effect)
        .select("feature")
    )


def _build_training_set(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Sample labelled texts and return their feature matrix, each column's feature index and each row's grade."""
    max_grades = labels.dropna().groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched_labels = max_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    vector = arrow_udf(_word_features, "feature array<int>, value array<float>")(
        text_or_empty()
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    featurized = labelled.select(
        xxhash64(text_or_empty(), "grade").alias("example"),
        "grade",
        vector.alias("words"),
    )
    class_sizes = expr("array(count_if(grade <= 0), count_if(grade > 0))")
    examples, (num_clean, num_toxic) = materialize_with_metric(
        featurized.dropDuplicates(["example"]), "examples", class_sizes
    )

    entries = examples.select(
        "example", "grade", inline(arrays_zip("words.feature", "words.value"))
    )
    selected = (
        entries.join(
            broadcast(_select_features(entries, num_clean, num_toxic)), "feature"
        )
        .drop("grade")
        .toArrow()
    )
    selected = selected.sort_by([("example", "ascending"), ("feature", "ascending")])
    example_index = examples.select("example", "grade").toArrow().sort_by("example")
    features, columns = np.unique(selected["feature"].to_numpy(), return_inverse=True)
    rows = np.searchsorted(
        example_index["example"].to_numpy(), selected["example"].to_numpy()
    )
    matrix = SparseMatrix(
        rows, columns, selected["value"].to_numpy(), (len(example_index), len(features))
    )
    return matrix, features, example_index["grade"].to_numpy()


def _log_ratios(matrix: SparseMatrix, is_toxic: np.ndarray) -> np.ndarray:
    """Compute the smoothed log ratio of each feature's frequency in toxic versus clean rows.

    Each toxic row splits a weight of 1 across its features, so near duplicates of a text do not inflate all its words.
    """
    weights = np.where(
        is_toxic[matrix.rows], 1 / np.bincount(matrix.rows)[matrix.rows], 0
    )
    toxic_freq = np.bincount(matrix.columns, weights, matrix.shape[1])
    clean_freq = (
        np.bincount(matrix.columns, weights == 0, matrix.shape[1])
        * is_toxic.sum()
        / max((~is_toxic).sum(), 1)
    )
    return np.log((toxic_freq + 0.5) / (clean_freq + 0.5))


def _fit(
    matrix: SparseMatrix, features: np.ndarray, row_grades: np.ndarray
) -> ToxicityModel:
    """Fit the model, regularizing the weights toward a multiple of the log ratios.

    Shrinking toward zero instead would give a rare insult no weight whenever other features explain its examples.
    """
    grades, levels = np.unique(row_grades, return_inverse=True)
    prior = _log_ratios(matrix, row_grades > 0)
    coefficients, thresholds = fit_ordinal(
        matrix.with_column(matrix.times(prior)), levels, L1_PENALTY
    )
    weights = coefficients[:-1] + coefficients[-1] * prior
    return ToxicityModel(
        features, weights, grades if len(grades) else np.zeros(1, int), thresholds
    )


def train_on_grades(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on labels with ``doc_id`` and ``grade``, where 0 is clean and higher grades are more severe.

    At most ``max_examples`` labelled documents are sampled by id hash; duplicate texts count once. Labels with a null
    or no matching document are ignored, and a document with several labels takes the highest grade.
    With no labels, the model classifies every document as clean.
    """
    return _fit(
        *_build_training_set(docs, labels.select("doc_id", "grade"), max_examples)
    )


def train_on_flags(
    docs: DataFrame,
    labels: DataFrame,
    toxic_grades: int = 3,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a model like :func:`train_on_grades`, but from binary ``toxic`` labels.

    An initial fit ranks the toxic examples by score. They are split into ``toxic_grades`` equal-frequency bins, and the
    model is refitted with those bins as grades.
    """
    flags = labels.select("doc_id", col("toxic").cast("int").alias("grade"))
    matrix, features, row_flags = _build_training_set(docs, flags, max_examples)
    scores = matrix.times(_fit(matrix, features, row_flags).weights)
    toxic_scores = np.sort(scores[row_flags > 0])
    row_grades = 1 + np.searchsorted(toxic_scores, scores) * toxic_grades // max(
        len(toxic_scores), 1
    )
    return _fit(matrix, features, np.where(row_flags > 0, row_grades, 0))


def _predict_toxicity(model: ToxicityModel) -> Column:
    @arrow_udf("expected_severity double, toxic_probability double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[model.features] = model.weights
        for texts in batches:
            hashed = (_hash_words(text.as_py()) for text in texts)
            probs = model.grade_probabilities(
                np.array([weights[indices].sum() * scale for indices, scale in hashed])
            )
            columns = [probs @ model.grades, probs @ (model.grades > 0)]
            yield pa.StructArray.from_arrays(
                columns, ["expected_severity", "toxic_probability"]
            )

    return predict(text_or_empty())


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, ``toxic_probability`` (of a grade above 0) and ``toxic`` (probability > threshold).

    Each full text is scored independently, without a shuffle, so ids and duplicates do not matter. A null or empty text
    scores the same as one with none of the model's features. Other columns pass through.
    """
    prediction = _predict_toxicity(model)
    columns = {
        name: prediction[name] for name in ("expected_severity", "toxic_probability")
    }
    return docs.withColumns(
        {**columns, "toxic": prediction["toxic_probability"] > threshold}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the documents that :func:`with_toxicity` flags as toxic, leaving the rest unchanged."""
    return docs.filter(_predict_toxicity(model)["toxic_probability"] <= threshold)
