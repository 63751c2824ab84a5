"""Multi-label toxicity classification using a chain of linear classifiers.

Each classifier is a logistic regression on term presence and on the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so each classifier
weights its predecessors by how well they perform on unseen texts.

Spark draws a bounded sample of labelled texts and selects all terms that pass a G-test. The models
are fitted in memory on the resulting sparse document-term matrix. Scoring is a single scan of all
documents, without a shuffle.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from riskflow.errors import SizeLimitExceeded
from riskflow.llm.batches import sizes_to_offsets, offsets_to_parent_indices, portions
from riskflow.llm.columns import normalize_text, sha256_digest, cast_to_long
from riskflow.llm.joins import materialize_lookup
from riskflow.llm.words import HashIndex, terms
from riskflow.workspace import stage

_MAX_NEWTON_STEPS = 50
_UNKNOWN_LABEL = -1
# Keeps rounding differences between Spark and NumPy from dropping a term right at the threshold.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    Training holds the selected terms of up to ``max_rows`` texts in memory. A term is selected if
    its G statistic exceeds ``evidence`` times the log of the row count.
    """

    max_rows: int = 20_000
    folds: int = 3
    evidence: float = 2.0
    ridge: float = 0.03

    def threshold(self, n_rows: int) -> float:
        return self.evidence * float(np.log(n_rows))


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's logistic model, with a weight per vocabulary term and preceding category."""

    term_weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float

    def probabilities(self, term_sums: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(term_sums + earlier @ self.earlier_weights + self.intercept)


@dataclass(frozen=True)
class ClassifierChain:
    """A vocabulary of selected term hashes and one classifier per category, in prediction order."""

    vocabulary: np.ndarray
    links: Mapping[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        rows, columns = _find_term_occurrences(texts, self.vocabulary)
        predictions = np.empty((len(texts), len(self.links)))
        for category_index, classifier in enumerate(self.links.values()):
            term_sums = np.bincount(rows, classifier.term_weights[columns], len(texts))
            predictions[:, category_index] = classifier.probabilities(
                term_sums, predictions[:, :category_index]
            )
        return predictions


@dataclass(frozen=True)
class _Incidence:
    """A sparse binary matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def __getitem__(self, row_mask: np.ndarray) -> "_Incidence":
        entry_mask = row_mask[self.rows]
        new_row_indices = sizes_to_offsets(row_mask)
        shape = (int(new_row_indices[-1]), self.shape[1])
        return _Incidence(
            new_row_indices[self.rows[entry_mask]], self.columns[entry_mask], shape
        )

    @property
    def transposed(self) -> "_Incidence":
        return _Incidence(self.columns, self.rows, self.shape[::-1])


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts with their 0/1 labels, by a hash of ``doc_id``.

    Conflicting labels for an ID or text resolve to 1. Rows with no ID, no text or no labels are
    dropped. If an ID has several texts, the first in sort order is used.
    """
    max_labels = [F.max(col(name).cast("int")).alias(name) for name in categories]
    valid_labels = labels.dropna(subset="doc_id").dropna(
        how="all", subset=list(categories)
    )
    labels_by_id = valid_labels.groupBy(cast_to_long("doc_id")).agg(*max_labels)
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        documents.select(cast_to_long("doc_id"), normalize_text("text").alias("text"))
        .join(materialize_lookup(sampled_labels, 1 + len(categories)), "doc_id")
        .filter(col("text") != "")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), *max_labels)
        .groupBy(sha256_digest("text"))
        .agg(first("text").alias("text"), *max_labels)
        .select("text", *categories)
    )


def derive_category_labels(
    sample: DataFrame, label: str, seed_words: Mapping[str, str]
) -> DataFrame:
    """Add fine-grained category labels to a sample that has only a coarse label.

    A positive text belongs to a category if it contains any of its space-separated seed words.
    Seed words are only used to label the sample, not at prediction time.
    """

    def build_category_label(words: str) -> Column:
        pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, words.split()))})\b"
        return ((col(label) == 1) & col("text").rlike(pattern)).cast("int")

    return sample.withColumns(
        {name: build_category_label(words) for name, words in seed_words.items()}
    )


def fit_classifier_chain(
    sample: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one classifier per category, in order, on rows of ``text`` and 0/1 labels.

    Rows with a null label are excluded when fitting that category. A category with one class or no
    rows gets a constant probability, which is below 0.5 unless it has only positives.
    """
    fold = pmod(xxhash64("text"), lit(training.folds)).alias("fold")
    labels = array(
        *[coalesce(col(name).cast("int"), lit(_UNKNOWN_LABEL)) for name in categories]
    )
    texts = sample.select(normalize_text("text").alias("text"), labels.alias("labels"))
    examples = stage(
        _extract_term_sets(
            texts.select("text", "labels", fold, sha256_digest("text").alias("digest"))
        )
    )
    if examples.count() > training.max_rows:
        raise SizeLimitExceeded(
            f"expected a sample of at most {training.max_rows} texts"
        )

    vocabulary = _telling_terms(examples, len(categories), training)
    contains, label_matrix, folds = _to_matrices(examples, vocabulary, len(categories))
    classifiers = {}
    out_of_fold = np.empty(label_matrix.shape)
    for category_index, name in enumerate(categories):
        target = label_matrix[:, category_index]
        earlier = out_of_fold[:, :category_index]
        has_label = target != _UNKNOWN_LABEL
        classifiers[name] = _fit_link(
            contains[has_label], earlier[has_label], target[has_label], training
        )
        for fold_index in range(training.folds if name != categories[-1] else 0):
            holdout_mask = folds == fold_index
            train_mask = has_label & (folds != fold_index)
            classifier = _fit_link(
                contains[train_mask], earlier[train_mask], target[train_mask], training
            )
            term_sums = contains[holdout_mask] @ classifier.term_weights
            out_of_fold[holdout_mask, category_index] = classifier.probabilities(
                term_sums, earlier[holdout_mask]
            )
    return ClassifierChain(vocabulary, classifiers)


def score(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score each row's ``text``, returning ``doc_id`` and a ``CATEGORY_probability`` per category.

    Null or empty text is scored as having no vocabulary terms, and long text is not truncated.
    Rows with a null or duplicate ID each get their own result. Other columns are ignored, and
    empty input produces empty output.
    """
    probability_columns = [f"{category}_probability" for category in chain.links]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            predictions = dict(zip(probability_columns, chain.predict(batch["text"]).T))
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    schema = ", ".join(
        ["doc_id BIGINT", *[f"`{name}` DOUBLE" for name in probability_columns]]
    )
    texts = documents.select(
        cast_to_long("doc_id"), normalize_text("text").alias("text")
    )
    return texts.mapInArrow(score_batches, schema)


def _extract_term_sets(examples: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``terms`` column of its distinct term hashes."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            sequences = terms(batch["text"])
            term_sets = [
                np.unique(sequences.of(row)).view(np.int64) for row in range(len(batch))
            ]
            term_lists = pa.ListArray.from_arrays(
                sizes_to_offsets([*map(len, term_sets)]), np.concatenate(term_sets)
            )
            yield batch.drop_columns("text").append_column("terms", term_lists)

    schema = "labels ARRAY<INT>, fold BIGINT, digest BINARY, terms ARRAY<BIGINT>"
    return examples.mapInArrow(tokenize_batches, schema)


def _telling_terms(
    examples: DataFrame, n_categories: int, training: TrainingConfig
) -> np.ndarray:
    """Select the terms that pass the G-test for any category, on all folds or with one held out."""
    shape = (n_categories, 2, training.folds)
    cell_counts = [
        count_if((col("labels")[category_index] == label) & (col("fold") == fold_index))
        for category_index, label, fold_index in np.ndindex(shape)
    ]
    counts = array(*cell_counts).alias("counts")
    totals = np.array(examples.agg(counts).first()[0])
    passes_g_test = lit(False)
    for category_index, cell_indices in enumerate(
        np.arange(len(cell_counts)).reshape(shape)
    ):
        holdout_folds = range(
            training.folds if category_index < n_categories - 1 else 0
        )
        for train_cells in [
            cell_indices,
            *[
                np.delete(cell_indices, fold_index, axis=1)
                for fold_index in holdout_folds
            ],
        ]:
            class_sizes = totals[train_cells].sum(axis=1).tolist()
            if all(class_sizes):
                doc_freqs = [
                    expr(" + ".join(f"counts[{index}]" for index in class_cells))
                    for class_cells in train_cells
                ]
                threshold = training.threshold(sum(class_sizes)) - _ROUNDING_TOLERANCE
                passes_g_test |= _g_statistic(doc_freqs, class_sizes) > threshold
    selected_terms = (
        examples.select("labels", "fold", explode("terms").alias("term"))
        .groupBy("term")
        .agg(counts)
        .filter(passes_g_test)
        .select("term")
    )
    return np.sort(selected_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _g_statistic(doc_freqs: Sequence[Column], class_sizes: Sequence[int]) -> Column:
    """Compute ``_g_statistics`` in Spark from per-class document frequencies and class sizes."""

    def x_log_x(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    n_rows = sum(class_sizes)
    n_with_term = sum(doc_freqs)
    cell_counts = [
        *doc_freqs,
        *[size - count for size, count in zip(class_sizes, doc_freqs)],
    ]
    entropy = float(sum(size * np.log(n_rows / size) for size in class_sizes))
    marginals = x_log_x(n_with_term) + x_log_x(n_rows - n_with_term)
    return 2 * (sum(map(x_log_x, cell_counts)) - marginals + entropy)


def _to_matrices(
    examples: DataFrame, vocabulary: np.ndarray, n_categories: int
) -> tuple[_Incidence, np.ndarray, np.ndarray]:
    """Collect the document-term matrix, labels and folds, sorted by text digest for determinism."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary_index = HashIndex(vocabulary)
        for batch in portions(batches, "terms"):
            positions, columns = vocabulary_index.join(
                batch["terms"].flatten().to_numpy().view(np.uint64)
            )
            offsets = sizes_to_offsets(batch["terms"].value_lengths().to_numpy())
            column_lists = pa.ListArray.from_arrays(
                positions.searchsorted(offsets), columns.astype(np.int32)
            )
            yield batch.drop_columns("terms").append_column("columns", column_lists)

    schema = "labels ARRAY<INT>, fold BIGINT, digest BINARY, columns ARRAY<INT>"
    table = examples.mapInArrow(vectorize_batches, schema).toArrow().sort_by("digest")
    term_indices = table["columns"].combine_chunks()
    labels = table["labels"].combine_chunks()
    coordinates = [
        indices.to_numpy().astype(np.intp)
        for indices in (term_indices.value_parent_indices(), term_indices.flatten())
    ]
    contains = _Incidence(*coordinates, (len(table), len(vocabulary)))
    label_matrix = labels.flatten().to_numpy().reshape(len(table), n_categories)
    return contains, label_matrix, table["fold"].to_numpy()


def _find_term_occurrences(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs as two parallel arrays."""
    sequences = terms(texts)
    positions, columns = HashIndex(vocabulary).join(sequences.hashes)
    packed_pairs = np.unique(
        offsets_to_parent_indices(sequences.offsets)[positions] << 32 | columns
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _fit_link(
    contains: _Incidence,
    earlier: np.ndarray,
    target: np.ndarray,
    training: TrainingConfig,
) -> CategoryClassifier:
    """Select terms using only the given rows, then fit a ridge-penalised logistic regression."""
    term_weights = np.zeros(contains.shape[1])
    n_positives = int(np.count_nonzero(target))
    log_odds = float(np.log((n_positives + 0.5) / (len(target) - n_positives + 1)))
    if n_positives in (0, len(target)):
        return CategoryClassifier(term_weights, np.zeros(earlier.shape[1]), log_odds)

    term_mask = _g_statistics(contains, target != 0) > training.threshold(len(target))
    term_features = contains.transposed[term_mask].transposed
    dense_features = np.column_stack([earlier, np.ones(len(target))])
    weights = _fit_logistic_regression(
        term_features, dense_features, target != 0, training.ridge
    )
    term_weights[term_mask], earlier_weights = np.split(weights[:-1], [term_mask.sum()])
    return CategoryClassifier(term_weights, earlier_weights, float(weights[-1]))


def _g_statistics(contains: _Incidence, is_positive: np.ndarray) -> np.ndarray:
    """Compute the likelihood-ratio (G) statistic of each 2x2 term-label contingency table."""
    class_sizes = np.array([is_positive.sum(), (~is_positive).sum()])[:, None]
    doc_freqs = np.stack(
        [contains.transposed @ is_positive, contains.transposed @ ~is_positive]
    )
    observed = np.stack([doc_freqs, class_sizes - doc_freqs])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / len(is_positive)
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 1))


def _fit_logistic_regression(
    contains: _Incidence, dense_features: np.ndarray, target: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit by Newton's method with step halving; return term weights, then dense feature weights.

    The last feature is the intercept and is not penalised. Only Hessian-vector products are
    computed, never the full Hessian, so memory is not quadratic in the vocabulary size.
    """
    n_terms = contains.shape[1]
    penalties = np.append(np.full(n_terms + dense_features.shape[1] - 1, ridge), 0.0)

    def matvec(weights: np.ndarray) -> np.ndarray:
        return contains @ weights[:n_terms] + dense_features @ weights[n_terms:]

    def rmatvec(row_values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [contains.transposed @ row_values, row_values @ dense_features]
        )

    def compute_loss(weights: np.ndarray) -> float:
        logits = matvec(weights)
        return (
            np.sum(np.logaddexp(0, logits) - target * logits)
            + penalties @ weights**2 / 2
        )

    def compute_newton_step(gradient: np.ndarray, variances: np.ndarray) -> np.ndarray:
        return _solve_newton_step(
            lambda vector: rmatvec(variances * matvec(vector)) + penalties * vector,
            gradient,
        )

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_NEWTON_STEPS):
        predictions = _sigmoid(matvec(weights))
        gradient = rmatvec(predictions - target) + penalties * weights
        step = compute_newton_step(gradient, predictions * (1 - predictions))
        current_loss = compute_loss(weights)
        if gradient @ step < 1e-8:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_newton_step(
    hessian_matvec: Callable[[np.ndarray], np.ndarray], gradient: np.ndarray
) -> np.ndarray:
    """Solve for a Newton step by conjugate gradients; tolerance tightens as the gradient shrinks."""
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient
    error = gradient @ gradient
    tolerance = error * min(0.01, np.sqrt(error))
    while error > tolerance:
        product = hessian_matvec(direction)
        step_size = error / (direction @ product)
        step = step + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ residual, error
        direction = residual + error / prev_error * direction
    return step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
