"""Train and apply a linear toxicity classifier using weak supervision.

1. Lexicon and regex voters (labelling functions) grade each text. Any labelled texts are used to induce more lexicons.
2. A generative label model learns the voters' accuracies and correlations from the votes on all texts.
3. A logistic regression over cue features is trained on the label model's posteriors. Feature selection also
   uses unlabelled texts, so the classifier can detect abuse that no voter covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from shelfwise.llm import text
from shelfwise.llm.frames import prepare_join_side, sample_by_hash
from shelfwise.llm.text import KeySet
from shelfwise.llm.toxicity import cues, label_model
from shelfwise.llm.toxicity.voters import (
    NUM_GRADES,
    LEXICONS,
    PATTERNS,
    Voters,
    induce_lexicons,
)
from shelfwise.operators.arrays import to_list_column
from shelfwise.session import checkpoint, checkpoint_with_metrics

MAX_VOTE_PATTERNS = 200_000

_LSH_BANDS = 4
_SPARSITY, _SHRINKAGE = 0.3, 0.02
_GRADIENT_DESCENT_STEPS = 1500


@dataclass(frozen=True)
class ToxicityModel:
    """A trained linear classifier. The voter names and label model used in training are kept for inspection."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    voter_names: tuple[str, ...]
    label_model: label_model.LabelModel


def fit(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = 20_000,
    max_cues: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, with optional binary ``labels`` for a subset of their ids.

    The label model is fitted on the full text of every document. Lexicons are induced from at most
    ``max_examples`` labelled texts, and the classifier is fitted on those plus about ``max_examples`` more,
    all sampled by hash, with at most ``max_cues`` cues in addition to the voters'. Near-duplicates are removed
    from the sample so that benign words in a repeated text are not learned as toxic. Raises ``ValueError``
    if there are more than ``MAX_VOTE_PATTERNS`` distinct vote patterns.

    Null texts are treated as empty. Labels that are null, not 0 or 1, or have a null or unmatched id are
    ignored; if an id has several labels, the maximum is used. Other columns are ignored. If ``docs`` is empty,
    the model relies on the lexicons alone.
    """
    texts = (
        text.limit_arrow_batch_size(docs)
        .select(id_column, coalesce(text_column, lit("")))
        .toDF("id", "text")
    )
    if labels is None:
        valid_labels = texts.select("id", lit(0.0).alias("label")).limit(0)
    else:
        raw_labels = labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        )
        valid_labels = (
            raw_labels.filter("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg(F.max("label").alias("label"))
        )

    sample, toxic_rate = _build_training_sample(texts, valid_labels, max_examples)
    lexicon_cues = {
        name: cues.lexicon_to_cues(entries) for name, entries in lexicons.items()
    }
    if toxic_rate:
        labelled = sample.filter("label IS NOT NULL").withColumnRenamed(
            "label", "target"
        )
        candidates = KeySet(cues.select_predictive_cues(labelled, toxic_rate, max_cues))
        lexicon_cues |= induce_lexicons(
            cues.collect_examples(labelled, candidates), candidates.keys
        )
    voters = Voters(lexicon_cues, patterns)
    teacher_model = _fit_label_model(texts, valid_labels, voters)

    def compute_posterior(batch: pa.Array) -> pa.Array:
        return pa.array(
            teacher_model.posterior(voters.votes(voters.ballots(batch).to_numpy()))
        )

    soft_labelled = checkpoint(
        sample.select(
            "text",
            text.make_text_udf(compute_posterior, "double")("text").alias("target"),
        )
    )
    features = KeySet(
        np.concatenate(
            [
                voters.cues.keys,
                cues.select_predictive_cues(
                    soft_labelled, teacher_model.prior[1], max_cues
                ),
            ]
        )
    )
    # Add synthetic examples, since a lexicon word that never appears alone in the sample would get no weight.
    lexicon_indices = features.find(voters.cues.keys)[1]
    synthetic_targets = teacher_model.posterior(voters.votes_on_own_cues())
    examples = cues.collect_examples(soft_labelled, features).with_imagined(
        lexicon_indices, NUM_GRADES - 1, synthetic_targets
    )
    weights, bias = _fit_logistic_regression(examples, len(features.keys))
    return ToxicityModel(
        features.keys[weights > 0],
        weights[weights > 0],
        bias,
        voters.names,
        teacher_model,
    )


def score(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column to ``docs`` with the probability that the text is toxic.

    Each row is scored independently on its full text, with no length normalization. Null and empty texts
    get the minimum score, like any text without cues. An existing ``score`` column is overwritten; other
    columns pass through. Empty input produces empty output.
    """
    features = KeySet(model.cues)
    weights = model.weights
    bias = model.bias

    def predict_proba(texts: pa.Array) -> pa.Array:
        hits = cues.find(texts, features)
        return pa.array(
            _sigmoid(
                bias + np.bincount(hits.row, weights[hits.cue] * hits.count, len(texts))
            )
        )

    return text.limit_arrow_batch_size(docs).withColumn(
        "score", text.make_text_udf(predict_proba, "double")(text_column)
    )


def _build_training_sample(
    texts: DataFrame, labels: DataFrame, sample_size: int
) -> tuple[DataFrame, float | None]:
    """Return a sample of ``text, label`` rows with near-duplicates removed, and its mean label."""
    sampled_labels = prepare_join_side(
        sample_by_hash(labels, labels.count(), sample_size, "id")
    )
    candidates = checkpoint(
        texts.join(sampled_labels, "id", "left")
        .withColumn("lot", xxhash64("text"))
        .filter(
            isnotnull("label") | (pmod("lot", lit(max(texts.count(), 1))) < sample_size)
        )
        .groupBy("lot")
        .agg(first("text").alias("text"), F.max("label").alias("label"))
        .withColumn(
            "families",
            text.make_text_udf(_compute_minhash_bands, "array<bigint>")("text"),
        )
    )
    representatives = (
        candidates.select(explode("families").alias("family"), "lot", "label")
        .groupBy("family")
        .agg(min_by("lot", struct(isnull("label"), "lot")).alias("lot"))
        .groupBy("lot")
        .count()
        .filter(col("count") == _LSH_BANDS)
    )
    deduplicated = candidates.join(representatives, "lot", "left_semi").select(
        "text", "label"
    )
    sample, metrics = checkpoint_with_metrics(deduplicated, toxic_share=avg("label"))
    return sample, metrics["toxic_share"]


def _compute_minhash_bands(texts: pa.Array) -> pa.Array:
    """Compute LSH bands of two MinHash values each. Near-duplicates are very likely to share at least one band."""
    shingles = text.shingles(cues.extract_words(texts), width=3)
    signatures = np.zeros((len(texts), 2 * _LSH_BANDS), dtype=np.uint64)
    non_empty = shingles.sizes > 0
    for column, multiplier in enumerate(
        text.mix64(np.arange(1, 2 * _LSH_BANDS + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        signatures[non_empty, column] = np.minimum.reduceat(
            shingles.values * multiplier, shingles.starts()[non_empty]
        )
    bands = (
        text.mix64(signatures[:, ::2])
        + signatures[:, 1::2]
        + np.arange(_LSH_BANDS, dtype=np.uint64)
    )
    return to_list_column(bands.view(np.int64))


def _fit_label_model(
    texts: DataFrame, labels: DataFrame, voters: Voters
) -> label_model.LabelModel:
    vote_patterns = texts.select(
        "id", text.make_text_udf(voters.ballots, "bigint")("text").alias("ballot")
    )
    pattern_counts = (
        vote_patterns.join(labels, "id", "left")
        .groupBy("ballot", "label")
        .count()
        .orderBy("ballot", "label")
    )
    rows = pattern_counts.take(MAX_VOTE_PATTERNS + 1)
    if len(rows) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The voters disagree in more than {MAX_VOTE_PATTERNS} ways; merge some of them."
        )
    votes = voters.votes(np.array([row["ballot"] for row in rows], dtype=np.int64))
    return label_model.fit(
        votes,
        *(
            np.array([row[name] for row in rows], dtype=float)
            for name in ("count", "label")
        ),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    examples: cues.TrainingExamples, n_cues: int
) -> tuple[np.ndarray, float]:
    """Fit sparse, non-negative weights and a bias to soft targets using accelerated proximal gradient descent.

    Non-negative weights ensure that padding a text with benign words cannot lower its score. One synthetic
    example with no cues and a near-zero target keeps the bias finite.
    """
    counts = np.append(examples.n, 1)
    toxic_counts = np.append(examples.toxic, 0.01)
    all_rows = np.arange(len(counts))
    rows = np.concatenate([examples.hits.row, all_rows])
    columns = np.concatenate([examples.hits.cue, np.full(len(counts), n_cues)])
    values = np.concatenate([examples.hits.count, np.ones(len(counts))])
    is_cue = np.arange(n_cues + 1) < n_cues

    curvature = (
        np.bincount(columns, values * (counts * np.bincount(rows, values))[rows]) / 4
        + _SHRINKAGE
    )
    weights = lookahead = np.zeros(n_cues + 1)
    for step in range(_GRADIENT_DESCENT_STEPS):
        residuals = (
            counts * _sigmoid(np.bincount(rows, values * lookahead[columns]))
            - toxic_counts
        )
        gradient = np.bincount(columns, values * residuals[rows]) + is_cue * (
            _SPARSITY + _SHRINKAGE * lookahead
        )
        prev_weights = weights
        weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_cue, 0, -np.inf)
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])
