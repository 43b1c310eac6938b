"""A generative model of votes given the latent label, fitted by expectation-maximisation (EM).

To avoid double-counting correlated voters, each vote may depend on one other vote given the label.
The dependencies form the maximum spanning forest over conditional mutual information (Chow and Liu
1968; Friedman et al. 1997). The model needs only the number of texts with each combination of votes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfwise.llm.toxicity.voters import NUM_GRADES

# Prior vote distributions for clean and toxic texts. Each row adds a total pseudocount of one.
_PRIOR_VOTES = np.array([[0.98, 0.015, 0.005], [0.5, 0.2, 0.3]])
_PRIOR_LABELS = np.array([1.9, 0.1])
_PARENT_AGREEMENT = 0.8
_DRIFT = 0.25
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model with conditional probability tables ``tables[label, voter, vote, parent's vote]``.

    A root voter is its own parent. ``mutual_information`` holds the conditional mutual information of each
    pair of voters given the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    vote_rates: np.ndarray
    mutual_information: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is toxic for each row of votes."""
        likelihoods = self.tables[
            :, np.arange(votes.shape[1]), votes, votes[:, self.parents]
        ]
        log_clean, log_toxic = (
            np.log(likelihoods).sum(axis=2) + np.log(self.prior)[:, None]
        )
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))

    def accuracies(self) -> np.ndarray:
        """Return each voter's precision: the probability that a text is toxic when the voter does not abstain."""
        vote_probs = self.prior[:, None] * (1 - self.vote_rates[:, :, 0])
        return vote_probs[1] / vote_probs.sum(axis=0)


def fit(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_steps: int = 100_000
) -> LabelModel:
    """Fit the model to rows of ``votes`` weighted by text ``counts``. ``labels`` are 0, 1, or NaN where unknown.

    EM can easily mistake a group of correlated voters for the true label. An initial fit therefore links voters
    that nearly always agree, and is initialised by counting each such group once. The full dependency structure
    is then learned from its labels.

    Unlabelled texts can also bias the model towards the most common kind of abuse. To limit this, those with
    more evidence than a single voter can provide are fixed as toxic, and each fit stops early once its squared
    error on the labelled texts increases.
    """
    one_hot = np.eye(NUM_GRADES)[votes].reshape(len(votes), votes.shape[1] * NUM_GRADES)
    unlabelled = np.isnan(labels)
    # Log-scale the counts, or one heavily duplicated text would make all its voters look correlated.
    co_votes = ((votes > 0).T * np.log1p(counts)) @ (votes > 0)
    agreement = co_votes / np.maximum(
        co_votes.diagonal() + co_votes.diagonal()[:, None] - co_votes, 1e-9
    )
    evidence = votes @ (1 / np.maximum((agreement > _PARENT_AGREEMENT).sum(axis=1), 1))
    corroborated = evidence > NUM_GRADES - 0.5

    def compute_pair_counts(p_toxic: np.ndarray) -> np.ndarray:
        """Return expected text counts indexed by label, voter, other voter, vote and other vote."""
        by_label = np.array(
            [
                (one_hot.T * counts * p_label) @ one_hot
                for p_label in (1 - p_toxic, p_toxic)
            ]
        )
        return by_label.reshape(
            2, votes.shape[1], NUM_GRADES, votes.shape[1], NUM_GRADES
        ).swapaxes(2, 3)

    def run_em(
        p_toxic: np.ndarray, parents: np.ndarray
    ) -> tuple[LabelModel, np.ndarray]:
        model, best_error = None, np.inf
        for _ in range(max_steps):
            candidate = _estimate_parameters(compute_pair_counts(p_toxic), parents)
            posterior = candidate.posterior(votes)
            error = np.nansum(counts * (posterior - labels) ** 2)
            if error > best_error + _DRIFT:
                return model, p_toxic
            model = candidate
            best_error = min(best_error, error)
            prev_p_toxic = p_toxic
            p_toxic = np.where(unlabelled, np.maximum(posterior, corroborated), labels)
            if counts @ np.abs(p_toxic - prev_p_toxic) <= _TOLERANCE * counts.sum():
                return model, p_toxic
        raise RuntimeError(f"The label model did not converge in {max_steps} steps.")

    initial_model, p_toxic = run_em(
        np.where(unlabelled, evidence > 1.5, labels),
        _max_spanning_forest(agreement, _PARENT_AGREEMENT),
    )
    mi_threshold = (NUM_GRADES - 1) ** 2 * np.log(counts.sum() + 2) / (counts.sum() + 1)
    return run_em(
        p_toxic, _max_spanning_forest(initial_model.mutual_information, mi_threshold)
    )[0]


def _estimate_parameters(pairs: np.ndarray, parents: np.ndarray) -> LabelModel:
    voters = np.arange(len(parents))
    vote_counts = pairs[:, voters, voters].sum(axis=3)
    label_counts = vote_counts[:, 0].sum(axis=1) + _PRIOR_LABELS
    vote_rates = (vote_counts + _PRIOR_VOTES[:, None]) / (
        vote_counts.sum(axis=2, keepdims=True) + 1
    )
    joint_counts = (
        pairs[:, voters, parents] * (parents != voters)[:, None, None]
        + vote_rates[..., None]
    )
    tables = joint_counts / joint_counts.sum(axis=2, keepdims=True)
    return LabelModel(
        label_counts / label_counts.sum(),
        parents,
        tables,
        vote_rates,
        _mutual_information(pairs),
    )


def _mutual_information(pairs: np.ndarray) -> np.ndarray:
    pairs = pairs + 1e-12
    total = pairs.sum(axis=(3, 4), keepdims=True)
    expected_counts = (
        pairs.sum(axis=3, keepdims=True) * pairs.sum(axis=4, keepdims=True) / total
    )
    return (pairs * np.log(pairs / expected_counts)).sum(axis=(0, 3, 4)) / total.sum(
        axis=(0, 3, 4)
    )


def _max_spanning_forest(weights: np.ndarray, least: float) -> np.ndarray:
    """Return each vertex's parent in the maximum spanning forest of edges above ``least`` (Prim's algorithm)."""
    parents = np.arange(len(weights))
    best_weights = np.full(len(weights), least)
    unvisited = np.ones(len(weights), dtype=bool)
    while unvisited.any():
        vertex = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[vertex] = False
        improved = unvisited & (weights[vertex] > best_weights)
        parents[improved], best_weights[improved] = vertex, weights[vertex, improved]
    return parents
