"""Top-k and threshold cosine similarity search within a single cell."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfwise.operators.arrays import (
    ROUNDING_TOLERANCE,
    Pairs,
    rank_in_runs,
    round_half_up,
    values,
)
from shelfwise.operators.ranking import DECIMALS
from shelfwise.operators.sparse.cell import CandidatePairs, CellIndex
from shelfwise.operators.tiles import Batches

# Smallest positive cosine after rounding.
MIN_POSITIVE_SCORE = 10.0**-DECIMALS

# Postings per term in the prescans that set the initial score threshold for a top-k search.
_PRESCAN_DEPTHS = (8, 128)


@dataclass(frozen=True)
class ScoringRule:
    """Match threshold and ranking weight. Matches are ranked by ``cosine_weight * cosine + bonus``.

    A higher ``min_cosine`` reduces the number of postings a search has to scan.
    """

    min_cosine: float = MIN_POSITIVE_SCORE
    cosine_weight: float = 1.0

    @property
    def least_sought(self) -> float:
        return self.min_cosine - ROUNDING_TOLERANCE


def best_matches(
    rule: ScoringRule, k: int, stock: pa.Table, probe_batches: Batches
) -> Batches:
    """Yield each probe's top ``k`` matches in this cell, pruned by its score threshold (``floor``) from other cells."""
    stock = stock.to_batches()
    cell = CellIndex(stock)
    max_bonus = cell.bonus.max()
    score_range = rule.cosine_weight + np.ptp(cell.bonus) + 1

    def compute_score(cosine: np.ndarray, item: np.ndarray) -> np.ndarray:
        return rule.cosine_weight * cosine + cell.bonus[item]

    def compute_min_cosine(threshold: np.ndarray) -> np.ndarray:
        return np.maximum(
            (threshold - max_bonus - ROUNDING_TOLERANCE) / rule.cosine_weight,
            rule.least_sought,
        )

    def update_threshold(threshold: np.ndarray, candidates: CandidatePairs) -> None:
        lower_bound = compute_score(candidates.at_least, candidates.item)
        above_threshold = np.flatnonzero(
            (lower_bound > threshold[candidates.probe])
            & (candidates.at_least >= rule.min_cosine)
        )
        probe = candidates.probe[above_threshold]
        lower_bound = lower_bound[above_threshold]
        kth = np.argsort(probe * score_range - lower_bound)[
            rank_in_runs(probe) == k - 1
        ]
        threshold[probe[kth]] = lower_bound[kth]

    for probes in cell.probe_groups(probe_batches, k):
        threshold = values(probes.rows, "floor", -np.inf).copy()
        for max_depth in _PRESCAN_DEPTHS:
            for candidates in probes.skim(compute_min_cosine(threshold), max_depth):
                update_threshold(threshold, candidates)
        for candidates in probes.candidates(compute_min_cosine(threshold)):
            update_threshold(threshold, candidates)
            may_meet_threshold = (
                compute_score(candidates.at_most, candidates.item)
                >= threshold[candidates.probe] - ROUNDING_TOLERANCE
            )
            is_candidate = (candidates.at_most >= rule.min_cosine) & may_meet_threshold
            probe, item = candidates.probe[is_candidate], candidates.item[is_candidate]
            cosine, n_common, _ = probes.multiply(probe, item)
            selected = np.flatnonzero(round_half_up(cosine) >= rule.min_cosine)
            selected = selected[
                np.lexsort(
                    (
                        -round_half_up(compute_score(cosine, item)[selected]),
                        probe[selected],
                    )
                )
            ]
            selected = selected[rank_in_runs(probe[selected]) < k]
            yield pa.record_batch(
                {
                    "id": probes.rows["id"].take(probe[selected]),
                    "other_id": cell.items.rows["id"].take(item[selected]),
                    "cosine": cosine[selected],
                    "n_common": n_common[selected],
                    "score": compute_score(cosine[selected], item[selected]),
                }
            )


def find_pairs_above_threshold(
    rule: ScoringRule, stock: pa.Table, probe_batches: Batches
) -> Iterator[Pairs]:
    """Yield all pairs that meet ``min_cosine``, with their cosine similarity.

    To avoid duplicates across cells, a pair is emitted only by the cell that owns its rarest shared term.
    """
    stock = stock.to_batches()
    cell = CellIndex(stock, rule.least_sought)
    for probes in cell.probe_groups(probe_batches):
        for candidates in probes.candidates(
            np.full(probes.rows.num_rows, rule.least_sought)
        ):
            is_candidate = candidates.at_most >= rule.min_cosine
            probe = candidates.probe[is_candidate]
            item = candidates.item[is_candidate]
            cosine, _, rarest_entry = probes.multiply(probe, item)
            is_match = (round_half_up(cosine) >= rule.min_cosine) & cell.owned[
                rarest_entry
            ]
            yield Pairs(
                probes.rows,
                cell.items.rows,
                probe[is_match],
                item[is_match],
                cosine[is_match],
            )
