"""Lexicon and regex voters (labelling functions). Each abstains (0), or reports one match (1) or several (2)."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.text import KeySet
from shelfwise.llm.toxicity import cues

NUM_GRADES = 3
MAX_VOTERS = 39

# Seed lexicons of abusive English words. Other languages and new slang are induced from labelled texts.
LEXICONS = {
    "name_calling": "bastard clown cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons".split(),
    "contempt": "brainless disgusting dumb idiotic pathetic repulsive stupid ugly vile worthless".split(),
    "dehumanising": "degenerate filth garbage parasite parasites scum scumbag subhuman trash vermin".split(),
    "profanity": "asshole bitch bullshit cunt dickhead fuck fucker fucking motherfucker shit slut whore".split(),
}

# Patterns for abusive phrases, in RE2 syntax.
PATTERNS = {
    "attack": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:dumb|idiot|loser|moron|pathetic|stupid|worthless)",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat) (?:you|yourself)|go to hell|drop dead|shut up|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|[i1]d[i1]0t|stup[1!]d|m0r[o0]n)",
    "shouting": r"[A-Z]{4,}!{2,}",
}

_INDUCED_PRECISIONS = {
    "induced_certain": 0.95,
    "induced_likely": 0.7,
    "induced_doubtful": 0.0,
}

# Exceeds the maximum gain from a single text.
_MIN_GAIN = cues.MAX_OCCURRENCES + 1


class Voters:
    """A collection of voters built from lexicons (arrays of cues) and regex patterns."""

    def __init__(self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]):
        self.names = (*lexicons, *patterns)
        if not 0 < len(self.names) <= MAX_VOTERS:
            raise ValueError(f"there must be from 1 to {MAX_VOTERS} voters")
        self.patterns = tuple(patterns.values())
        self.cues = KeySet(np.concatenate([np.zeros(0, np.uint64), *lexicons.values()]))
        self.listed = [
            np.isin(self.cues.keys, lexicon) for lexicon in lexicons.values()
        ]
        self.place_values = NUM_GRADES ** np.arange(len(self.names))

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return each text's votes packed into one base-``NUM_GRADES`` integer."""
        hits = cues.find(texts, self.cues)
        match_counts = [
            np.bincount(hits.row, hits.count * mask[hits.cue], len(texts))
            for mask in self.listed
        ]
        match_counts += [
            pc.count_substring_regex(texts, pattern).fill_null(0).to_numpy()
            for pattern in self.patterns
        ]
        return pa.array(
            self.place_values
            @ np.minimum(match_counts, NUM_GRADES - 1).astype(np.int64)
        )

    def votes(self, packed_votes: np.ndarray) -> np.ndarray:
        """Unpack the output of ``ballots`` into a matrix with one column per voter."""
        return packed_votes[:, None] // self.place_values % NUM_GRADES

    def votes_on_own_cues(self) -> np.ndarray:
        """Return, for each cue in ``self.cues``, the votes on a synthetic text that repeats only that cue."""
        votes = np.zeros((len(self.cues.keys), len(self.names)), dtype=np.int64)
        for voter, mask in enumerate(self.listed):
            votes[mask, voter] = NUM_GRADES - 1
        return votes


def induce_lexicons(
    examples: cues.TrainingExamples, candidates: np.ndarray
) -> dict[str, np.ndarray]:
    """Build lexicons of decreasing precision from ``candidates`` by sequential covering of labelled examples.

    A text is covered once it contains enough selected cues. Each step greedily selects the cue with the
    highest gain on uncovered texts: hits in toxic texts minus hits in clean ones. This favours words that
    make a text toxic over words that merely co-occur with them.
    """
    row, cue, count = examples.hits

    def sum_by_cue(weights: np.ndarray) -> np.ndarray:
        return np.bincount(cue, count * weights[row], len(candidates))

    selected = np.zeros(len(candidates), dtype=bool)
    hit_counts = np.zeros(len(examples.n))
    while True:
        gain = (
            sum_by_cue(
                (2 * examples.toxic - examples.n) * (hit_counts < cues.MAX_OCCURRENCES)
            )
            * ~selected
        )
        if gain.max(initial=0) < _MIN_GAIN:
            break
        # Longer stems sort later, so this breaks ties in favour of the most specific cue.
        selected[np.flatnonzero(gain == gain.max())[-1]] = True
        hit_counts = np.bincount(row, count * selected[cue], len(examples.n))

    tier = np.digitize(
        sum_by_cue(examples.toxic) / sum_by_cue(examples.n),
        list(_INDUCED_PRECISIONS.values()),
    )
    lexicons = {
        name: candidates[selected & (tier == i)]
        for i, name in enumerate(_INDUCED_PRECISIONS)
    }
    return {name: lexicon for name, lexicon in lexicons.items() if len(lexicon)}
