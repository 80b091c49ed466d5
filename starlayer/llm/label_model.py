"""Estimate the accuracy of labelling rules from their agreement alone, using expectation-maximisation.

Implements Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979):
each row has a latent class, good or bad, and the rules vote independently given that class, each with its own
confusion matrix.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

# Rows are aggregated to one count per vote pattern. This limit caps the number of patterns at 531,441.
MAX_RULES = 12
# Vote pseudo-counts for each rule, by true class. They assume rules beat chance, which makes the classes identifiable.
PRIOR_VOTE_COUNTS = {
    GOOD: {BAD: 0.5, ABSTAIN: 4.5, GOOD: 5.0},
    BAD: {BAD: 4.0, ABSTAIN: 4.5, GOOD: 1.5},
}
PRIOR_CLASS_COUNTS = {GOOD: 4.0, BAD: 1.0}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: ``shares[c]`` is the prior of class c, and ``chances[rule][c][vote]`` is P(vote | c)."""

    shares: dict[int, float]
    chances: dict[str, dict[int, dict[int, float]]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        return {
            rule: sum(
                prior * vote_probs[label][label] for label, prior in self.shares.items()
            )
            / sum(
                prior * (1 - vote_probs[label][ABSTAIN])
                for label, prior in self.shares.items()
            )
            for rule, vote_probs in self.chances.items()
        }

    def log_odds(self) -> tuple[float, list[dict[int, float]]]:
        """Return the prior log-odds of ``GOOD`` and each rule's log-likelihood ratio for each vote."""
        weights = [
            {
                vote: math.log(vote_probs[GOOD][vote] / vote_probs[BAD][vote])
                for vote in VOTES
            }
            for vote_probs in self.chances.values()
        ]
        return math.log(self.shares[GOOD] / self.shares[BAD]), weights

    def probability_of_good(self, votes: Column) -> Column:
        """Return the posterior probability of ``GOOD`` given an array of votes in rule order."""
        prior, weights = self.log_odds()
        vote_weights = (
            F.lit([rule_weights[vote] for vote in VOTES])[votes[i] - BAD]
            for i, rule_weights in enumerate(weights)
        )
        return 1 / (1 + F.exp(-sum(vote_weights, F.lit(prior))))


def fit_label_model(
    votes_df: DataFrame,
    rules: Sequence[str],
    max_iterations: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit a model to the ``votes`` array column, stopping once no posterior changes by more than ``tolerance``."""
    if not 0 < len(rules) == len(set(rules)) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules, with different names")
    pattern_counts = {
        tuple(votes): count
        for votes, count in sorted(votes_df.groupBy("votes").count().collect())
    }
    model, posteriors = _m_step(rules, {}, {}), dict.fromkeys(pattern_counts, math.inf)
    for _ in range(max_iterations):
        previous, posteriors = posteriors, _e_step(model, pattern_counts)
        if all(
            abs(posteriors[pattern] - previous[pattern]) <= tolerance
            for pattern in pattern_counts
        ):
            break
        model = _m_step(rules, pattern_counts, posteriors)
    return model


def _e_step(
    model: LabelModel, pattern_counts: Mapping[tuple, int]
) -> dict[tuple, float]:
    prior, weights = model.log_odds()
    return {
        pattern: 1
        / (
            1
            + math.exp(
                -prior
                - sum(
                    rule_weights[vote]
                    for rule_weights, vote in zip(weights, pattern, strict=True)
                )
            )
        )
        for pattern in pattern_counts
    }


def _m_step(
    rules: Sequence[str],
    pattern_counts: Mapping[tuple, int],
    posteriors: Mapping[tuple, float],
) -> LabelModel:
    class_counts = dict(PRIOR_CLASS_COUNTS)
    vote_counts = {
        rule: {label: dict(counts) for label, counts in PRIOR_VOTE_COUNTS.items()}
        for rule in rules
    }
    for pattern, count in pattern_counts.items():
        for label, expected_count in (
            (GOOD, count * posteriors[pattern]),
            (BAD, count * (1 - posteriors[pattern])),
        ):
            class_counts[label] += expected_count
            for rule, vote in zip(rules, pattern, strict=True):
                vote_counts[rule][label][vote] += expected_count
    vote_probs = {
        rule: {label: _normalise_counts(counts) for label, counts in by_class.items()}
        for rule, by_class in vote_counts.items()
    }
    return LabelModel(_normalise_counts(class_counts), vote_probs)


def _normalise_counts(counts: Mapping[int, float]) -> dict[int, float]:
    return {key: count / sum(counts.values()) for key, count in counts.items()}
