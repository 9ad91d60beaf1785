"""Estimate, without labels, the accuracy of rules that vote good, vote bad or abstain.

Uses the Dawid and Skene (1979) model. Each document has a latent class, good or bad. Votes are
conditionally independent given the class, and each rule has one accuracy per class. Abstentions
carry no information. Fitting uses only the counts per vote pattern, a sufficient statistic.
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_WEIGHT = 10

_MAX_PASSES = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on each class."""

    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The log-odds that a document is good when every rule abstains."""
        return float(np.log(self.share_good / (1 - self.share_good)))

    def weights(self, vote: int) -> np.ndarray:
        """Return each rule's log-odds contribution for the given vote, GOOD or BAD."""
        good_accuracy = self.accuracy_on_good
        bad_accuracy = self.accuracy_on_bad
        return np.log(
            good_accuracy / (1 - bad_accuracy)
            if vote == GOOD
            else (1 - good_accuracy) / bad_accuracy
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        evidence = sum((votes == vote) @ self.weights(vote) for vote in (GOOD, BAD))
        return 1 / (1 + np.exp(-self.prior_log_odds - evidence))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns and their `counts`.

    Rules are constrained to be no worse than chance. This prevents label switching and gives
    uninformative rules zero weight.
    """
    n_rules = patterns.shape[1]
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    voted = voted_good | voted_bad

    def smooth_rate(successes, trials, prior: float):
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    model = LabelModel(
        _PRIOR_GOOD_FRACTION,
        np.full(n_rules, _PRIOR_ACCURACY_ON_GOOD),
        np.full(n_rules, _PRIOR_ACCURACY_ON_BAD),
    )
    posterior = model.posterior(patterns)
    for _ in range(_MAX_PASSES):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        good_accuracy = smooth_rate(
            good_counts @ voted_good, good_counts @ voted, _PRIOR_ACCURACY_ON_GOOD
        )
        bad_accuracy = smooth_rate(
            bad_counts @ voted_bad, bad_counts @ voted, _PRIOR_ACCURACY_ON_BAD
        )
        good_fraction = smooth_rate(
            good_counts.sum(), counts.sum(), _PRIOR_GOOD_FRACTION
        )
        model = LabelModel(
            float(good_fraction),
            good_accuracy,
            np.maximum(bad_accuracy, 1 - good_accuracy),
        )
        prev_posterior = posterior
        posterior = model.posterior(patterns)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model
