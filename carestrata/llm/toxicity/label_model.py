"""A generative model of labeling function (LF) votes on clean and toxic documents.

Given the latent label, each vote depends on at most one other vote, so correlated LFs are not
double-counted. The dependencies form the maximum spanning tree over pairwise mutual information
(Chow and Liu, 1968). The tree and its probabilities are estimated jointly by expectation
maximisation (EM).
"""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from carestrata.llm.toxicity.voters import NUM_VOTE_LEVELS

_SMOOTHING = 0.01
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """A Chow-Liu tree over LFs. The first LF is the root and is its own parent.

    ``tables[v][label, a, b]`` is the joint probability, given the label, that LF ``v`` votes ``b``
    and its parent votes ``a``.
    """

    prior: np.ndarray
    parents: list[int]
    tables: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        unlabelled: np.ndarray,
        labelled: np.ndarray,
        max_iter: int = 100,
    ) -> Self:
        """Fit the model on the distinct rows of ``votes`` and the document counts for each row.

        ``labelled`` has one row of counts for known clean documents and one for known toxic ones.
        Their labels stay fixed, and the counts may all be 0. Unlabelled documents are initialized
        as toxic if any vote is above 1.
        """
        initial_prob = np.where(votes.max(axis=1, initial=0) > 1, 0.9, 0.001)
        toxic_prob = (labelled[1] + initial_prob) / (labelled.sum(axis=0) + 1)
        for _ in range(max_iter):
            model = cls._most_likely(
                votes, labelled + unlabelled * np.stack((1 - toxic_prob, toxic_prob))
            )
            previous_prob = toxic_prob
            toxic_prob = model.posterior(votes)
            if (
                unlabelled @ np.abs(toxic_prob - previous_prob)
                <= _TOLERANCE * unlabelled.sum()
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic label for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior[1] / self.prior[0]))
        for lf, (parent, table) in enumerate(
            zip(self.parents, self.tables, strict=True)
        ):
            if lf == parent:
                clean_likelihood, toxic_likelihood = table.sum(axis=1)[:, votes[:, lf]]
            else:
                conditional = table / table.sum(axis=2, keepdims=True)
                clean_likelihood, toxic_likelihood = conditional[
                    :, votes[:, parent], votes[:, lf]
                ]
            log_odds += np.log(toxic_likelihood / clean_likelihood)
        return np.exp(-np.logaddexp(0, -log_odds))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each LF, treating any vote above 0 as toxic."""
        zero_vote_prob = np.array([table[:, :, 0].sum(axis=1) for table in self.tables])
        return self.prior[0] * zero_vote_prob[:, 0] + self.prior[1] * (
            1 - zero_vote_prob[:, 1]
        )

    def correlations(self) -> dict[tuple[int, int], float]:
        """Return the mutual information of each (parent, LF) pair given the label, in nats."""
        return {
            (parent, lf): _mutual_information(self.tables[lf], self.prior)
            for lf, parent in enumerate(self.parents)
            if lf != parent
        }

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> Self:
        n_lfs = votes.shape[1]
        prior = (weights.sum(axis=1) + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)

        def estimate_joint(first_lf: int, second_lf: int) -> np.ndarray:
            cells = votes[:, first_lf] * NUM_VOTE_LEVELS + votes[:, second_lf]
            counts = (
                np.array(
                    [np.bincount(cells, row, NUM_VOTE_LEVELS**2) for row in weights]
                )
                + _SMOOTHING
            )
            return (counts / counts.sum(axis=1, keepdims=True)).reshape(
                2, NUM_VOTE_LEVELS, NUM_VOTE_LEVELS
            )

        mutual_info = np.zeros((n_lfs, n_lfs))
        for a, b in combinations(range(n_lfs), 2):
            mutual_info[a, b] = mutual_info[b, a] = _mutual_information(
                estimate_joint(a, b), prior
            )
        parents = {0: 0}
        while len(parents) < n_lfs:
            edges = [(a, b) for a in parents for b in range(n_lfs) if b not in parents]
            parent, lf = max(edges, key=lambda edge: mutual_info[edge])
            parents[lf] = parent
        ordered_parents = [parents[lf] for lf in range(n_lfs)]
        return cls(
            prior,
            ordered_parents,
            [estimate_joint(parent, lf) for lf, parent in enumerate(ordered_parents)],
        )


def _mutual_information(joint: np.ndarray, prior: np.ndarray) -> float:
    marginal_product = joint.sum(axis=2, keepdims=True) * joint.sum(
        axis=1, keepdims=True
    )
    return float(prior @ (joint * np.log(joint / marginal_product)).sum(axis=(1, 2)))
