"""Sampling segmentations without replacement: Gumbel top-k by A* search (Maddison et al., 2014; Kool et al., 2019).

Adding Gumbel noise to the log-probability of every segmentation and taking the top ``k`` is equivalent to sampling
without replacement. The noise is sampled top-down: the maximum perturbed score in a set of segmentations is a Gumbel
variable located at the set's log-probability, which the lattice computes exactly. The search heuristic is therefore
exact. A popped branch leads directly to its best segmentation, which is distributed like a random completion of it.
"""

from __future__ import annotations

import heapq
import itertools
import math
from dataclasses import dataclass

import numpy as np

from ridelens.llm.lattice import Lattice


@dataclass(frozen=True)
class Sample:
    """A sampled segmentation as lattice edges. ``log_inclusion`` is the log of its inclusion probability."""

    edges: np.ndarray
    log_probability: float
    perturbed_score: float
    log_inclusion: float


def sample_top_k(
    lattice: Lattice, completions: list[np.ndarray], rng: np.random.Generator
) -> list[Sample]:
    """Sample up to ``len(completions)`` distinct segmentations of one text, in descending order of perturbed score.

    ``completions`` are this text's slices of independent :meth:`Lattice.draw` results. Each sample consumes one.
    """
    search = _Search(lattice, rng)
    samples = [
        search.accept(
            completions[0].compress(completions[0] >= 0), 0, 0.0, rng.gumbel()
        )
    ]
    while search.agenda and len(samples) < len(completions):
        neg_score, _, path, depth, log_prefix, branch_edge = heapq.heappop(
            search.agenda
        )
        if branch_edge is None:
            search.split(path, depth, log_prefix, -neg_score)
        else:
            edges = search.descend(
                path.edges[:depth], branch_edge, completions[len(samples)]
            )
            samples.append(search.accept(edges, depth + 1, log_prefix, -neg_score))
    # The highest remaining score is the inclusion threshold that every sample had to exceed.
    threshold = -search.agenda[0][0] if search.agenda else -math.inf
    return [
        Sample(edges, log_p, score, _gumbel_log_survival(log_p - threshold))
        for edges, log_p, score in samples
    ]


@dataclass(frozen=True)
class _Path:
    edges: np.ndarray
    log_suffixes: np.ndarray


class _Search:
    """A* search state. ``agenda`` is a priority queue of subsets that partition the segmentations not yet sampled.

    Each subset shares the first ``depth`` edges of a sampled path. If it has a ``branch_edge``, it contains the
    segmentations that take that edge next. Otherwise it contains all that diverge from the path after the prefix.
    """

    def __init__(self, lattice: Lattice, rng: np.random.Generator):
        self.lattice = lattice
        self.random = rng
        self.agenda = []
        self.order = itertools.count()

    def accept(
        self, edges: np.ndarray, depth: int, log_prefix: float, score: float
    ) -> tuple[np.ndarray, float, float]:
        """Accept a subset's best segmentation and requeue the remainder with a lower score."""
        path = _Path(
            edges,
            np.cumsum(np.append(self.lattice.log_chance.take(edges), 0.0)[::-1])[::-1],
        )
        for log_mass, entry in self._rest(path, depth, log_prefix):
            self._push(self._score_below(log_mass, score), entry)
        return edges, path.log_suffixes[0], score

    def split(self, path: _Path, depth: int, log_prefix: float, score: float) -> None:
        """Split a subset on its next edge. One child, sampled by probability, inherits the score; the rest score lower."""
        lattice = self.lattice
        path_edge = int(path.edges[depth])
        node = int(lattice.first.searchsorted(path_edge, "right")) - 1
        children = self._rest(
            path, depth + 1, log_prefix + lattice.log_chance[path_edge]
        )
        for branch_edge in range(lattice.first[node], lattice.first[node + 1]):
            if branch_edge != path_edge:
                log_mass = log_prefix + lattice.log_chance[branch_edge]
                children.append((log_mass, (path, depth, log_mass, branch_edge)))
        best_child = max(children, key=lambda child: child[0] + self.random.gumbel())
        for child in children:
            self._push(
                score if child is best_child else self._score_below(child[0], score),
                child[1],
            )

    def descend(
        self, prefix: np.ndarray, branch_edge: int, completion: np.ndarray
    ) -> np.ndarray:
        """Sample the rest of the word after ``branch_edge``, then take the remaining words from ``completion``."""
        lattice, word_edges = self.lattice, [branch_edge]
        while (node := lattice.target[word_edges[-1]]) != lattice.end:
            edge = lattice.first[node]
            residual = self.random.random()
            while (residual := residual - lattice.chance[edge]) >= 0:
                edge += 1
            word_edges.append(edge)
        head = np.concatenate([prefix, word_edges])
        tail = completion[lattice.width.take(head).sum() :]
        return np.concatenate([head, tail.compress(tail >= 0)])

    def _rest(
        self, path: _Path, depth: int, log_prefix: float
    ) -> list[tuple[float, tuple]]:
        remaining_mass = -math.expm1(path.log_suffixes[depth])
        return (
            [(log_prefix + math.log(remaining_mass), (path, depth, log_prefix, None))]
            if remaining_mass > 0
            else []
        )

    def _score_below(self, log_mass: float, upper_bound: float) -> float:
        """Sample a Gumbel variable with location ``log_mass``, truncated at ``upper_bound``."""
        untruncated = log_mass + self.random.gumbel()
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )

    def _push(self, score: float, entry: tuple) -> None:
        heapq.heappush(self.agenda, (-score, next(self.order), *entry))


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that a Gumbel variable exceeds a threshold ``margin`` below its location."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
