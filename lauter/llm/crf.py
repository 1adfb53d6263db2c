"""Forward-backward inference for a batch of linear chains concatenated into one array."""

from dataclasses import dataclass

import numpy as np

# The array is split into lanes of this length, and each step is vectorized across all lanes.
_LANE_LENGTH = 128


@dataclass(frozen=True)
class Chains:
    """Potentials and forward-backward messages for a batch of chains.

    All fields except ``moves`` and ``first`` have shape (n_labels, n_positions).
    """

    evidence: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    moves: np.ndarray
    first: np.ndarray

    @classmethod
    def solve(
        cls, emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ) -> "Chains":
        """Run inference on emission and transition scores. ``is_start`` marks each chain's start."""
        evidence = np.exp(emissions - emissions.max(axis=0))
        transition_matrix = np.exp(transitions)
        forward = _forward_messages(evidence, transition_matrix, is_start)
        backward = _forward_messages(
            evidence[:, ::-1], transition_matrix.T, np.roll(is_start, -1)[::-1]
        )[:, ::-1]
        return cls(evidence, forward, backward, transition_matrix, is_start)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        belief = self.forward * self.evidence * self.backward
        return belief / belief.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_positions = np.flatnonzero(~self.first)
        prev_belief = (self.forward * self.evidence)[:, next_positions - 1]
        next_belief = (self.evidence * self.backward)[:, next_positions]
        normalizer = (prev_belief * (self.moves @ next_belief)).sum(axis=0)
        return self.moves * ((prev_belief / normalizer) @ next_belief.T)


def _forward_messages(
    evidence: np.ndarray, transition_matrix: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized forward message into each position.

    A lane's incoming message depends on the previous lane, so sweeps repeat until those messages
    converge. Two sweeps almost always suffice, as the initial message's influence decays quickly.
    """
    n_labels, length = evidence.shape
    padding = -length % _LANE_LENGTH
    evidence = np.pad(evidence, [(0, 0), (0, padding)], constant_values=1)
    evidence = evidence.reshape(n_labels, -1, _LANE_LENGTH).transpose(2, 0, 1).copy()
    is_start = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(-1, _LANE_LENGTH)
        .T.copy()
    )
    messages = np.empty_like(evidence)
    incoming = np.ones_like(evidence[0])
    while True:
        message = incoming
        for step in range(_LANE_LENGTH):
            messages[step] = np.where(is_start[step], 1, message)
            belief = messages[step] * evidence[step]
            message = transition_matrix.T @ (belief / belief.sum(axis=0))
        prev_incoming = incoming
        incoming = np.roll(message, 1, axis=1)
        if np.allclose(prev_incoming, incoming, rtol=1e-10, atol=0):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
