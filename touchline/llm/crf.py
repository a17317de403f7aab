"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import numpy as np

from touchline.llm.batches import concat_ranges

# Longer sequences are split into rows of this many elements, so long and short sequences can be batched together.
ROW_STEPS = 128
# A message has converged once its relative change is below this tolerance, which is close to float32 precision.
_CONVERGENCE_TOLERANCE = 1e-5


class Posterior:
    """Posterior label probabilities for a batch of concatenated sequences.

    `scores` has shape (labels, elements), `lengths` splits its columns into sequences, and
    `transitions[a, b]` scores the transition from label a to label b. Both passes are vectorized over rows of up to
    `row_steps` elements and normalize at every step to prevent underflow. Messages are then propagated across row
    boundaries until they converge, so the result matches the unsplit sequence regardless of `row_steps`.
    """

    def __init__(
        self,
        scores: np.ndarray,
        lengths: np.ndarray,
        transitions: np.ndarray,
        row_steps: int = ROW_STEPS,
    ):
        n_rows = -(-lengths // row_steps)
        row_offsets = concat_ranges(0, n_rows) * row_steps
        lengths = np.minimum(np.repeat(lengths, n_rows) - row_offsets, row_steps)
        n_labels = len(scores)
        n_steps = int(lengths.max(initial=0))
        self._continuing = np.flatnonzero(row_offsets)
        self._present = np.arange(n_steps) < lengths[:, None]
        self._moves = np.exp(transitions - transitions.max()).astype(np.float32)
        padded = np.ones((n_labels, len(lengths), n_steps), np.float32)
        for label_potentials, values in zip(
            padded, np.exp(scores - scores.max(axis=0))
        ):
            label_potentials[self._present] = values
        self._potentials = np.ascontiguousarray(padded.transpose(2, 0, 1))

        self._forward, self._backward = self._potentials.copy(), np.ones_like(
            self._potentials
        )
        for step in range(1, n_steps):
            alpha = self._potentials[step] * (self._moves.T @ self._forward[step - 1])
            self._forward[step] = alpha / alpha.sum(axis=0)
        for step in range(n_steps - 1, 0, -1):
            beta = self._moves @ (self._potentials[step] * self._backward[step])
            self._backward[step - 1] = np.where(
                self._present[:, step], beta / beta.sum(axis=0), 1
            )
        self._carry_forward()
        self._carry_backward()

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each element, with the same shape as `scores`."""
        joint = np.array(
            [
                label_joint.T[self._present]
                for label_joint in (self._forward * self._backward).swapaxes(0, 1)
            ]
        )
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition."""

        def compute_counts(
            alpha: np.ndarray, next_weighted_beta: np.ndarray, mask: np.ndarray | bool
        ) -> np.ndarray:
            weight = mask / (alpha * (self._moves @ next_weighted_beta)).sum(axis=1)
            return (
                np.einsum("tas,tbs->ab", alpha * weight[:, None], next_weighted_beta)
                * self._moves
            )

        weighted_beta = self._potentials * self._backward
        rows = self._continuing
        boundary_counts = compute_counts(
            self._forward[-1:, :, rows - 1], weighted_beta[:1, :, rows], True
        )
        return (
            compute_counts(self._forward[:-1], weighted_beta[1:], self._present.T[1:])
            + boundary_counts
        )

    def _carry_forward(self) -> None:
        rows = self._continuing
        while len(rows):
            message = self._forward[-1][:, rows - 1]
            for potentials, stored_messages in zip(self._potentials, self._forward):
                rows, message = _update_messages(
                    stored_messages,
                    rows,
                    potentials[:, rows] * (self._moves.T @ message),
                )
                if not len(rows):
                    return
            rows = np.intersect1d(rows + 1, self._continuing)

    def _carry_backward(self) -> None:
        rows = self._continuing - 1
        while len(rows):
            weighted_beta = (
                self._potentials[0][:, rows + 1] * self._backward[0][:, rows + 1]
            )
            for potentials, stored_messages in zip(
                self._potentials[::-1], self._backward[::-1]
            ):
                rows, message = _update_messages(
                    stored_messages, rows, self._moves @ weighted_beta
                )
                if not len(rows):
                    return
                weighted_beta = potentials[:, rows] * message
            rows = np.intersect1d(rows, self._continuing) - 1


def _update_messages(
    stored_messages: np.ndarray, rows: np.ndarray, message: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize and store the messages for `rows`. Return the rows that have not converged and their messages."""
    message = message / message.sum(axis=0)
    changed = (
        np.abs(message - stored_messages[:, rows]) > _CONVERGENCE_TOLERANCE * message
    ).any(axis=0)
    stored_messages[:, rows] = message
    return rows[changed], message[:, changed]
