"""A bidirectional LSTM with a linear-chain CRF output layer (Huang et al., 2015), in NumPy.

Arrays are laid out as (time, direction, feature, sequence), so one time step in both directions over a
whole batch takes a few operations on contiguous memory. Gates use the softsign x / (1 + |x|) instead of
exponentials, which makes a step several times cheaper. Tag 0 means outside any span, and implicitly
precedes and follows every sequence.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from cardsieve.llm.arrays import run_offsets

OUTSIDE_TAG = 0


@dataclass(frozen=True)
class Network:
    """The parameters of a tagger, or their gradients.

    Attributes:
        embedding: (features, symbols).
        gates: (direction, 4 * hidden, hidden + features + 1), for the input, forget and output gates and the cell.
        output: (direction, tags, hidden), the projection from hidden states to emission scores.
        bias: (tags, 1).
        transitions: (tags, tags), the transition score from one tag to the next.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls,
        n_symbols: int,
        n_tags: int,
        n_features: int,
        n_hidden: int,
        rng: np.random.Generator,
    ) -> "Network":
        """Initialize the weights randomly, with a positive forget gate bias."""
        gates = rng.normal(
            0,
            (n_hidden + n_features) ** -0.5,
            (2, 4 * n_hidden, n_hidden + n_features + 1),
        )
        gates[:, n_hidden : 2 * n_hidden, -1] = 1.5
        embedding = rng.normal(0, 0.5, (n_features, n_symbols))
        output = rng.normal(0, 0.3, (2, n_tags, n_hidden))
        parameters = (
            embedding,
            gates,
            output,
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores of shape (time, tag, sequence) for symbols of shape (time, sequence).

        If `cache` is given, each step's activations are appended to it for use by `gradients`.
        """
        (seq_len, batch_size), n_hidden, dtype = (
            symbols.shape,
            self.output.shape[2],
            self.gates.dtype,
        )
        inputs = np.ones((2, self.gates.shape[2], batch_size), dtype)
        inputs[:, :n_hidden] = 0
        cell = np.zeros((2, n_hidden, batch_size), dtype)
        scores = np.zeros((seq_len, len(self.bias), batch_size), dtype) + self.bias
        embedded = self.embedding.take(symbols, axis=1)
        for step in range(seq_len):
            inputs[0, n_hidden:-1], inputs[1, n_hidden:-1] = (
                embedded[:, step],
                embedded[:, -1 - step],
            )
            gates = _softsign(self.gates @ inputs)
            gates[:, : 3 * n_hidden] += 1
            gates[:, : 3 * n_hidden] *= 0.5
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_activation = _softsign(cell)
            state = output_gate * cell_activation
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, cell_activation, state))
            inputs[:, :n_hidden] = state
            forward, backward = self.output @ state
            scores[step] += forward
            scores[-1 - step] += backward
        return scores

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the negative log-likelihood and its gradients. Both inputs have shape (time, sequence)."""
        cache, n_hidden = [], self.output.shape[2]
        loss, d_scores, d_transitions = _crf_loss(
            self.emissions(symbols, cache), self.transitions, tags
        )
        inputs, gates, prev_cell, cell_activation, states = map(np.stack, zip(*cache))
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = self.output.transpose(0, 2, 1) @ d_scores
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        d_state_d_cell = output_gate * _softsign_derivative(cell_activation)
        # Local derivatives with respect to the gate pre-activations. The loop multiplies in the upstream gradients.
        gate_pairs = (
            (input_gate, candidate),
            (forget_gate, prev_cell),
            (output_gate, cell_activation),
        )
        local_grads = [
            value * _softsign_derivative(2 * gate - 1) / 2 for gate, value in gate_pairs
        ]
        d_gates = np.concatenate(
            [*local_grads, input_gate * _softsign_derivative(candidate)], axis=2
        )
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_recurrent = 0
        for step in reversed(range(len(symbols))):
            d_state = d_states[step] + d_recurrent
            d_cell = d_cell + d_state * d_state_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_inputs[step] = self.gates.transpose(0, 2, 1) @ d_gates[step]
            d_cell = d_cell * forget_gate[step]
            d_recurrent = d_inputs[step, :, :n_hidden]
        d_embedded = (
            d_inputs[:, 0, n_hidden:-1] + d_inputs[::-1, 1, n_hidden:-1]
        ).transpose(1, 0, 2)
        return loss, Network(
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), self.embedding.shape[1])
                    for row in d_embedded
                ]
            ),
            (d_gates @ inputs.transpose(0, 1, 3, 2)).sum(axis=0),
            (d_scores @ states.transpose(0, 1, 3, 2)).sum(axis=0),
            d_scores[:, 0].sum(axis=(0, 2))[:, None],
            d_transitions,
        )

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int, rate: float
    ) -> None:
        """Train in place with Adam for `steps` batches, decaying the learning rate towards zero."""
        parameters = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(p) for p in parameters] for _ in range(2)
        )
        for step, (symbols, tags) in zip(range(1, steps + 1), batches):
            gradients = list(vars(self.gradients(symbols, tags)[1]).values())
            scale = 1 / max(
                np.sqrt(sum(np.square(g).sum() for g in gradients)), symbols.shape[1]
            )
            step_size = (
                rate
                * min(1, 2 * (1 - (step - 1) / steps))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for parameter, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient * scale - m)
                v += 0.01 * (np.square(gradient * scale) - v)
                parameter -= step_size * m / (np.sqrt(v) + 1e-8)

    def best_tags(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Viterbi-decode the tags of concatenated sequences. `scores` has shape (tag, position).

        An optimal path leaves the outside tag only for runs that score at least as much as staying outside.
        Prefix sums of an upper bound on each position's gain identify where such a run is possible. Only
        those short candidate segments are decoded, in a single batch.
        """
        transitions = self.transitions - self.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        max_gain = (scores[1:] + transitions.max(axis=0)[1:, None]).max(
            axis=0
        ) - scores[OUTSIDE_TAG]
        prefix_sums = np.append(0, np.cumsum(max_gain, dtype=float))
        max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        candidates = np.flatnonzero(
            max_run_gain + transitions[1:, OUTSIDE_TAG].max() >= 0
        )
        segment_ids = (
            candidates
            - np.arange(len(candidates))
            + np.searchsorted(starts, candidates, side="right")
        )
        tags = np.full(scores.shape[1], OUTSIDE_TAG, np.int8)
        tags[candidates] = _viterbi(
            scores[:, candidates].T, transitions, run_offsets(segment_ids)
        )
        return tags


def _softsign(values: np.ndarray) -> np.ndarray:
    result = np.abs(values)
    result += 1
    return np.divide(values, result, out=result)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its outputs."""
    return np.square(1 - np.abs(activations))


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    n_hidden = gates.shape[-2] // 4
    return [
        gates[..., start : start + n_hidden, :]
        for start in range(0, 4 * n_hidden, n_hidden)
    ]


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood and its score and transition gradients with the forward-backward algorithm."""
    seq_len, n_tags, batch_size = scores.shape
    max_scores = scores.max(axis=1, keepdims=True)
    exp_transitions = np.exp(transitions.astype(float))
    outside = np.eye(n_tags)[:, [OUTSIDE_TAG] * batch_size]
    exp_emissions = np.concatenate(
        [np.exp((scores - max_scores).astype(float)), [outside]]
    )
    alpha = np.empty((seq_len + 2, n_tags, batch_size))
    normalizers = np.empty((seq_len + 1, 1, batch_size))
    alpha[0] = outside
    for step in range(seq_len + 1):
        unnormalized = exp_transitions.T @ alpha[step] * exp_emissions[step]
        normalizers[step] = unnormalized.sum(axis=0)
        alpha[step + 1] = unnormalized / normalizers[step]
    weighted_beta = exp_emissions / normalizers
    beta = np.ones_like(alpha)
    for step in reversed(range(seq_len + 1)):
        weighted_beta[step] *= beta[step + 1]
        beta[step] = exp_transitions @ weighted_beta[step]
    path = np.pad(tags, ((1, 1), (0, 0)), constant_values=OUTSIDE_TAG).astype(int)
    observed = np.bincount(
        (path[:-1] * n_tags + path[1:]).ravel(), minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    one_hot = tags[:, None] == np.arange(n_tags)[:, None]
    loss = (
        np.log(normalizers).sum()
        + max_scores.sum()
        - scores[one_hot].sum()
        - (observed * transitions).sum()
    )
    expected = (alpha[:-1] @ weighted_beta.transpose(0, 2, 1)).sum(
        axis=0
    ) * exp_transitions
    return (
        float(loss),
        ((alpha * beta)[1:-1] - one_hot).astype(scores.dtype),
        expected - observed,
    )


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the best path through each segment of `scores` (position, tag), vectorized across segments."""
    order = np.argsort(-np.diff(offsets))
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    # Segments are sorted by descending length, so those still active at any step form a prefix.
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, OUTSIDE_TAG] = 0
    backpointers = np.empty(scores.shape, np.int8)
    tags = np.empty(len(scores), np.int8)
    for step, n in enumerate(active_counts):
        path_scores = best_scores[:n, None, :] + transitions.T
        backpointers[starts[:n] + step] = path_scores.argmax(axis=2)
        best_scores[:n] = path_scores.max(axis=2) + scores[starts[:n] + step]
    current_tags = (best_scores + transitions[:, OUTSIDE_TAG]).argmax(axis=1)
    for step, n in reversed(list(enumerate(active_counts))):
        tags[starts[:n] + step] = current_tags[:n]
        current_tags[:n] = backpointers[starts[:n] + step, current_tags[:n]]
    return tags
