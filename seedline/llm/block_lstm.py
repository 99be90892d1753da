"""A small bidirectional LSTM for binary sequence labeling."""

from collections.abc import Iterable, Sequence

import numpy as np

Weights = dict[str, np.ndarray]

_MAX_CELLS = 8192


class BiLstm:
    """A dense embedding layer, forward and backward LSTMs, and a linear output over all three.

    Arrays have shape (time, direction, batch, hidden). Sequences are right-padded in both
    directions, so padding never affects a valid timestep.
    """

    def __init__(self, n_inputs: int, rng: np.random.Generator, width: int = 16):
        def init_normal(*shape: int, scale: float = width**-0.5) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        # Gate order is input, forget, output, candidate. The positive forget bias makes the cells
        # retain their state early in training.
        bias = np.tile(np.repeat(np.float32([0, 2, 0, 0]), width), (2, 1, 1))
        self.weights: Weights = {
            "embed": init_normal(n_inputs, width, scale=0.05),
            "input": init_normal(2, width, 4 * width),
            "recurrent": init_normal(2, width, 4 * width),
            "bias": bias,
            "vote": init_normal(3 * width),
        }

    def logits(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the positive-class logit at each timestep, batching sequences by length."""
        results = [np.zeros(0)] * len(sequences)
        pending = sorted(
            range(len(sequences)), key=lambda index: -len(sequences[index])
        )
        while pending and (max_len := len(sequences[pending[0]])):
            batch_size = max(_MAX_CELLS // max_len, 1)
            batch, pending = pending[:batch_size], pending[batch_size:]
            logits = _ForwardPass(
                self.weights, [sequences[index] for index in batch]
            ).logits
            for column, index in enumerate(batch):
                results[index] = logits[: len(sequences[index]), column]
        return results

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> Weights:
        """Compute the gradient of the mean log loss over all timesteps."""
        forward = _ForwardPass(self.weights, sequences)
        mask = _pad_sequences(
            [np.ones(len(seq_labels), np.float32) for seq_labels in labels]
        )
        return forward.backward(
            (_sigmoid(forward.logits) - _pad_sequences(labels)) * mask / mask.sum()
        )

    def fit(
        self, batches: Iterable[tuple[Sequence, Sequence]], lrs: Iterable[float]
    ) -> None:
        """Run one Adam step per (sequences, labels) batch, with its learning rate from ``lrs``."""
        exp_avg, exp_avg_sq = ({name: 0.0 for name in self.weights} for _ in range(2))
        for step, (lr, batch) in enumerate(zip(lrs, batches), 1):
            for name, gradient in self.gradients(*batch).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                denominator = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-4
                self.weights[name] -= lr * exp_avg[name] / (1 - 0.9**step) / denominator


class _ForwardPass:
    """A forward pass over one batch, caching activations for backpropagation through time."""

    def __init__(self, weights: Weights, sequences: Sequence[np.ndarray]):
        self.weights = weights
        self.features = _pad_sequences(sequences)
        lengths = np.array(list(map(len, sequences)))
        steps = np.arange(len(self.features))[:, None]
        self.mirror = np.where(steps < lengths, lengths - 1 - steps, steps), np.arange(
            len(lengths)
        )
        self.embedded = np.tanh(self.features @ weights["embed"])
        self.inputs = np.stack([self.embedded, self.embedded[self.mirror]], axis=1)
        self.gates = self.inputs @ weights["input"] + weights["bias"]
        shape = (len(steps) + 1, *self.inputs.shape[1:])
        width = self.inputs.shape[-1]
        self.states, self.cells = np.zeros((2, *shape), self.gates.dtype)
        for t, gates in enumerate(self.gates):
            gates += self.states[t] @ weights["recurrent"]
            gates[..., :-width] = _sigmoid(gates[..., :-width])
            gates[..., -width:] = np.tanh(gates[..., -width:])
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            self.cells[t + 1] = forget_gate * self.cells[t] + in_gate * candidate
            self.states[t + 1] = out_gate * np.tanh(self.cells[t + 1])
        fwd_states = self.states[1:, 0]
        bwd_states = self.states[1:, 1][self.mirror]
        self.voters = np.concatenate([self.embedded, fwd_states, bwd_states], axis=-1)
        self.logits = self.voters @ weights["vote"]

    def backward(self, d_logits: np.ndarray) -> Weights:
        weights = self.weights
        d_embedded, d_fwd, d_bwd = np.split(
            d_logits[..., None] * weights["vote"], 3, axis=-1
        )
        d_states = np.stack([d_fwd, d_bwd[self.mirror]], axis=1)
        d_gates = np.empty_like(self.gates)
        d_state = 0
        d_cell = 0
        for t in reversed(range(len(self.gates))):
            in_gate, forget_gate, out_gate, candidate = _split_gates(self.gates[t])
            cell_tanh = np.tanh(self.cells[t + 1])
            d_state = d_state + d_states[t]
            d_cell = d_cell + d_state * out_gate * (1 - cell_tanh**2)
            d_in_gate, d_forget_gate, d_out_gate, d_candidate = _split_gates(d_gates[t])
            d_in_gate[:] = d_cell * candidate * in_gate * (1 - in_gate)
            d_forget_gate[:] = d_cell * self.cells[t] * forget_gate * (1 - forget_gate)
            d_out_gate[:] = d_state * cell_tanh * out_gate * (1 - out_gate)
            d_candidate[:] = d_cell * in_gate * (1 - candidate**2)
            d_state = d_gates[t] @ weights["recurrent"].swapaxes(1, 2)
            d_cell = d_cell * forget_gate
        d_inputs = d_gates @ weights["input"].swapaxes(1, 2)
        d_embedded = d_embedded + d_inputs[:, 0] + d_inputs[:, 1][self.mirror]
        sum_axes = ((0, 1), (0, 1))
        return {
            "embed": np.tensordot(
                self.features, d_embedded * (1 - self.embedded**2), sum_axes
            ),
            "input": (self.inputs.swapaxes(2, 3) @ d_gates).sum(axis=0),
            "recurrent": (self.states[:-1].swapaxes(2, 3) @ d_gates).sum(axis=0),
            "bias": d_gates.sum(axis=(0, 2))[:, None],
            "vote": np.tensordot(d_logits, self.voters, sum_axes),
        }


def _pad_sequences(sequences: Sequence[np.ndarray]) -> np.ndarray:
    shape = (max(map(len, sequences)), len(sequences), *sequences[0].shape[1:])
    padded = np.zeros(shape, np.float32)
    for column, sequence in enumerate(sequences):
        padded[: len(sequence), column] = sequence
    return padded


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    width = gates.shape[-1] // 4
    return [gates[..., start : start + width] for start in range(0, 4 * width, width)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
