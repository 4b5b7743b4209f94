"""A bidirectional GRU (Cho et al., 2014) that classifies each byte of fixed-length windows.

Windows are the columns of a `(position, window)` array. Each time step processes both directions of all windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Pads the last window of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Maps each byte to its input embedding row. Uppercase ASCII letters share the rows of their lowercase forms.
_BYTE_TO_INPUT_INDEX = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(
    np.intp
)


class StepActivations(NamedTuple):
    """Activations of one time step, as `(direction, window, unit)` arrays."""

    previous: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """GRU weights. Gates are ordered reset, update, candidate (`proposal`), and each direction has 256 input rows."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> "Network":
        shapes = [
            (3, 512, units),
            (3, 2, units, units),
            (2, num_labels, units),
            (num_labels, 1),
        ]
        network = cls(
            *[rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
        )
        # Bias the update gates toward keeping the previous state, so gradients reach distant bytes early in training.
        network.inputs[1] += np.linspace(-0.5, 1.5, units, dtype=np.float32)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape `(position, label, window)`."""
        return self._softmax(
            step.state for step in self._steps(_to_input_indices(windows))
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-byte cross-entropy against window labels by backpropagation through time."""
        input_indices = _to_input_indices(windows)
        valid_mask = windows != PADDING
        steps = list(self._steps(input_indices))
        grad_logits = self._softmax(step.state for step in steps)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= valid_mask[:, None] / valid_mask.sum()
        grad_logits_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_logits_by_direction.mT @ self.outputs

        grad_gate_inputs = np.empty(
            (len(steps), 3, *steps[0].state.shape), self.inputs.dtype
        )
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_from_next_step = 0
        for t, (prev_state, reset, update, hidden_projection, candidate, _) in reversed(
            list(enumerate(steps))
        ):
            grad_state = grad_from_outputs[t] + grad_from_next_step
            grad_gates = grad_gate_inputs[t]
            grad_candidate = grad_state * (1 - update)
            grad_gates[2] = grad_candidate * (1 - candidate * candidate)
            grad_gates[1] = grad_candidate * (prev_state - candidate) * 2 * update
            grad_hidden_projection = grad_gates[2] * reset
            grad_gates[0] = grad_hidden_projection * hidden_projection * 2 * (1 - reset)
            grad_projections = np.stack(
                [grad_gates[0], grad_gates[1], grad_hidden_projection]
            )
            grad_recurrent += prev_state.mT @ grad_projections
            grad_from_next_step = grad_state * update + (
                grad_projections @ self.recurrent.mT
            ).sum(axis=0)

        grad_by_unit = grad_gate_inputs.transpose(1, 4, 0, 2, 3).reshape(
            3, -1, input_indices.size
        )
        grad_inputs = np.array(
            [
                [
                    np.bincount(input_indices.ravel(), grad_unit, 512)
                    for grad_unit in grad_gate
                ]
                for grad_gate in grad_by_unit
            ]
        ).mT
        grad_outputs = (
            grad_logits_by_direction @ np.stack([step.state for step in steps])
        ).sum(axis=0)
        return Network(
            grad_inputs,
            grad_recurrent,
            grad_outputs,
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, input_indices: np.ndarray) -> Iterator[StepActivations]:
        state = np.zeros(
            (*input_indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_indices in input_indices:
            gates = self.inputs.take(step_indices, axis=1, mode="clip")
            projections = state @ self.recurrent
            # Compute the sigmoid via tanh, which NumPy vectorizes best and which cannot overflow.
            sigmoid_gates = gates[:2]
            sigmoid_gates += projections[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            reset, update, candidate = gates
            candidate += reset * projections[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= update
            state += candidate
            yield StepActivations(
                prev_state, reset, update, projections[2], candidate, state
            )

    def _softmax(self, states: Iterator[np.ndarray]) -> np.ndarray:
        logits_by_direction = np.stack([self.outputs @ state.mT for state in states])
        logits = logits_by_direction[:, 0] + logits_by_direction[::-1, 1]
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits


def _to_input_indices(windows: np.ndarray) -> np.ndarray:
    indices = _BYTE_TO_INPUT_INDEX.take(windows)
    return np.stack([indices, indices[::-1] + 256], axis=1)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.04,
) -> Network:
    """Train a network with Adam and class-balanced sampling. Labels are zero-based class indices."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = Network.random(units, len(label_counts), rng)
    batches = rng.choice(
        len(labels),
        (steps, batch_size),
        p=1 / (label_counts[labels] * len(label_counts)),
    )
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, batch_indices in enumerate(batches, 1):
        grads = network.gradient(windows[:, batch_indices], labels[batch_indices])
        clip_divisor = max(1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = (
            learning_rate
            * min(1.0, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network
