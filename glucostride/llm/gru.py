"""NumPy implementation of a bidirectional GRU that classifies every byte in a window.

Each window is a column in an array of byte values, padded at the end with `PADDING`.
"""

import numpy as np

PADDING = 256

_RESET, _UPDATE, _CANDIDATE = range(3)


class GRULayer:
    """A unidirectional GRU layer. Gate arrays are stacked in reset, update, candidate order."""

    def __init__(self, hidden: int, n_classes: int, rng: np.random.Generator):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        # The padding embedding is fixed at zero, which leaves a zero hidden state unchanged, so
        # padding has no effect on the backward layer, which reads it first.
        self.inputs = init_weights(0.3, 3, PADDING + 1, hidden)
        self.inputs[_UPDATE] += 1
        self.inputs[:, PADDING] = 0
        self.recurrent = init_weights(hidden**-0.5, 3, hidden, hidden)
        self.output = init_weights(hidden**-0.5, n_classes, hidden)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output]

    def states(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the initial zero state followed by the hidden state after each byte.

        If `tape` is given, the activations needed for backpropagation are appended to it.
        """
        states = np.zeros(
            (len(windows) + 1, windows.shape[1], self.output.shape[1]), np.float32
        )
        for input_ids, state, next_state in zip(windows, states, states[1:]):
            gates = self.inputs.take(input_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
            _sigmoid_in_place(gates[:_CANDIDATE])
            reset, update, candidate = gates
            candidate += reset * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if tape is not None:
                tape.append((gates, hidden_proj[_CANDIDATE]))
        return states

    def logits(self, states: np.ndarray) -> np.ndarray:
        """Return this direction's contribution to the logits, shaped (position, class, window)."""
        return self.output @ states[1:].transpose(0, 2, 1)

    def gradients(
        self, windows: np.ndarray, states: np.ndarray, tape: list, d_logits: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate through time and return one gradient per array in `parameters`."""
        d_states = d_logits.transpose(0, 2, 1) @ self.output
        d_gates = np.empty((3, *d_states.shape), d_states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            (reset, update, candidate), hidden_proj = tape[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_gates[:, step] = d_reset, d_update, d_candidate
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
            d_recurrent += states[step].T @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.transpose(0, 2, 1)
            ).sum(0)
        unique_bytes = np.setdiff1d(windows, [PADDING])
        d_inputs = np.zeros_like(self.inputs)
        one_hot = (unique_bytes[:, None] == windows.ravel()).astype(d_gates.dtype)
        d_inputs[:, unique_bytes] = one_hot @ d_gates.reshape(3, windows.size, -1)
        return [d_inputs, d_recurrent, (d_logits @ states[1:]).sum(0)]


class BidirectionalGRU:
    """Forward and backward GRU layers whose logits are summed into one softmax per position."""

    def __init__(self, hidden: int, n_classes: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.forward = GRULayer(hidden, n_classes, self._random)
        self.backward = GRULayer(hidden, n_classes, self._random)

    def parameters(self) -> list[np.ndarray]:
        return self.forward.parameters() + self.backward.parameters()

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities shaped (position, class, window), with 0 at padded positions."""
        fwd_states = self.forward.states(windows)
        bwd_states = self.backward.states(windows[::-1])
        return self._softmax(windows, fwd_states, bwd_states)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean cross-entropy, using a window's label at every position."""
        fwd_tape, bwd_tape = [], []
        fwd_states = self.forward.states(windows, fwd_tape)
        bwd_states = self.backward.states(windows[::-1], bwd_tape)
        valid_mask = windows != PADDING
        d_logits = self._softmax(windows, fwd_states, bwd_states)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        return [
            *self.forward.gradients(windows, fwd_states, fwd_tape, d_logits),
            *self.backward.gradients(
                windows[::-1], bwd_states, bwd_tape, d_logits[::-1]
            ),
        ]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int = 64,
        learning_rate: float = 0.03,
    ) -> None:
        """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        params = self.parameters()
        first_moments = [np.zeros_like(param) for param in params]
        second_moments = [np.zeros_like(param) for param in params]
        for step in range(1, steps + 1):
            batch = self._random.integers(len(labels), size=batch_size)
            gradients = self.gradients(windows[:, batch], labels[batch])
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = learning_rate * (1 - (step - 1) / steps) * bias_correction
            for param, gradient, m, v in zip(
                params, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)

    def _softmax(
        self, windows: np.ndarray, fwd_states: np.ndarray, bwd_states: np.ndarray
    ) -> np.ndarray:
        logits = (
            self.forward.logits(fwd_states) + self.backward.logits(bwd_states)[::-1]
        )
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs *= ((windows != PADDING) / probs.sum(axis=1))[:, None]
        return probs


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid function in place. Computing it with tanh is faster and can't overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
