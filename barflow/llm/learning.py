"""Shared model components: a softmax layer, a GRU with backpropagation, and the Adam optimizer."""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]


def softmax_layer(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (classes, rows). ``layer`` has one row per class, bias last."""
    scores = layer[:, :-1] @ inputs.T
    scores += layer[:, -1:]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def softmax_gradients(
    layer: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the summed cross-entropy with respect to the layer and its inputs."""
    errors = softmax_layer(layer, inputs)
    errors[targets, np.arange(len(targets))] -= 1
    return (
        np.column_stack([errors @ inputs, errors.sum(axis=1)]),
        errors.T @ layer[:, :-1],
    )


def init_gru_weights(
    rng: np.random.Generator, n_symbols: int, width: int, stack: tuple[int, ...] = ()
) -> Weights:
    """Initialize weights for the reset gate, update gate and candidate state, in that order.

    ``input`` holds each symbol's embedding for all three. With ``stack``, several networks run in
    parallel, each with its own ``recurrent`` weights.
    """
    weights = {
        "input": rng.normal(0, 0.1, (3, n_symbols, width)),
        "recurrent": rng.normal(0, 0.5 / np.sqrt(width), (3, *stack, width, width)),
    }
    # Bias the update gate so units start with different time scales, from about 1 to 12 steps.
    weights["input"][1] += np.linspace(-1, 5, width)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def gru_step(
    weights: Weights, symbols: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Run one time step for a batch. Return the new state and a cache for the backward pass.

    Gates and candidates use softsign, x / (1 + |x|), which is much cheaper than NumPy's tanh.
    """
    input_proj = weights["input"].take(symbols, axis=1, mode="wrap")
    hidden_proj = state @ weights["recurrent"]
    gates, candidate = input_proj[:2], input_proj[2]
    gates += hidden_proj[:2]
    _softsign_inplace(gates, scratch=hidden_proj[:2])
    gates += 1
    gates *= 0.5
    candidate += np.multiply(gates[0], hidden_proj[2], out=hidden_proj[0])
    _softsign_inplace(candidate, scratch=hidden_proj[0])
    next_state = state - candidate
    next_state *= gates[1]
    next_state += candidate
    return next_state, (state, gates, candidate, hidden_proj[2])


class UnrolledGru:
    """A GRU forward pass over a time-major window, cached for backpropagation through time.

    Where ``fresh`` is true, the sequence's hidden state is reset before that symbol is processed.
    """

    def __init__(
        self,
        weights: Weights,
        symbols: np.ndarray,
        state: np.ndarray,
        fresh: np.ndarray | None = None,
    ):
        self.weights = weights
        self.symbols = symbols
        self.fresh = fresh
        self.states = np.empty((len(symbols), *state.shape), state.dtype)
        self._steps = []
        for t, step_symbols in enumerate(symbols):
            state, cache = gru_step(weights, step_symbols, self._cleared(state, t))
            self.states[t] = state
            self._steps.append(cache)

    def gradients(self, grad_states: np.ndarray) -> Weights:
        """Compute weight gradients from those of ``states``, truncated at the window start."""
        transposed = np.ascontiguousarray(self.weights["recurrent"].swapaxes(-1, -2))
        grad_recurrent = np.zeros_like(transposed)
        grad_input_proj = np.empty(
            (len(grad_states), 3, *grad_states.shape[1:]), grad_states.dtype
        )
        grad_next = 0
        for t in reversed(range(len(grad_states))):
            state, gates, candidate, candidate_proj = self._steps[t]
            grad_state = grad_states[t] + grad_next
            grad_step = grad_input_proj[t]
            grad_direct = grad_state * gates[1]
            np.multiply(
                grad_state - grad_direct,
                np.square(1 - np.abs(candidate)),
                out=grad_step[2],
            )
            np.multiply(grad_step[2], candidate_proj, out=grad_step[0])
            np.multiply(grad_state, state - candidate, out=grad_step[1])
            grad_step[:2] *= 2 * np.square(np.minimum(gates, 1 - gates))
            grad_hidden_proj = grad_step.copy()
            grad_hidden_proj[2] *= gates[0]
            grad_recurrent += state.swapaxes(-1, -2) @ grad_hidden_proj
            grad_next = self._cleared(
                sum(grad_hidden_proj @ transposed, grad_direct), t
            )

        _, n_symbols, width = self.weights["input"].shape
        flat_indices = (
            self.symbols.astype(np.intp)[..., None] * width + np.arange(width)
        ).ravel()
        grad_input = np.zeros((3, n_symbols * width), grad_input_proj.dtype)
        for gate_index, total in enumerate(grad_input):
            np.add.at(total, flat_indices, grad_input_proj[:, gate_index].ravel())
        return {
            "input": grad_input.reshape(3, n_symbols, width),
            "recurrent": grad_recurrent,
        }

    def _cleared(self, batch: np.ndarray, t: int) -> np.ndarray:
        if self.fresh is not None and self.fresh[t].any():
            batch = batch.copy()
            batch[self.fresh[t]] = 0
        return batch


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    MOMENTUM, MEMORY = 0.9, 0.99

    def __init__(self, weights: Weights, damping: float = 1e-8):
        self.weights = weights
        self.damping = damping
        self.steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        rate *= (1 - self.MEMORY**self.steps) ** 0.5 / (1 - self.MOMENTUM**self.steps)
        for name, gradient in gradients.items():
            # The epsilon keeps the moments of unused weights from decaying into slow subnormals.
            gradient = gradient + 1e-15
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += (1 - self.MOMENTUM) * (gradient - mean)
            mean_square += (1 - self.MEMORY) * (np.square(gradient) - mean_square)
            self.weights[name] -= (
                float(rate) * mean / (np.sqrt(mean_square) + self.damping)
            )


def _softsign_inplace(values: np.ndarray, scratch: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch
