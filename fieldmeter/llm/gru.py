"""A gated recurrent unit (GRU) language model with a class-factored softmax, in NumPy.

A symbol's probability is P(class) times P(symbol | class) (Goodman, 2001), so a prediction costs
about twice the square root of the vocabulary size. Sequences are processed in batches.
Arrays are laid out as (time, unit, batch), which keeps each gate's slice contiguous.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from fieldmeter.llm.arrays import lengths_to_offsets

# End-of-document symbol. As an input, it starts the next document and resets the hidden state.
END = 0

_SCORED_AT_ONCE = 16_384
_MAX_SCORING_WINDOW = 256


class Weights(NamedTuple):
    """Views into a flat parameter vector. The three stacked blocks are the reset gate, update gate and candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass activations saved for backpropagation. ``states[t]`` is the hidden state before input ``t``."""

    embedded: np.ndarray
    carried: np.ndarray
    gates: np.ndarray
    recurrent: np.ndarray
    states: np.ndarray


@dataclass(frozen=True, eq=False)
class Network:
    """The GRU architecture. Class ``c`` contains the symbols from ``class_edges[c]`` up to the next edge."""

    units: int
    class_edges: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray, units: int, n_classes: int) -> "Network":
        """Bin symbols into classes of equal total square-root frequency, so frequent symbols get small classes."""
        cum_mass = lengths_to_offsets(np.ceil(np.sqrt(counts)))
        return cls(
            units,
            np.unique(
                np.searchsorted(cum_mass, np.linspace(0, cum_mass[-1], n_classes + 1))
            ),
        )

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        units = self.units
        n_symbols = int(self.class_edges[-1])
        n_classes = len(self.class_edges) - 1
        gate_shapes = [(3 * units, units), (3 * units, units), (3 * units, 1)]
        # The last column of each output matrix is its bias.
        return [
            (n_symbols, units),
            *gate_shapes,
            (n_classes, units + 1),
            (n_symbols, units + 1),
        ]

    def unpack(self, params: np.ndarray) -> Weights:
        parts = np.split(
            params, np.cumsum([prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self._shapes, strict=True)
            )
        )

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize random hidden weights and an output layer that predicts the unigram distribution of ``counts``."""
        params = (
            np.random.default_rng(seed)
            .normal(0, self.units**-0.5, sum(map(prod, self._shapes)))
            .astype(np.float32)
        )
        weights = self.unpack(params)
        weights.gate_bias[:] = weights.to_class[:] = weights.to_symbol[:] = 0
        # Vary the update gate bias so that initial memory timescales range from two symbols to about twenty.
        weights.gate_bias[self.units : 2 * self.units, 0] = np.linspace(
            0, 3, self.units
        )
        class_counts = np.add.reduceat(counts, self.class_edges[:-1])
        weights.to_class[:, -1] = np.log(class_counts / counts.sum())
        weights.to_symbol[:, -1] = np.log(
            counts / np.repeat(class_counts, np.diff(self.class_edges))
        )
        return params

    def log_probabilities(
        self, params: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol, given all earlier symbols in its document.

        Each document is one sequence in the batch, and its hidden state is carried across windows until it ends.
        """
        weights = self.unpack(params)
        log_probs = np.empty(len(symbols), params.dtype)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        inputs = np.roll(symbols, 1)
        state = np.zeros((self.units, len(starts)), params.dtype)
        position = 0
        while batch_size := np.count_nonzero(lengths > position):
            window = min(
                max(_SCORED_AT_ONCE // batch_size, 1),
                _MAX_SCORING_WINDOW,
                lengths[0] - position,
            )
            steps = np.arange(position, position + window)[:, None]
            indices = starts[:batch_size] + steps
            mask = steps < lengths[:batch_size]
            states = self._forward(
                weights, inputs.take(indices, mode="clip"), state[:, :batch_size]
            ).states
            log_probs[indices[mask]] = self._predict(
                weights, states[1:], symbols.take(indices, mode="clip")
            )[0][mask]
            state, position = states[-1], position + window
        return log_probs

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return one window's summed loss, gradient and final state. Backpropagation stops at the window's start."""
        weights = self.unpack(params)
        flat_grads = np.zeros_like(params)
        grads = self.unpack(flat_grads)
        cache = self._forward(weights, inputs, state)
        log_probs, d_outputs = self._predict(weights, cache.states[1:], targets, grads)
        self._backward(weights, cache, inputs, d_outputs, grads)
        return -float(log_probs.sum()), flat_grads, cache.states[-1]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        units = self.units
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.from_input @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        carry_mask = (inputs != END).astype(state.dtype)[:, None]
        recurrent = np.empty_like(gates)
        states = np.empty((len(inputs) + 1, *state.shape), state.dtype)
        states[0] = state
        for step in range(len(inputs)):
            prev_state = states[step] * carry_mask[step]
            state_proj = np.matmul(weights.from_state, prev_state, out=recurrent[step])
            reset_update = gates[step, : 2 * units]
            candidate = gates[step, 2 * units :]
            reset_update += state_proj[: 2 * units]
            _sigmoid_in_place(reset_update)
            candidate += reset_update[:units] * state_proj[2 * units :]
            np.tanh(candidate, out=candidate)
            prev_state -= candidate
            prev_state *= reset_update[units:]
            np.add(prev_state, candidate, out=states[step + 1])
        return _ForwardCache(embedded, carry_mask, gates, recurrent, states)

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. With ``grads``, also fill its output layer and return state gradients."""
        symbol_to_class = np.repeat(
            np.arange(len(self.class_edges) - 1, dtype=np.uint16),
            np.diff(self.class_edges),
        )
        order = np.argsort(symbol_to_class.take(targets.ravel()), kind="stable")
        symbols = targets.ravel().take(order)
        classes = symbol_to_class.take(symbols)
        features = np.ones((*targets.shape, self.units + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        features = features.reshape(targets.size, -1).take(order, axis=0)

        d_features = np.zeros_like(features) if grads else None
        log_probs = _log_softmax(
            weights.to_class, features, classes, grads and (grads.to_class, d_features)
        )
        bounds = np.searchsorted(classes, np.arange(len(self.class_edges))).tolist()
        for (first, last), (begin, end) in zip(
            pairwise(self.class_edges.tolist()), pairwise(bounds), strict=True
        ):
            if begin < end:
                rows = slice(begin, end)
                members = slice(first, last)
                grad_buffers = grads and (grads.to_symbol[members], d_features[rows])
                log_probs[rows] += _log_softmax(
                    weights.to_symbol[members],
                    features[rows],
                    symbols[rows] - first,
                    grad_buffers,
                )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        inverse_order = inverse_order.reshape(targets.shape)
        return log_probs.take(inverse_order), grads and d_features.take(
            inverse_order, axis=0
        )[..., :-1].transpose(0, 2, 1)

    def _backward(
        self,
        weights: Weights,
        cache: _ForwardCache,
        inputs: np.ndarray,
        d_outputs: np.ndarray,
        grads: Weights,
    ) -> None:
        units, d_next = self.units, 0
        d_gates = np.empty_like(cache.gates[0])
        d_embedded = np.empty_like(cache.embedded)
        for step in reversed(range(len(inputs))):
            reset, update, candidate = cache.gates[step].reshape(3, units, -1)
            prev_state = cache.states[step] * cache.carried[step]
            d_state = np.add(d_next, d_outputs[step], order="C")
            d_prev_direct = d_state * update
            d_state -= d_prev_direct
            d_candidate = np.multiply(
                d_state, 1 - candidate * candidate, out=d_gates[2 * units :]
            )
            d_recurrent = d_candidate * reset
            np.multiply(
                d_recurrent * cache.recurrent[step, 2 * units :],
                1 - reset,
                out=d_gates[:units],
            )
            np.multiply(
                d_state * update, prev_state - candidate, out=d_gates[units : 2 * units]
            )

            grads.gate_bias[:, 0] += d_gates.sum(axis=1)
            grads.from_input[:] += d_gates @ cache.embedded[step]
            np.matmul(d_gates.T, weights.from_input, out=d_embedded[step])
            d_gates[2 * units :] = d_recurrent
            grads.from_state[:] += d_gates @ prev_state.T
            d_next = (d_prev_direct + weights.from_state.T @ d_gates) * cache.carried[
                step
            ]
        flat_indices = (
            inputs[..., None].astype(np.intp) * units + np.arange(units)
        ).ravel()
        np.add.at(grads.embedding.ravel(), flat_indices, d_embedded.ravel())


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _log_softmax(
    weights: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    grad_buffers: tuple[np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Return each target's log probability. Add the loss's weight and feature gradients to ``grad_buffers`` if set."""
    logits = weights @ features.T
    logits -= logits.max(axis=0)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    target_logits = logits.take(target_indices)
    exp_logits = np.exp(logits, out=logits)
    sum_exp = exp_logits.sum(axis=0)
    if grad_buffers:
        d_weights, d_features = grad_buffers
        exp_logits *= 1 / sum_exp
        exp_logits.ravel()[target_indices] -= 1
        d_weights += exp_logits @ features
        d_features += exp_logits.T @ weights
    return target_logits - np.log(sum_exp)


class Trainer:
    """Train a private copy of the weights with truncated backpropagation through time and the Adam optimizer."""

    MAX_LANES = 512

    # A short stream uses a smaller batch size, so that it still gets about this many updates.
    MIN_UPDATES = 128

    def __init__(
        self, network: Network, weights: np.ndarray, window: int, learning_rate: float
    ) -> None:
        self.weights = weights.copy()
        self._network = network
        self._window = window
        self._rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over whole documents, split into equal-length sequences with wraparound padding."""
        batch_size = min(
            -(-len(symbols) // (self._window * self.MIN_UPDATES)), self.MAX_LANES
        )
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs, targets = (
            np.resize(stream, shape).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self._network.units, batch_size), np.float32)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            _, gradient, state = self._network.gradient(
                self.weights, inputs[window], targets[window], state
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        """Apply one Adam step. The large epsilon keeps updates smaller for rare symbols than for common ones."""
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        denom = np.sqrt(self._square / (1 - 0.99**self._updates) + 1.0)
        self.weights -= self._rate / (1 - 0.9**self._updates) * self._mean / denom
