"""A GRU network (Cho et al. 2014) with a class-factored softmax that runs within a single task.

Inputs are *symbols*. The first ``shortlist`` symbols are individual words, with 0 marking the end of
a document. The remaining symbols bucket all other words by prefix. Predictions are *outputs*: the
shortlist words, plus groups of the remaining symbols. Outputs are divided into equal-sized classes,
and P(output) = P(class) * P(output | class).

Arrays store one column per token, so gates and softmaxes are vectorized over whole rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketloom.llm.arrays import sizes_to_offsets

END = 0
TOKENS_PER_STEP = 4096
MAX_SCORING_WINDOW = 256
SAFE_LOGIT = 70


@dataclass(frozen=True)
class NetworkShape:
    """Layer and vocabulary dimensions of a network."""

    hidden: int = 24
    embedding: int = 16
    shortlist: int = 512
    groups: int = 64
    spellings: int = 1024
    class_size: int = 32

    def __post_init__(self) -> None:
        if (
            self.outputs % self.class_size
            or self.spellings % self.groups
            or self.shortlist + self.spellings > 1 << 16
        ):
            raise ValueError(
                f"{self} needs whole classes and groups, and at most 65,536 symbols"
            )

    @property
    def outputs(self) -> int:
        return self.shortlist + self.groups

    @property
    def classes(self) -> int:
        return self.outputs // self.class_size

    def output_of_symbols(self) -> np.ndarray:
        """Return the output index for each symbol."""
        group_outputs = self.shortlist + np.arange(self.spellings) % self.groups
        return np.append(np.arange(self.shortlist), group_outputs).astype(np.uint16)

    def matrices(self) -> list[tuple[int, int]]:
        """Return the embedding, input, recurrent, class and output weight shapes. Extra columns are biases."""
        return [
            (self.shortlist + self.spellings, self.embedding),
            (3 * self.hidden, self.embedding + 1),
            (3 * self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.outputs, self.hidden + 1),
        ]


class Network:
    """GRU weight matrices, stored as views into the flat parameter vector ``values``."""

    def __init__(self, shape: NetworkShape, values: np.ndarray | None = None):
        offsets = np.cumsum([rows * columns for rows, columns in shape.matrices()])
        self.shape = shape
        self.output_of = shape.output_of_symbols()
        self.values = np.zeros(offsets[-1], np.float32) if values is None else values
        matrices = map(
            np.reshape, np.split(self.values, offsets[:-1]), shape.matrices()
        )
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.to_class,
            output_weights,
        ) = matrices
        self.to_output = output_weights.reshape(shape.classes, shape.class_size, -1)

    @staticmethod
    def start(shape: NetworkShape, counts: np.ndarray, seed: int) -> Network:
        """Initialize a network that predicts the unigram distribution of output ``counts`` for any input."""
        network = Network(shape)
        rng = np.random.default_rng(seed)
        for weights, std in (
            (network.embeddings, 0.1),
            (network.from_input, 0.25),
            (network.from_state, 0.1),
        ):
            weights[:] = rng.normal(0, std, weights.shape)
        # Stagger the update gate biases so some units retain state for much longer than one window.
        network.from_input[:, -1] = np.append(
            np.linspace(0, -4, shape.hidden), np.zeros(2 * shape.hidden)
        )
        counts = counts.reshape(shape.classes, -1) + 1e-12
        network.to_class[:, -1], network.to_output[:, :, -1] = np.log(
            counts.sum(axis=1)
        ), np.log(counts)
        return network

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each ``END``-terminated document concatenated in ``symbols``.

        Documents are batched longest first, and each carries its hidden state across windows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[order]
        lengths = lengths[order]
        totals = np.zeros(len(order))
        state = np.zeros((self.shape.hidden, len(order)), self.values.dtype)
        pos = 0
        while num_active := np.count_nonzero(lengths > pos):
            steps = np.arange(
                pos,
                min(
                    pos + np.clip(TOKENS_PER_STEP // num_active, 1, MAX_SCORING_WINDOW),
                    lengths[0],
                ),
            )
            indices = starts[:num_active] + steps[:, None]
            inputs = symbols.take(indices - 1, mode="wrap")
            targets = symbols.take(indices, mode="wrap")
            window = Window(self, inputs, targets, state[:, :num_active])
            in_document = steps[:, None] < lengths[:num_active]
            totals[order[:num_active]] += window.log_probabilities().sum(
                axis=0, dtype=float, where=in_document
            )
            state, pos = window.states[-1], pos + len(steps)
        return totals


class Window:
    """A forward pass over ``inputs`` and ``targets`` of shape (steps, batch), with an optional backward pass."""

    def __init__(
        self,
        network: Network,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self.network = network
        self.inputs = inputs
        self.targets = network.output_of[targets.ravel()]
        with np.errstate(over="ignore"):
            self._read(state)
            self._predict()

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        probs = self.by_class.chances() * self.in_class.chances()
        return np.log(np.maximum(probs, 1e-37))[self.columns].reshape(self.inputs.shape)

    def gradient(self) -> np.ndarray:
        """Return the gradient of the summed log loss, truncated at the window start. Invalidates the window."""
        gradient = Network(self.network.shape, np.zeros_like(self.network.values))
        self._back_through_time(self._back_from_predictions(gradient), gradient)
        return gradient.values

    def _read(self, state: np.ndarray) -> None:
        network, dim, (num_steps, batch_size) = (
            self.network,
            self.network.shape.hidden,
            self.inputs.shape,
        )
        self.embedded = np.ones(
            (num_steps, batch_size, network.shape.embedding + 1), network.values.dtype
        )
        self.embedded[:, :, :-1] = network.embeddings.take(self.inputs, axis=0)
        # Per step: the update gates, the reset gates and the candidate state, computed in place.
        self.units = network.from_input @ self.embedded.transpose(0, 2, 1)
        self.recalled, self.states = np.empty_like(self.units), np.empty(
            (num_steps, dim, batch_size), self.units.dtype
        )
        self.before, self.continues = [], self.inputs != END
        self.has_start = (~self.continues).any(axis=1).tolist()
        for step, (activations, recurrent) in enumerate(zip(self.units, self.recalled)):
            if self.has_start[step]:
                state = state * self.continues[step]
            self.before.append(state)
            np.matmul(network.from_state, state, out=recurrent)
            gates = activations[: 2 * dim]
            candidate = activations[2 * dim :]
            gates += recurrent[: 2 * dim]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            candidate += gates[dim:] * recurrent[2 * dim :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                state, gates[:dim] * (candidate - state), out=self.states[step]
            )

    def _predict(self) -> None:
        # Sort tokens by target class so output logits are computed only within that class.
        network, shape = self.network, self.network.shape
        order = np.argsort(self.targets // shape.class_size, kind="stable")
        classes, members = np.divmod(self.targets[order], shape.class_size)
        offsets = np.searchsorted(classes, np.arange(shape.classes + 1)).tolist()
        self.runs, self.columns = list(map(slice, offsets, offsets[1:])), np.empty_like(
            order
        )
        self.columns[order] = np.arange(len(order))

        self.hidden = np.ones((shape.hidden + 1, len(order)), self.states.dtype)
        self.states.transpose(1, 0, 2).reshape(shape.hidden, -1).take(
            order, 1, self.hidden[:-1], "clip"
        )
        logits = np.empty((shape.class_size, len(order)), self.states.dtype)
        for class_slice, weights in zip(self.runs, network.to_output):
            np.matmul(weights, self.hidden[:, class_slice], out=logits[:, class_slice])
        self.by_class, self.in_class = _Softmax(
            network.to_class @ self.hidden, classes
        ), _Softmax(logits, members)

    def _back_from_predictions(self, gradient: Network) -> np.ndarray:
        network = self.network
        class_errors = self.by_class.errors()
        member_errors = self.in_class.errors()
        gradient.to_class[:] = class_errors @ self.hidden.T
        errors = network.to_class[:, :-1].T @ class_errors
        for class_slice, weights, grad_weights in zip(
            self.runs, network.to_output, gradient.to_output
        ):
            grad_weights[:] = (
                member_errors[:, class_slice] @ self.hidden[:, class_slice].T
            )
            errors[:, class_slice] += weights[:, :-1].T @ member_errors[:, class_slice]
        return (
            errors.take(self.columns, 1, mode="clip")
            .reshape(-1, *self.inputs.shape)
            .transpose(1, 0, 2)
            .copy()
        )

    def _back_through_time(self, errors: np.ndarray, gradient: Network) -> None:
        network = self.network
        dim = self.network.shape.hidden
        grad_prev_state = 0
        for step in reversed(range(len(self.inputs))):
            # Overwrite each step's activations with the gradients of their pre-activations.
            activations = self.units[step]
            recurrent = self.recalled[step]
            prev_state = self.before[step]
            update = activations[:dim]
            reset = activations[dim : 2 * dim]
            candidate = activations[2 * dim :]
            grad_state = errors[step] + grad_prev_state
            grad_candidate = grad_state * update
            grad_prev_state = grad_state - grad_candidate
            update *= grad_prev_state * (candidate - prev_state)
            np.multiply(grad_candidate, 1 - candidate * candidate, out=candidate)
            grad_recurrent = candidate * reset
            np.multiply(grad_recurrent * recurrent[2 * dim :], 1 - reset, out=reset)
            recurrent[: 2 * dim], recurrent[2 * dim :] = (
                activations[: 2 * dim],
                grad_recurrent,
            )
            gradient.from_state += recurrent @ prev_state.T
            grad_prev_state += network.from_state.T @ recurrent
            if self.has_start[step]:
                grad_prev_state *= self.continues[step]
        gradient.from_input[:] = (self.units @ self.embedded).sum(axis=0)
        embedding_dim = network.shape.embedding
        indices = (
            self.inputs.astype(np.int64)[:, None] * embedding_dim
            + np.arange(embedding_dim)[:, None]
        )
        np.add.at(
            gradient.embeddings.reshape(-1),
            indices.ravel(),
            (network.from_input[:, :-1].T @ self.units).ravel(),
        )


class Trainer:
    """Train a network in place using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, rate: float, window: int):
        self.network = network
        self.rate = rate
        self.window = window
        self.mean = np.zeros_like(network.values)
        self.square = np.zeros_like(network.values)
        self.updates = 0

    def learn(self, symbols: np.ndarray, batch_size: int) -> None:
        """Run one training pass over concatenated documents, split into ``batch_size`` parallel sequences."""
        seq_len = -(-len(symbols) // batch_size)
        state = np.zeros(
            (self.network.shape.hidden, batch_size), self.network.values.dtype
        )
        for start in range(0, seq_len, self.window):
            indices = (
                np.arange(batch_size) * seq_len
                + np.arange(start, min(start + self.window, seq_len))[:, None]
            )
            inputs = symbols.take(indices - 1, mode="wrap")
            targets = symbols.take(indices, mode="wrap")
            window = Window(self.network, inputs, targets, state)
            state = window.states[-1]
            self._update(
                window.gradient() / np.float32(batch_size * self.window),
                batch_size * self.window,
            )

    def _update(self, gradient: np.ndarray, num_tokens: int) -> None:
        self.updates += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        # With a zero gradient, the moment estimates would decay into subnormal floats, which are very slow.
        self.mean += 1e-20
        self.square += 1e-20
        # Scale down the learning rate for small batches, whose gradients are noisier.
        rate = self.rate * min(1, num_tokens / TOKENS_PER_STEP) ** 0.5
        bias_correction = (1 - 0.99**self.updates) ** 0.5 / (1 - 0.9**self.updates)
        self.network.values -= (
            rate * bias_correction * self.mean / (np.sqrt(self.square) + 1e-5)
        )


class _Softmax:
    """Column-wise softmax with one target row per column. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self.places = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
        # Hidden states are bounded, so subtracting the max for numerical stability is rarely needed.
        if (
            logits.max(initial=0) > SAFE_LOGIT
            or logits.take(self.places).min(initial=0) < -SAFE_LOGIT
        ):
            logits -= logits.max(axis=0)
        self.weights = np.exp(logits, out=logits)
        self.scales = 1 / self.weights.sum(axis=0)

    def chances(self) -> np.ndarray:
        return self.weights.take(self.places) * self.scales

    def errors(self) -> np.ndarray:
        self.weights *= self.scales
        self.weights.reshape(-1)[self.places] -= 1
        return self.weights
