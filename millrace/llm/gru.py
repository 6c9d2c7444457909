"""A gated recurrent unit (GRU) network with a class-factored softmax, for use in Spark tasks.

The cell follows Cho et al. (2014). A token's probability is its class probability times its
probability within the class (Mikolov et al., 2011), so a step costs about the square root of the
vocabulary size. Sequences are batched into parallel lanes. Arrays store one lane per column to
keep numpy's inner loops long.
"""

import heapq
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from math import prod

import numpy as np

# Backpropagation through time is truncated to this many steps; the hidden state carries over.
WINDOW = 16
_SCORED_PER_WINDOW = 8192
# Up to this magnitude, exp(logit) neither overflows nor underflows.
_SAFE_LOGIT = 70


def _edges_to_slices(edges: np.ndarray) -> list[slice]:
    return [slice(*pair) for pair in pairwise(edges.tolist())]


def _log_softmax_at(
    logits: np.ndarray, targets: np.ndarray, compute_gradient: bool
) -> np.ndarray:
    """Return the log probability of each column's target, overwriting ``logits``.

    If ``compute_gradient`` is set, ``logits`` holds the gradient of the loss on return.
    """
    flat_logits = logits.ravel()
    target_indices = targets * len(targets) + np.arange(len(targets))
    target_logits = flat_logits.take(target_indices)
    sum_exp = np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
    if compute_gradient:
        flat_logits[target_indices] -= sum_exp
        logits *= 1 / sum_exp
    return target_logits - np.log(sum_exp)


@dataclass(frozen=True)
class Gru:
    """A GRU language model whose token ids are contiguous within each class.

    Attributes:
        bounds: the first token id of each class, followed by the vocabulary size.
        end: the end-of-sequence token id. The hidden state is reset after it.
        width: the size of the hidden state and of the embeddings.
        parameters: all weights as one flat vector.
    """

    bounds: np.ndarray
    end: int
    width: int
    parameters: np.ndarray | None = None

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, end: int, width: int, classes: int
    ) -> "Gru":
        """Initialize a model to predict ``frequencies``, which must be positive and descending."""
        sqrt_freqs = np.sqrt(frequencies)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * classes
        ).astype(int)
        bounds = np.append(np.flatnonzero(np.diff(bins, prepend=-1)), len(frequencies))
        model = cls(bounds, end, width)
        rng = np.random.default_rng(0)
        parameters = rng.standard_normal(sum(map(prod, model._shapes)), np.float32)
        parameters *= 0.5 / width**0.5
        _, _, _, class_weights, token_weights = model._views(parameters)
        for weights, counts in (
            (class_weights, np.add.reduceat(frequencies, bounds[:-1])),
            (token_weights, frequencies),
        ):
            weights *= 0.1
            weights[:, -1] = np.log(counts / counts.mean())
        return replace(model, parameters=parameters)

    @cached_property
    def _shapes(self) -> list[tuple[int, int]]:
        """Shapes of the embeddings and of the input, recurrent, class and token weights, in order.

        Matrices with ``width + 1`` columns store their biases in the last column.
        """
        vocab_size = int(self.bounds[-1])
        n_classes = len(self.bounds) - 1
        width = self.width
        return [
            (vocab_size, width),
            (3 * width, width + 1),
            (3 * width, width),
            (n_classes, width + 1),
            (vocab_size, width + 1),
        ]

    def _views(self, vector: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            vector, np.cumsum([prod(shape) for shape in self._shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    @cached_property
    def _class_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.uint16), np.diff(self.bounds)
        )

    @cached_property
    def _weights(self) -> list[np.ndarray]:
        return self._views(self.parameters)

    def log_likelihoods(self, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence. Each must terminate with ``end``.

        Sequences are packed into lanes without splitting, and the hidden state carries across
        windows.
        """
        sequences = np.split(tokens, np.flatnonzero(tokens == self.end)[:-1] + 1)
        lengths = [len(sequence) for sequence in sequences]
        n_lanes = min(len(tokens) // max(lengths), _SCORED_PER_WINDOW // WINDOW)
        lane_heap = [(0, lane) for lane in range(n_lanes)]
        spans = {}
        for seq_id in sorted(
            range(len(lengths)), key=lengths.__getitem__, reverse=True
        ):
            step, lane = lane_heap[0]
            spans[seq_id] = (slice(step, step + lengths[seq_id]), lane)
            heapq.heapreplace(lane_heap, (step + lengths[seq_id], lane))
        batch = np.full(
            (max(lane_heap)[0] + 1, n_lanes), self.end, tokens.dtype, order="F"
        )
        for seq_id, span in spans.items():
            batch[1:][span] = sequences[seq_id]

        log_probs = np.empty(batch[1:].shape, self.parameters.dtype, order="F")
        state = np.zeros((self.width, n_lanes), log_probs.dtype)
        steps = _SCORED_PER_WINDOW // n_lanes
        for start in range(0, len(log_probs), steps):
            log_probs[start : start + steps], state = self.run(
                batch[start : start + steps + 1], state
            )
        return np.array(
            [
                log_probs[spans[seq_id]].sum(dtype=float)
                for seq_id in range(len(lengths))
            ]
        )

    def trained(self, tokens: np.ndarray, n_lanes: int, learning_rate: float) -> "Gru":
        """Return a copy trained for one epoch with Adam, decaying the learning rate to zero."""
        steps = -(-len(tokens) // n_lanes)
        # Pad the last lane by wrapping around to the start of the stream.
        stream = np.resize(np.roll(tokens, 1), -(-len(tokens) // steps) * steps + 1)
        batch = np.lib.stride_tricks.sliding_window_view(stream, steps + 1)[
            ::steps
        ].T.copy()
        model = replace(self, parameters=self.parameters.copy())
        state = np.zeros((self.width, batch.shape[1]), np.float32)
        gradient, first_moment, second_moment = np.zeros(
            (3, len(self.parameters)), np.float32
        )
        for iteration, start in enumerate(range(0, steps, WINDOW), start=1):
            _, state = model.run(batch[start : start + WINDOW + 1], state, gradient)
            # Keep the moments of unused weights from decaying into subnormals, which are slow.
            gradient += 1e-12
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * (1 - start / steps)
                * (1 - 0.99**iteration) ** 0.5
                / (1 - 0.9**iteration)
            )
            model.parameters[:] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 0.05)
            )
        return model

    def run(
        self, window: np.ndarray, state: np.ndarray, gradient: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probabilities of ``window[1:]`` and the final hidden state.

        If given, ``gradient`` is overwritten with the gradient of the negative log-likelihood.
        """
        embeddings, input_weights, recurrent_weights, _, _ = self._weights
        window = np.ascontiguousarray(window, np.intp)
        inputs, width = window[:-1], self.width
        state_mask = (inputs != self.end).astype(state.dtype)
        embedded = np.ones((len(inputs), width + 1, inputs.shape[1]), state.dtype)
        embedded[:, :width] = embeddings.take(inputs, axis=0).transpose(0, 2, 1)
        outputs = np.ones((*inputs.shape, width + 1), state.dtype)
        activations = []
        for step, step_input in enumerate(embedded):
            prev_state = state * state_mask[step]
            input_proj = input_weights @ step_input
            state_proj = recurrent_weights @ prev_state
            gates = input_proj[: 2 * width]
            candidate = input_proj[2 * width :]
            recurrent_term = state_proj[2 * width :]
            # Update and reset gates, computed as sigmoid(2x) = (tanh(x) + 1) / 2.
            gates += state_proj[: 2 * width]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            recurrent_term *= gates[width:]
            candidate += recurrent_term
            np.tanh(candidate, out=candidate)
            gated_delta = prev_state - candidate
            gated_delta *= gates[:width]
            state = candidate + gated_delta
            outputs[step, :, :width] = state.T
            if gradient is not None:
                activations.append(
                    (prev_state, gates, recurrent_term, candidate, gated_delta)
                )
        log_probs, d_outputs = self._predict(
            outputs.reshape(-1, width + 1), window[1:].ravel(), gradient
        )
        if gradient is not None:
            d_outputs = d_outputs.reshape(*inputs.shape, width).transpose(0, 2, 1)
            self._backpropagate(
                inputs, embedded, state_mask, activations, d_outputs, gradient
            )
        return log_probs.reshape(inputs.shape), state

    def _predict(
        self, outputs: np.ndarray, targets: np.ndarray, gradient: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities and, in training, the loss gradient for each output."""
        *_, class_weights, token_weights = self._weights
        is_training = gradient is not None
        # Outputs lie between -1 and 1, so the weights bound the logits.
        is_exp_safe = (
            max(np.linalg.norm(w, np.inf) for w in (class_weights, token_weights))
            < _SAFE_LOGIT
        )

        def compute_logits(weights: np.ndarray, states: np.ndarray) -> np.ndarray:
            logits = weights @ states.T
            return logits if is_exp_safe else logits - logits.max(axis=0)

        order = np.argsort(self._class_of.take(targets), kind="stable")
        outputs = outputs.take(order, axis=0)
        targets = targets.take(order)
        classes = self._class_of.take(targets).astype(np.intp)
        logits = compute_logits(class_weights, outputs)
        log_probs = _log_softmax_at(logits, classes, is_training)
        if is_training:
            *_, d_class_weights, d_token_weights = self._views(gradient)
            d_class_weights[:], d_token_weights[:] = logits @ outputs, 0
            d_outputs = logits.T @ class_weights[:, :-1]
        class_offsets = np.searchsorted(classes, np.arange(len(self.bounds)))
        local_targets = targets - self.bounds.take(classes)
        for rows, class_tokens in zip(
            _edges_to_slices(class_offsets), _edges_to_slices(self.bounds)
        ):
            logits = compute_logits(token_weights[class_tokens], outputs[rows])
            log_probs[rows] += _log_softmax_at(logits, local_targets[rows], is_training)
            if is_training:
                d_token_weights[class_tokens] = logits @ outputs[rows]
                d_outputs[rows] += logits.T @ token_weights[class_tokens, :-1]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_outputs.take(inverse_order, axis=0) if is_training else None
        )

    def _backpropagate(
        self,
        inputs: np.ndarray,
        embedded: np.ndarray,
        state_mask: np.ndarray,
        activations: list[tuple[np.ndarray, ...]],
        d_outputs: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        _, input_weights, recurrent_weights, _, _ = self._weights
        d_embeddings, d_input_weights, d_recurrent_weights, _, _ = self._views(gradient)
        d_input_weights[:] = d_recurrent_weights[:] = 0
        width = self.width
        d_embedded = np.empty((width, *inputs.shape), d_outputs.dtype)
        d_preactivations = np.empty((3 * width, inputs.shape[1]), d_outputs.dtype)
        d_prev_state = 0
        for step in reversed(range(len(inputs))):
            prev_state, gates, recurrent_term, candidate, gated_delta = activations[
                step
            ]
            d_state = np.ascontiguousarray(d_outputs[step]) + d_prev_state
            one_minus_gates = 1 - gates
            d_candidate = (
                d_state * one_minus_gates[:width] * (1 - candidate * candidate)
            )
            np.multiply(d_state, gated_delta, out=d_preactivations[:width])
            np.multiply(
                d_candidate, recurrent_term, out=d_preactivations[width : 2 * width]
            )
            d_preactivations[: 2 * width] *= 2 * one_minus_gates
            d_preactivations[2 * width :] = d_candidate
            d_input_weights += d_preactivations @ embedded[step].T
            d_embedded[:, step] = input_weights[:, :-1].T @ d_preactivations
            d_preactivations[2 * width :] *= gates[width:]
            d_recurrent_weights += d_preactivations @ prev_state.T
            d_prev_state = (
                recurrent_weights.T @ d_preactivations + d_state * gates[:width]
            ) * state_mask[step]
        tokens = inputs.ravel()
        for dim, values in enumerate(d_embedded.reshape(width, -1)):
            d_embeddings[:, dim] = np.bincount(tokens, values, len(d_embeddings))
