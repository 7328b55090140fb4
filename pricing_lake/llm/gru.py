"""Per-task training and inference for a GRU language model with a class-factored softmax.

A token's probability is P(class) * P(token | class) (Goodman, 2001), so two small softmaxes
replace one over the full vocabulary. Token ids are assigned in descending frequency order. The
first few, which account for half of a text, are singleton classes and need no second softmax;
after them, every ``class_size`` consecutive ids form one class. Documents are batched into
parallel sequences (lanes), and the batch dimension is the last axis of the recurrent arrays.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pricing_lake.llm.arrays import find_run_offsets

# End-of-document token. As an input, it resets the hidden state to zero for the next document.
END_TOKEN = 0
TOKEN_TYPE = np.dtype("<u2")

BPTT_STEPS = 16
MAX_LANES = 384

# Tasks with little text use a smaller batch size so that they still make about this many updates.
_MIN_UPDATES = 100
_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.99
_EPSILON = 1e-5

# The logits for this many tokens fit in CPU cache; a power of two would cause cache set conflicts.
_BLOCK_SIZE = 1040
# Logits up to this magnitude can be exponentiated in float32 without subtracting the maximum.
_SAFE_LOGIT = 60

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class ModelShape:
    """Dimensions of a model whose parameters are stored in one flat vector."""

    n_classes: int = 64
    class_size: int = 64
    n_inputs: int = 16
    n_hidden: int = 24
    n_alone: int = 8

    @property
    def n_tokens(self) -> int:
        """The vocabulary size."""
        return self.n_alone + self.n_classes * self.class_size

    def layout(self) -> dict[str, tuple[int, ...]]:
        """Return each parameter array's shape. The last column of an output array is its bias."""
        return {
            "embedding": (self.n_tokens, self.n_inputs),
            "input": (3 * self.n_hidden, self.n_inputs),
            "recurrent": (3 * self.n_hidden, self.n_hidden),
            "bias": (3 * self.n_hidden, 1),
            "classes": (self.n_alone + self.n_classes, self.n_hidden + 1),
            "members": (self.n_classes, self.class_size, self.n_hidden + 1),
        }

    def views(self, vector: np.ndarray) -> Arrays:
        """Split a flat vector into named views with the shapes given by ``layout``."""
        layout = self.layout()
        parts = np.split(
            vector, np.cumsum([np.prod(dims) for dims in layout.values()])[:-1]
        )
        return {name: part.reshape(layout[name]) for name, part in zip(layout, parts)}

    def initial(self, counts: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict the add-one smoothed unigram distribution."""
        parameters = np.zeros(
            sum(np.prod(dims) for dims in self.layout().values()), np.float32
        )
        weights = self.views(parameters)
        rng = np.random.default_rng(0)
        weights["embedding"][:] = rng.normal(0, 0.1, weights["embedding"].shape)
        for matrix in (weights["input"], weights["recurrent"]):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        probs = (counts + 1) / (counts + 1).sum()
        by_class = probs[self.n_alone :].reshape(self.n_classes, self.class_size)
        weights["classes"][:, -1] = np.log([*probs[: self.n_alone], *by_class.sum(1)])
        weights["members"][..., -1] = np.log(by_class / by_class.sum(1, keepdims=True))
        return parameters


def run_window(
    weights: Arrays,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
    gradients: Arrays | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log probability of each ``(step, lane)`` target and the final hidden state.

    If ``gradients`` is given, the gradients of the summed negative log-likelihood are accumulated
    into it. Backpropagation is truncated at the window's first step.
    """
    embedded = weights["embedding"].take(inputs, axis=0).transpose(0, 2, 1).copy()
    state_mask = (inputs != END_TOKEN).astype(state.dtype)
    tape = []
    features = np.empty((len(state) + 1, *inputs.shape), state.dtype)
    features[-1] = 1
    for step in range(len(inputs)):
        state, activations = _forward_step(
            weights, embedded[step], state * state_mask[step]
        )
        features[:-1, step] = state
        if gradients:
            tape.append(activations)

    # Sort the targets by class so that each class needs only one matrix multiplication.
    order = np.argsort(targets.ravel(), kind="stable")
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    features = features.reshape(len(features), -1)
    blocks = []
    scores = []
    for start in range(0, len(order), _BLOCK_SIZE):
        block_indices = order[start : start + _BLOCK_SIZE]
        blocks.append(features.take(block_indices, axis=1, mode="clip"))
        scores.append(
            _predict(weights, blocks[-1], targets.take(block_indices), gradients)
        )

    if gradients:
        output_grads = (
            np.hstack(blocks)[:-1]
            .take(inverse, axis=1, mode="clip")
            .reshape(-1, *inputs.shape)
        )
        state_grad = 0
        for step in reversed(range(len(inputs))):
            grad = output_grads[:, step] + state_grad
            state_grad = _backward_step(
                weights, embedded[step], tape[step], grad, gradients
            )
            state_grad *= state_mask[step]
        width = embedded.shape[1]
        flat_indices = (
            inputs.astype(np.intp)[:, None] * width + np.arange(width)[:, None]
        )
        np.add.at(
            gradients["embedding"].ravel(), flat_indices.ravel(), embedded.ravel()
        )
    return np.concatenate(scores)[inverse].reshape(inputs.shape), state


def _forward_step(
    weights: Arrays, embedded: np.ndarray, prev_state: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Return the next hidden state and the activations needed by ``_backward_step``.

    In-place operations keep the arrays in CPU cache.
    """
    n_hidden = len(prev_state)
    input_proj = weights["input"] @ embedded
    hidden_proj = weights["recurrent"] @ prev_state
    input_proj += weights["bias"]
    gates = hidden_proj[: 2 * n_hidden]
    recurrent_term = hidden_proj[2 * n_hidden :]
    gates += input_proj[: 2 * n_hidden]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    update_gate = gates[:n_hidden]
    reset_gate = gates[n_hidden:]
    recurrent_term *= reset_gate
    candidate = input_proj[2 * n_hidden :] + recurrent_term
    np.tanh(candidate, out=candidate)
    gated_delta = prev_state - candidate
    gated_delta *= update_gate
    return candidate + gated_delta, (prev_state, hidden_proj, candidate, gated_delta)


def _backward_step(
    weights: Arrays,
    embedded: np.ndarray,
    activations: tuple,
    grad: np.ndarray,
    gradients: Arrays,
) -> np.ndarray:
    """Backpropagate one step and return the gradient of the previous hidden state.

    ``embedded`` is overwritten with its gradient; ``activations`` and ``grad`` are used as buffers.
    """
    prev_state, proj_grads, candidate, gated_delta = activations
    update_gate, reset_gate, recurrent_term = proj_grads.reshape(3, *prev_state.shape)
    state_grad = grad * update_gate
    grad -= state_grad
    np.multiply(grad, gated_delta, out=update_gate)
    candidate *= candidate
    grad *= np.subtract(1, candidate, out=candidate)
    recurrent_grad = grad * reset_gate
    np.multiply(grad - recurrent_grad, recurrent_term, out=reset_gate)
    recurrent_term[:] = recurrent_grad
    gradients["recurrent"] += proj_grads @ prev_state.T
    state_grad += weights["recurrent"].T @ proj_grads
    # The input feeds the candidate directly, whereas the state goes through the reset gate.
    recurrent_term[:] = grad
    gradients["bias"][:, 0] += proj_grads @ np.ones(
        proj_grads.shape[1], proj_grads.dtype
    )
    gradients["input"] += proj_grads @ embedded.T
    np.matmul(weights["input"].T, proj_grads, out=embedded)
    return state_grad


def _predict(
    weights: Arrays, features: np.ndarray, targets: np.ndarray, gradients: Arrays | None
) -> np.ndarray:
    """Return the log probabilities of ``targets``, which must be sorted by class.

    If ``gradients`` is given, accumulate into it and overwrite ``features`` with its gradient.
    """
    members = weights["members"]
    is_training = bool(gradients)
    n_singletons = len(weights["classes"]) - len(members)
    split = np.searchsorted(targets, n_singletons)
    classes, member_ids = np.divmod(targets[split:] - n_singletons, members.shape[1])
    runs = [
        (classes[a], slice(a, b))
        for a, b in pairwise(find_run_offsets(classes).tolist())
    ]

    base2_features = features * math.log2(math.e)
    class_logits = weights["classes"] @ base2_features
    member_features = base2_features[:, split:]
    member_logits = np.empty((members.shape[1], len(member_ids)), features.dtype)
    for class_id, columns in runs:
        np.matmul(
            members[class_id],
            member_features[:, columns],
            out=member_logits[:, columns],
        )
    scores = _softmax(
        class_logits, np.append(targets[:split], n_singletons + classes), is_training
    )
    scores[split:] += _softmax(member_logits, member_ids, is_training)

    if is_training:
        gradients["classes"] += class_logits @ features.T
        features[:, :split], member_features = 0, features[:, split:]
        for class_id, columns in runs:
            logit_grads = member_logits[:, columns]
            inputs = member_features[:, columns]
            gradients["members"][class_id] += logit_grads @ inputs.T
            np.matmul(members[class_id].T, logit_grads, out=inputs)
        features += weights["classes"].T @ class_logits
    return scores


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the natural log probability of the target row in each column of base-2 logits.

    ``logits`` is overwritten, and holds its own gradient afterwards if ``compute_grad`` is set.
    """
    flat_logits = logits.ravel()
    indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    if (
        flat_logits.max(initial=0) > _SAFE_LOGIT
        or flat_logits[indices].min(initial=0) < -_SAFE_LOGIT
    ):
        logits -= logits.max(0)
    target_logits = flat_logits[indices]
    totals = np.ones(len(logits), logits.dtype) @ np.exp2(logits, out=logits)
    if compute_grad:
        logits *= 1 / totals
        flat_logits[indices] -= 1
    return target_logits * math.log(2) - np.log(totals)


def train(
    shape: ModelShape,
    initial_parameters: np.ndarray,
    tokens: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Run one epoch of Adam on the concatenated documents in ``tokens``; return the parameters."""
    n_lanes = int(np.clip(len(tokens) // (BPTT_STEPS * _MIN_UPDATES), 1, MAX_LANES))
    # Pad the last lane by wrapping around to the first tokens.
    stream = np.resize(tokens, -(-len(tokens) // n_lanes) * n_lanes)
    inputs, targets = (
        row.reshape(n_lanes, -1).T.copy() for row in (np.roll(stream, 1), stream)
    )
    parameters = initial_parameters.copy()
    gradient, mean, variance = np.zeros((3, len(parameters)), parameters.dtype)
    for step, scores in enumerate(
        _score_windows(shape, parameters, inputs, targets, gradient), 1
    ):
        # A tiny offset stops unused parameters from producing subnormals, which are very slow.
        gradient += 1e-12
        mean *= _MOMENTUM
        mean += gradient
        variance *= _VARIANCE_DECAY
        variance += np.square(gradient, out=gradient)
        # Both moments are unnormalised running sums of summed gradients; scalars rescale them.
        mean_scale = (1 - _MOMENTUM) / (1 - _MOMENTUM**step)
        std_scale = ((1 - _VARIANCE_DECAY) / (1 - _VARIANCE_DECAY**step)) ** 0.5
        update = np.sqrt(variance, out=gradient)
        update += _EPSILON * scores.size / std_scale
        np.divide(mean, update, out=update)
        update *= learning_rate * mean_scale / std_scale
        parameters -= update
        gradient[:] = 0
    return parameters


def log_probabilities(
    shape: ModelShape, parameters: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's natural log probability given the preceding tokens in its document."""
    lengths = np.diff(offsets)
    n_lanes = int(np.clip(len(tokens) // lengths.max(), 1, MAX_LANES))
    # Pack documents greedily, longest first, appending each to the currently shortest lane.
    lanes = [(0, lane) for lane in range(n_lanes)]
    slots = np.empty((len(lengths), 2), np.int64)
    for doc_index in np.argsort(-lengths, kind="stable"):
        slots[doc_index] = lane_length, lane = lanes[0]
        heapq.heapreplace(lanes, (lane_length + int(lengths[doc_index]), lane))
    n_steps = max(lanes)[0]
    positions = np.repeat(slots @ [1, n_steps] - offsets[:-1], lengths) + np.arange(
        len(tokens)
    )
    stream = np.full(n_lanes * n_steps, END_TOKEN, tokens.dtype)
    stream[positions] = tokens
    inputs, targets = (
        row.reshape(n_lanes, -1).T.copy() for row in (np.roll(stream, 1), stream)
    )
    return np.concatenate(
        list(_score_windows(shape, parameters, inputs, targets))
    ).T.ravel()[positions]


def _score_windows(
    shape: ModelShape,
    parameters: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Yield the scores of consecutive windows, carrying the hidden state between them."""
    weights = shape.views(parameters)
    gradients = None if gradient is None else shape.views(gradient)
    state = np.zeros((shape.n_hidden, inputs.shape[1]), parameters.dtype)
    for start in range(0, len(inputs), BPTT_STEPS):
        window = slice(start, start + BPTT_STEPS)
        scores, state = run_window(
            weights, inputs[window], targets[window], state, gradients
        )
        yield scores
