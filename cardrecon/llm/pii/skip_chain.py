"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Chain and skip edges together form cycles, e.g. when two names recur in either order, so marginals
are computed with loopy belief propagation. The same marginals provide the training gradient.
"""

from typing import NamedTuple

import numpy as np

from cardrecon.llm.pii.token_graph import (
    ABSENT_FEATURE,
    CHAIN,
    CUE_FEATURES,
    SKIP,
    Edges,
    TokenGraph,
)

# A message has converged once its relative change falls below this threshold.
_TOLERANCE = 1e-4
# After this many sweeps, message updates are damped by half to stop oscillation in cycles.
_UNDAMPED_SWEEPS = 20
_MAX_EXTRA_SWEEPS = 10_000
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.5
_L2_PENALTY = 0.02
# Keeps the weights of non-cue words at exactly zero.
_L1_PENALTY = 0.4


class SkipChain(NamedTuple):
    """CRF log potentials: `weights` per feature and label, `pairs` per edge kind and label pair.

    `features` holds `ABSENT_FEATURE`, then the sorted hashes of features with nonzero weights.
    """

    features: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray

    def labels(self, graph: TokenGraph) -> np.ndarray:
        """Predict each node's most probable label by running belief propagation to convergence."""
        feature_indices = _mask_repeated_cues(self._places(graph.features), graph)
        scores = sum(self.weights.take(row, axis=0) for row in feature_indices)
        messages = _Messages(graph.edges, self.weights.shape[1])
        return messages.propagate(scores, self.pairs).argmax(axis=1)

    def _places(self, features: np.ndarray) -> np.ndarray:
        """Look up each feature's row in `weights`. Most have none, so prefilter by hash prefix."""
        is_known_prefix = np.zeros(1 << 18, bool)
        is_known_prefix[self.features[1:] >> 46] = True
        candidates = np.flatnonzero(
            is_known_prefix.take((features >> 46).view(np.int64))
        )
        hashes = features.take(candidates)
        nearest = np.searchsorted(self.features, hashes, side="right") - 1
        feature_indices = np.zeros(features.shape, np.intp)
        feature_indices.put(candidates, nearest * (self.features[nearest] == hashes))
        return feature_indices


def train(graph: TokenGraph, true_labels: np.ndarray, labels: int) -> SkipChain:
    """Maximise the penalised likelihood of the true labels with Adam."""
    # Drop context features never seen on an entity (nearly all), as their weights would stay zero.
    hashes = graph.features.copy()
    for row in hashes[CUE_FEATURES]:
        row[~np.isin(row, row[true_labels != 0])] = ABSENT_FEATURE
    vocab, features = np.unique(
        np.append(np.uint64(ABSENT_FEATURE), hashes), return_inverse=True
    )
    features = _mask_repeated_cues(features[1:].reshape(graph.features.shape), graph)
    cues = np.unique(features[CUE_FEATURES])
    nodes = np.nonzero(features)[1]
    active = features[features != 0]
    one_hot = np.eye(labels)[true_labels]
    observed_pairs = np.zeros((len((CHAIN, SKIP)), labels, labels))
    for kind, earlier, later in graph.edges:
        observed_pairs[kind] += one_hot[earlier].T @ one_hot[later]

    params = np.zeros((len(vocab) + len(observed_pairs) * labels, labels))
    weights, pairs = params[: len(vocab)], params[len(vocab) :].reshape(
        observed_pairs.shape
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    # Messages are warm-started from the previous step, so two sweeps per weight update suffice.
    messages = _Messages(graph.edges, labels)
    for step in range(1, _TRAINING_STEPS + 1):
        beliefs = messages.propagate(
            sum(weights.take(row, axis=0) for row in features), pairs, 2
        )
        residuals = (one_hot - beliefs).T.copy()
        weight_grad = np.array(
            [np.bincount(active, row[nodes], len(vocab)) for row in residuals]
        ).T
        pair_grad = observed_pairs - messages.expected_pairs(beliefs, pairs)
        gradient = np.vstack([weight_grad, *pair_grad]) - _L2_PENALTY * params
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1))
        step_sizes = learning_rate / (
            np.sqrt(second_moment / (1 - 0.9**step)) + _L1_PENALTY
        )
        params += step_sizes * first_moment / (1 - 0.8**step)
        l1_threshold = _L1_PENALTY * step_sizes[: len(vocab)]
        weights -= np.clip(weights, -l1_threshold, l1_threshold)
        weights[vocab == ABSENT_FEATURE] = 0
        # Cues may only favour entity labels, so mentions without a cue never outweigh a cued one.
        weights[cues] = np.maximum(weights.take(cues, axis=0), 0) * (
            np.arange(labels) > 0
        )
        # Skip edges only penalise disagreement, so token frequency does not favour any label.
        np.fill_diagonal(pairs[SKIP], 0)

    # Normalise rows to sum to one, so mentions without a cue favour no label, however numerous.
    pairs[SKIP] -= np.log(np.exp(pairs[SKIP]).sum(axis=1, keepdims=True))
    keep_mask = weights.any(axis=1) | (vocab == ABSENT_FEATURE)
    return SkipChain(vocab[keep_mask], weights[keep_mask], pairs.copy())


def _mask_repeated_cues(feature_indices: np.ndarray, graph: TokenGraph) -> np.ndarray:
    """Zero out cues seen at an earlier mention of the token, so weak cues do not accumulate."""
    for row in feature_indices[CUE_FEATURES]:
        cued = np.flatnonzero(row)
        _, first_idx = np.unique(
            row[cued] * len(row) + graph.first_mention[cued], return_index=True
        )
        row[np.delete(cued, first_idx)] = 0
    return feature_indices


class _DirectedEdges(NamedTuple):
    """A batch of directed edges with their outgoing (`sent`) and reverse (`received`) messages."""

    sources: np.ndarray
    targets: np.ndarray
    potential: np.ndarray
    sent: np.ndarray
    received: np.ndarray


class _Messages:
    """The sum-product messages along every edge, in both directions."""

    def __init__(self, edges: list[Edges], labels: int):
        self._edges = edges
        self._forward = [np.ones((len(batch.later), labels)) for batch in edges]
        self._backward = [np.ones((len(batch.later), labels)) for batch in edges]

    def propagate(
        self, scores: np.ndarray, pairs: np.ndarray, max_sweeps: int | None = None
    ) -> np.ndarray:
        """Return each node's label marginals at convergence, or after `max_sweeps` sweeps.

        Only updated nodes resend messages, so each text's result is independent of the others.
        """
        beliefs = np.exp(scores, dtype=float)
        for (_, earlier, later), forward, backward in self._by_edges():
            _multiply_rows(beliefs, later, forward)
            _multiply_rows(beliefs, earlier, backward)
        schedule = self._schedule(np.exp(pairs))
        step = 0
        changed_at = np.zeros(len(scores), np.int64)
        for sweep in range(1, len(scores) + _MAX_EXTRA_SWEEPS):
            is_damped = sweep > _UNDAMPED_SWEEPS
            for batch in schedule:
                step += 1
                pending = np.flatnonzero(
                    changed_at.take(batch.sources) >= step - len(schedule)
                )
                if len(pending):
                    updated = _send_messages(beliefs, batch, pending, is_damped)
                    changed_at[batch.targets[updated]] = step
                    if is_damped:
                        changed_at[batch.sources[updated]] = step
            if sweep == max_sweeps or changed_at.max(initial=0) <= step - len(schedule):
                return _normalise_rows(beliefs)
        raise ArithmeticError("the random field's beliefs did not settle")

    def expected_pairs(self, beliefs: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the expected count of each label pair for each edge kind."""
        expected = np.zeros_like(pairs)
        potentials = np.exp(pairs)
        for (kind, earlier, later), forward, backward in self._by_edges():
            left = beliefs[earlier] / backward
            right = beliefs[later] / forward
            normaliser = ((left @ potentials[kind]) * right).sum(axis=1, keepdims=True)
            expected[kind] += potentials[kind] * ((left / normaliser).T @ right)
        return expected

    def _schedule(self, potentials: np.ndarray) -> list[_DirectedEdges]:
        """Schedule one sweep: up the mention trees by level, along the chains, then back down."""
        up, down = [], []
        for (kind, earlier, later), forward, backward in self._by_edges():
            up.append(
                _DirectedEdges(later, earlier, potentials[kind].T, backward, forward)
            )
            down.append(
                _DirectedEdges(earlier, later, potentials[kind], forward, backward)
            )
        return up[::-1] + down

    def _by_edges(self) -> zip:
        return zip(self._edges, self._forward, self._backward)


def _send_messages(
    beliefs: np.ndarray, batch: _DirectedEdges, pending: np.ndarray, is_damped: bool
) -> np.ndarray:
    """Send each source's belief to its target, excluding the message received from that target.

    Returns the indices of the `pending` edges whose message changed by more than the tolerance.
    """
    cavity = beliefs.take(batch.sources[pending], axis=0) / batch.received.take(
        pending, axis=0
    )
    message = _normalise_rows(cavity @ batch.potential)
    ratio = message / batch.sent.take(pending, axis=0)
    unconverged = np.flatnonzero(
        np.abs(ratio - 1) @ np.ones(ratio.shape[1]) > _TOLERANCE
    )
    updated = pending[unconverged]
    ratio = ratio.take(unconverged, axis=0)
    if is_damped:
        ratio = (1 + ratio) / 2
    _multiply_rows(beliefs, batch.targets[updated], ratio)
    _multiply_rows(batch.sent, updated, ratio)
    return updated


def _multiply_rows(values: np.ndarray, rows: np.ndarray, factors: np.ndarray) -> None:
    """Apply `values[rows] *= factors` several times faster by viewing each row as one element."""
    row_dtype = np.dtype((np.void, values.shape[1] * values.itemsize))
    values.view(row_dtype).put(
        rows, (values.take(rows, axis=0) * factors).view(row_dtype)
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1],) * 2))
