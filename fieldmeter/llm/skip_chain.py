"""Loopy belief propagation in a skip-chain conditional random field (Sutton and McCallum, 2004).

Tokens form a linear chain, and *skip edges* link distant tokens that should share a label. Arrays
have shape (label, token), and each sweep updates all messages in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Label for tokens that are not part of any entity.
OUTSIDE = 0

# Number of message-passing sweeps over the linear chain only, then over the full loopy graph.
CHAIN_SWEEPS, LOOPY_SWEEPS = 2, 3

# Similar tokens are linked only if chain-only inference gives one of them at least this entity probability.
# Otherwise their labels already agree, and repetition alone must not count as evidence.
MIN_CANDIDATE_PROBABILITY = 0.5

# Clip potentials to at least exp(-20) times the maximum so that float32 products do not underflow.
_LOG_FLOOR = -20.0


@dataclass(frozen=True, eq=False)
class SkipEdges:
    """Star graphs linking each group's hub token to the rest of the group, so edges never outnumber tokens.

    ``spokes`` holds ``degrees[i]`` consecutive entries for each ``hubs[i]``.
    """

    hubs: np.ndarray
    degrees: np.ndarray
    spokes: np.ndarray

    @classmethod
    def around_suspects(
        cls, tokens: np.ndarray, groups: np.ndarray, entity_probs: np.ndarray
    ) -> "SkipEdges":
        """Build skip edges, using the token with the highest entity probability as each group's hub."""
        selected = np.flatnonzero(
            np.isin(groups, groups[entity_probs >= MIN_CANDIDATE_PROBABILITY])
        )
        selected = selected[np.lexsort((-entity_probs[selected], groups[selected]))]
        _, starts, sizes = np.unique(
            groups[selected], return_index=True, return_counts=True
        )
        return cls(
            tokens[selected][starts[sizes > 1]],
            sizes[sizes > 1] - 1,
            np.delete(tokens[selected], starts),
        )


@dataclass(frozen=True, eq=False)
class Beliefs:
    """Per-token label marginals and, per edge type, the endpoint beliefs excluding that edge's own messages."""

    marginals: np.ndarray
    edges: SkipEdges
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


def propagate_beliefs(
    scores: np.ndarray,
    chain: np.ndarray,
    skip: np.ndarray,
    tokens: np.ndarray,
    groups: np.ndarray,
) -> Beliefs:
    """Run sum-product inference given unary, chain (left, right) and skip (hub, spoke) log potentials.

    Entries of ``tokens`` with the same id in ``groups`` are candidates for skip edges.
    """
    chain, skip, unary = np.exp(chain), np.exp(skip), _potentials(scores)
    local_evidence = unary.copy()
    from_left = np.ones_like(unary)
    from_right = np.ones_like(unary)

    def sweep_chain() -> tuple[np.ndarray, np.ndarray]:
        left_ends = local_evidence[:, :-1] * from_left[:, :-1]
        right_ends = local_evidence[:, 1:] * from_right[:, 1:]
        _normalize_messages(chain.T @ left_ends, out=from_left[:, 1:])
        _normalize_messages(chain @ right_ends, out=from_right[:, :-1])
        return left_ends, right_ends

    def get_chain_beliefs(positions: np.ndarray) -> np.ndarray:
        return (
            unary.take(positions, axis=1)
            * from_left.take(positions, axis=1)
            * from_right.take(positions, axis=1)
        )

    for _ in range(CHAIN_SWEEPS):
        sweep_chain()
    edges = SkipEdges.around_suspects(
        tokens, groups, 1 - _normalize_messages(get_chain_beliefs(tokens))[OUTSIDE]
    )
    for _ in range(LOOPY_SWEEPS):
        spoke_ends = get_chain_beliefs(edges.spokes)
        log_messages = np.log(_normalize_messages(skip @ spoke_ends))
        hub_totals = np.add.reduceat(
            log_messages, np.cumsum(edges.degrees) - edges.degrees, axis=1
        )
        hub_ends = _potentials(
            np.repeat(
                np.log(get_chain_beliefs(edges.hubs)) + hub_totals,
                edges.degrees,
                axis=1,
            )
            - log_messages
        )
        local_evidence[:, edges.hubs] = _potentials(
            scores.take(edges.hubs, axis=1) + hub_totals
        )
        local_evidence[:, edges.spokes] = _normalize_messages(
            unary.take(edges.spokes, axis=1) * (skip.T @ hub_ends)
        )
        chain_ends = sweep_chain()
    return Beliefs(
        _normalize_messages(local_evidence * from_left * from_right),
        edges,
        chain_ends,
        (hub_ends, spoke_ends),
    )


def pairwise_gradient(
    log_potential: np.ndarray,
    endpoint_beliefs: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute the log-likelihood gradient for one edge type: observed minus expected label pair counts.

    Pairs involving ``OUTSIDE`` stay at log potential 0. They would be redundant with the unary scores,
    and fixing them keeps messages from non-entity tokens uniform, so inference converges in a few sweeps.
    """
    potential, (first, second) = np.exp(log_potential), map(
        _normalize_messages, endpoint_beliefs
    )
    expected = potential * (
        first / (first * (potential @ second)).sum(axis=0) @ second.T
    )
    observed = np.bincount(
        labels[0] * len(potential) + labels[1], minlength=potential.size
    ).reshape(potential.shape)
    grad = observed - expected
    grad[OUTSIDE] = grad[:, OUTSIDE] = 0
    return grad


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=0), _LOG_FLOOR))


def _normalize_messages(
    messages: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    return np.multiply(messages, 1 / messages.sum(axis=0), out=out)
