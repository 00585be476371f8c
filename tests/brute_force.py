"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence


def component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def random_walk_outcomes(
    transitions: Counter, absorbing_states: Sequence[str], steps: int = 2000
) -> dict[str, list[float]]:
    """Map each transient state to its outgoing transition count and absorption probabilities within `steps`."""
    totals = Counter()
    for (state, _), count in transitions.items():
        if state not in absorbing_states:
            totals[state] += count
    outcomes = {state: [total] for state, total in totals.items()}
    for absorbing_state in absorbing_states:
        probabilities = Counter()
        for _ in range(steps):
            next_probabilities = Counter({absorbing_state: 1.0})
            for (state, target), count in transitions.items():
                if state in totals:
                    next_probabilities[state] += (
                        probabilities[target] * count / totals[state]
                    )
            probabilities = next_probabilities
        for state in totals:
            outcomes[state].append(probabilities[state])
    return outcomes
