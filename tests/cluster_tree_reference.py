"""The choice of stable clusters on a small tree in memory."""

from __future__ import annotations


def excess_of_mass(tree: list[tuple], density: list[float]) -> list[tuple]:
    """The most stable, non-overlapping ``(level, component)`` of a cluster tree.

    ``tree`` holds ``(level, component, size, parent)``, the parent one level
    up, where density is lower.  A component with one child is the same
    cluster at a lower density, so its stability, size times density range,
    adds up over the levels until it splits.  A cluster is chosen over its parts if it is
    at least as stable as all of them together.  A single root holds all
    points and is chosen only if it never splits.
    """
    nodes = {(level, component): (size, (level + 1, parent)) for level, component, size, parent in tree}
    children: dict[tuple, list[tuple]] = {}
    for node, (_, parent) in nodes.items():
        if parent in nodes:
            children.setdefault(parent, []).append(node)
    own, parts, best, chosen = {}, {}, {}, {}
    for node in sorted(nodes, key=lambda n: n[0]):
        level, below = node[0], children.get(node, [])
        lower = density[level + 1] if level + 1 < len(density) else 0.0
        own[node] = nodes[node][0] * (density[level] - lower)
        if len(below) == 1:
            own[node] += own[below[0]]
            parts[node] = parts[below[0]]
        else:
            parts[node] = [c for child in below for c in chosen[child]], sum(best[child] for child in below)
        inner, total = parts[node]
        chosen[node] = inner if inner and total > own[node] else [node]
        best[node] = max(own[node], total)
    roots = [n for n, (_, parent) in nodes.items() if parent not in nodes]
    if len(roots) == 1:
        return parts[roots[0]][0] or roots
    return [c for root in roots for c in chosen[root]]
