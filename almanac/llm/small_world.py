"""Hierarchical navigable small-world graphs over unit vectors (Malkov and Yashunin, 2018).

A graph has layers: all vectors are on the lowest one, a sixteenth of them on the next, and
so on. On each layer a vector is linked to near ones in different directions. A search
starts on the top layer, keeps a beam of the nearest vectors seen, follows their links until
the beam has no vector left whose links are unknown, and goes down with what it found.

Many searches advance together, one step of all of them at a time, as array operations.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
LAYER_RATIO = 16
BUILD_WIDTH = 48
BUILD_BATCH = 512
OPENED_AT_ONCE = 4


def layer_sizes(n: int) -> list[int]:
    """Number of vectors on each layer, lowest first; a layer holds the first ones of the one below."""
    sizes = [n]
    while sizes[-1] > LAYER_RATIO:
        sizes.append(-(-sizes[-1] // LAYER_RATIO))
    return sizes


def _ranked(rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs sorted by row as one padded line of nodes and scores for each of n rows."""
    place = np.arange(len(rows)) - np.searchsorted(rows, rows, "left")
    width = int(place.max()) + 1 if len(rows) else 0
    ids, near = np.full((n, width), -1, np.int32), np.full((n, width), -np.inf, np.float32)
    ids[rows, place], near[rows, place] = nodes, scores
    return ids, near


def unseen_neighbours(links: np.ndarray, rows: np.ndarray, nodes: np.ndarray,
                      seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row and a node linked from its given nodes that it hasn't seen; they are marked as seen."""
    near = links[nodes]
    keys = (rows[:, None].astype(np.int64) * seen.shape[1] + near)[near >= 0]
    keys = np.unique(keys[~seen.ravel()[keys]])
    seen.ravel()[keys] = True
    return keys // seen.shape[1], keys % seen.shape[1]


def _scores(x: np.ndarray, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x[nodes], queries[rows])


def search_layer(x: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int,
                 seen: np.ndarray, least: float = np.inf) -> tuple[np.ndarray, np.ndarray, list]:
    """The nearest nodes found for each query and their scores, nearest first, padded with -1.

    Also all pairs of a query and a seen node with a score of at least least, in the beam or not.
    """
    n = len(queries)
    rows, columns = np.nonzero(start >= 0)
    nodes = start[rows, columns]
    seen[rows, nodes] = True
    scores = _scores(x, queries, rows, nodes)
    above = [(rows[scores >= least], nodes[scores >= least].astype(np.int64))]
    ids, near = _ranked(rows, nodes, scores, n)
    opened = np.zeros(ids.shape, bool)
    while True:
        waiting = (ids >= 0) & ~opened
        chosen = waiting & (np.cumsum(waiting, axis=1) <= OPENED_AT_ONCE)
        rows, columns = np.nonzero(chosen)
        if not len(rows):
            return ids, near, above
        opened |= chosen
        rows, nodes = unseen_neighbours(links, rows, ids[rows, columns], seen)
        scores = _scores(x, queries, rows, nodes)
        above.append((rows[scores >= least], nodes[scores >= least]))
        more, scores = _ranked(rows, nodes, scores, n)
        ids, near = np.hstack([ids, more]), np.hstack([near, scores])
        opened = np.hstack([opened, np.zeros(more.shape, bool)])
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        ids, near, opened = (np.take_along_axis(a, order, axis=1) for a in (ids, near, opened))


def _spread(x: np.ndarray, of: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
    """count candidates of each node: first near ones that are nearer to it than to each other, then the rest."""
    vectors = x[candidates]
    scores = np.where(candidates >= 0, np.matmul(vectors, x[of][:, :, None])[:, :, 0], -np.inf)
    order = np.argsort(-scores, axis=1, kind="stable")
    candidates, scores = (np.take_along_axis(a, order, axis=1) for a in (candidates, scores))
    vectors = np.take_along_axis(vectors, order[:, :, None], axis=1)
    between = np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept, nearest = np.zeros(scores.shape, bool), np.full(scores.shape, -np.inf, np.float32)
    for c in range(scores.shape[1]):
        kept[:, c] = (scores[:, c] > nearest[:, c]) & (kept.sum(axis=1) < count)
        nearest = np.where(kept[:, c, None], np.maximum(nearest, between[:, c]), nearest)
    order = np.argsort(np.where(candidates < 0, 2, ~kept), axis=1, kind="stable")[:, :count]
    chosen = np.take_along_axis(candidates, order, axis=1)
    return np.pad(chosen, ((0, 0), (0, count - chosen.shape[1])), constant_values=-1)


def _link_back(x: np.ndarray, links: np.ndarray, sources: np.ndarray) -> None:
    """Add links from the new links' ends back to the sources; a full end keeps a spread-out choice."""
    rows, columns = np.nonzero(links[sources] >= 0)
    ends, back = links[sources][rows, columns], sources[rows]
    order = np.argsort(ends, kind="stable")
    of, rows = np.unique(ends[order], return_inverse=True)
    more, _ = _ranked(rows, back[order], np.zeros(len(rows)), len(of))
    for first in range(0, len(of), BUILD_BATCH):
        part = slice(first, first + BUILD_BATCH)
        both = np.hstack([links[of[part]], more[part]])
        links[of[part]] = _spread(x, of[part], both, links.shape[1])


def build_graph(x: np.ndarray) -> list[np.ndarray]:
    """Links of each layer's nodes, lowest layer first, padded with -1; x holds unit vectors in random order."""
    sizes = layer_sizes(len(x))
    graph = [np.full((n, LINKS * (2 if k == 0 else 1)), -1, np.int32) for k, n in enumerate(sizes)]
    done = 1
    while done < len(x):
        # No batch crosses a layer's end, so that all its nodes are on the same layers.
        end = min([done + min(done, BUILD_BATCH), *(n for n in sizes if n > done)])
        new = np.arange(done, end)
        start = np.zeros((len(new), 1), np.int32)
        inside = np.where(np.tri(len(new), k=-1, dtype=bool), x[new] @ x[new].T, -np.inf)
        beside = np.argsort(-inside, axis=1, kind="stable")[:, :LINKS]
        beside = np.where(np.take_along_axis(inside, beside, axis=1) > -np.inf, new[beside], -1)
        for layer in range(len(sizes) - 1, -1, -1):
            links = graph[layer]
            seen = np.zeros((len(new), len(links)), bool)
            start, *_ = search_layer(x, links, x[new], start, BUILD_WIDTH if end <= len(links) else 4, seen)
            if end <= len(links):
                links[new] = _spread(x, new, np.hstack([start, beside]).astype(np.int32), links.shape[1])
                _link_back(x, links, new)
        done = end
    return graph


def linked_above(x: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, least: float,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a node with a score of at least that, as far as beams of that width find them.

    Every such node that a search comes across counts, and the search goes on through all such nodes
    that are linked with it, so that large groups are found whole.
    """
    start = np.zeros((len(queries), 1), np.int32)
    for links in graph[:0:-1]:
        start, *_ = search_layer(x, links, queries, start, 8, np.zeros((len(queries), len(links)), bool))
    seen = np.zeros((len(queries), len(x)), bool)
    *_, found = search_layer(x, graph[0], queries, start, width, seen, least)
    rows, nodes = (np.concatenate(a) for a in zip(*found))
    while len(rows):
        rows, nodes = unseen_neighbours(graph[0], rows, nodes, seen)
        near = _scores(x, queries, rows, nodes) >= least
        rows, nodes = rows[near], nodes[near]
        found.append((rows, nodes))
    return tuple(np.concatenate(a) for a in zip(*found))
