"""Brute-force reference implementations for validating the distributed algorithms."""

import math
from collections import defaultdict

import numpy as np


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def haversine_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def kmeans(points: list[tuple], k: int, iterations: int) -> list[tuple]:
    """Run weighted k-means on (code, latitude, longitude, weight) points without early stopping."""
    centroids = [
        point[1:3] for point in sorted(points, key=lambda p: (-p[3], p[0]))[:k]
    ]
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            distances = [math.dist(point[1:3], centroid) for centroid in centroids]
            clusters[distances.index(min(distances))].append(point)
        for i, cluster in enumerate(clusters):
            if cluster:
                coords = [p[1:3] for p in cluster]
                weights = [p[3] for p in cluster]
                centroids[i] = np.average(coords, axis=0, weights=weights).tolist()
    return [
        (i + 1, *centroids[i], len(cluster), sum(point[3] for point in cluster))
        for i, cluster in enumerate(clusters)
    ]


def components(edges: list[tuple[int, int]]) -> list[list[int]]:
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    connected_components = []
    while adjacency:
        stack, members = [next(iter(adjacency))], set()
        while stack:
            node = stack.pop()
            members.add(node)
            stack += adjacency.pop(node, [])
        connected_components.append(sorted(members))
    return connected_components


def pagerank(edges: list[tuple[int, int, int]], damping: float) -> list[tuple]:
    """Return (node, out-weight, in-weight, score) by power iteration on the transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    if not nodes:
        return []
    weights = np.zeros((len(nodes), len(nodes)), dtype=int)
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    scores = uniform = np.full(len(nodes), 1 / len(nodes))
    transition_matrix = np.array(
        [row / row.sum() if row.any() else uniform for row in weights]
    )
    for _ in range(500):
        scores = damping * scores @ transition_matrix + (1 - damping) * uniform
    columns = (weights.sum(axis=1), weights.sum(axis=0), scores)
    return list(zip(nodes, *(values.tolist() for values in columns), strict=True))
