"""In-memory helpers that compute shingle sets, MinHash signatures and similarities within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of shingles per matrix chunk, which bounds matrix size regardless of text length.
_CHUNK_SIZE = 4096


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all n-grams of ``width`` words.

    Words are split on ASCII whitespace and are not normalized. Text with fewer than ``width`` words
    yields one shingle, and text without words yields none.
    """
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the shingle set of each text. Texts must not be null."""
    return (hash_shingles(text.as_buffer().to_pybytes(), width) for text in texts)


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature with one 16-bit token per odd 32-bit multiplier.

    The probability that two sets match on a token is their Jaccard similarity.
    """
    high_bits = (shingles >> 32).astype(np.uint32)[:, None]
    chunk_mins = [
        (high_bits[i : i + _CHUNK_SIZE] * multipliers).min(axis=0)
        for i in range(0, len(high_bits), _CHUNK_SIZE)
    ]
    min_hashes = np.minimum.reduce(chunk_mins)
    return (min_hashes ^ (min_hashes >> 16)).astype(np.int16)


def pairwise_jaccard(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the exact Jaccard similarity matrix of non-empty sets, with 0 on the diagonal."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    shingles = shingles[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = set_indices[is_shared]
    shingle_indices = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, shingle_indices.max(initial=-1) + 1, _CHUNK_SIZE):
        chunk = slice(*np.searchsorted(shingle_indices, [start, start + _CHUNK_SIZE]))
        incidence = np.zeros(
            (len(sets), shingle_indices[chunk][-1] - start + 1), np.float32
        )
        incidence[set_indices[chunk], shingle_indices[chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, 0)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def find_component_roots(
    num_vertices: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest index in each vertex's connected component.

    ``is_linked(vertex, others)`` returns a boolean mask of the ``others`` adjacent to ``vertex``. Visited
    vertices are not tested again, so a group of near-duplicates takes a single pass.
    """
    roots = np.arange(num_vertices)
    unvisited = np.arange(num_vertices)
    frontier = []
    while len(unvisited):
        if frontier:
            vertex = frontier.pop()
        else:
            vertex, unvisited = unvisited[0], unvisited[1:]
        is_neighbor = is_linked(vertex, unvisited)
        roots[unvisited[is_neighbor]] = roots[vertex]
        frontier.extend(unvisited[is_neighbor])
        unvisited = unvisited[~is_neighbor]
    return roots
