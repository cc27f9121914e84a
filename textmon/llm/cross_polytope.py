"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

Each hash function rotates a vector and returns the nearest signed axis. Three rounds of random sign
flips and a fast Hadamard transform approximate a random rotation. Several hashes are combined into
the bucket id for each hash table.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from textmon.llm.vectors import split_into_chunks

# Rotated axes per hash. Fixed so that collision probability does not depend on dimensionality.
N_AXES = 64
ROTATION_ROUNDS = 3
# Large enough that most vectors without a near-duplicate have no collisions.
BUCKETS_PER_VECTOR = 256

_N_CALIBRATION_PAIRS = 4000
_VALUES_PER_CHUNK = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``n_tables`` tables of ``n_hashes`` hashes, probing ``n_probes`` buckets in each."""

    n_tables: int
    n_hashes: int
    n_probes: int
    seed: int

    @classmethod
    def tuned(
        cls, n_vectors: int, cosine: float, recall: float, n_probes: int, seed: int
    ) -> "CrossPolytopeHash":
        """Choose enough hashes to separate ``n_vectors`` and enough tables to reach ``recall``.

        The per-table collision probability has no closed form, so it is estimated from random
        pairs with exactly this ``cosine`` similarity and then reduced by two standard errors.
        """
        n_hashes = math.ceil(
            math.log(BUCKETS_PER_VECTOR * max(n_vectors, 1), 2 * N_AXES)
        )
        single_table = cls(1, n_hashes, n_probes, seed)
        a, b = map(
            single_table.buckets,
            sample_pairs_with_cosine(cosine, _N_CALIBRATION_PAIRS, N_AXES, seed),
        )
        n_missed = (
            np.count_nonzero(~(probe_hits_bucket(a, b) | probe_hits_bucket(b, a))) + 1
        )
        miss_rate = n_missed / (_N_CALIBRATION_PAIRS + 2)
        miss_rate += 2 * math.sqrt(miss_rate * (1 - miss_rate) / _N_CALIBRATION_PAIRS)
        if miss_rate >= 1:
            raise ValueError(f"hashing cannot tell a cosine of {cosine} from chance")
        return replace(
            single_table, n_tables=math.ceil(math.log(1 - recall, miss_rate))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        padded_dim = max(N_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        shape = (ROTATION_ROUNDS, padded_dim, 1, self.n_tables, self.n_hashes)
        signs = np.random.default_rng([self.seed, padded_dim]).choice(
            np.float32([-1, 1]), shape
        )
        chunks = split_into_chunks(vectors, _VALUES_PER_CHUNK // signs[0].size)
        return np.concatenate(
            [self._probed(_apply_rotations(chunk, signs)) for chunk in chunks]
        )

    def _probed(self, rotated: np.ndarray) -> np.ndarray:
        """Return the buckets to probe, ranked by the sum of squared gaps to the nearest axes."""
        vertices, gaps = _nearest_vertices(rotated, min(self.n_probes, N_AXES))
        flat_shape = (*rotated.shape[:2], -1)
        costs = np.zeros((*rotated.shape[:2], 1), np.float32)
        bucket_ids = np.broadcast_to(
            np.arange(self.n_tables, dtype=np.uint64)[:, None], costs.shape
        )
        for hash_index in range(self.n_hashes):
            costs = (costs[..., None] + gaps[:, :, hash_index, None] ** 2).reshape(
                flat_shape
            )
            bucket_ids = (
                bucket_ids[..., None] * _HASH_MULTIPLIER
                + vertices[:, :, hash_index, None]
            ).reshape(flat_shape)
            best = np.argsort(costs, kind="stable")[..., : self.n_probes]
            costs = np.take_along_axis(costs, best, -1)
            bucket_ids = np.take_along_axis(bucket_ids, best, -1)
        return bucket_ids.view(np.int64)


def probe_hits_bucket(
    query_buckets: np.ndarray, target_buckets: np.ndarray
) -> np.ndarray:
    """Return, per pair and table, whether the query probes the target's primary bucket."""
    return (query_buckets == target_buckets[..., :1]).any(axis=-1)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along axis 0 (length must be a power of 2)."""
    current = np.array(columns, order="C")
    buffer = np.empty_like(current)
    for level in range(len(columns).bit_length() - 1):
        halves = current.reshape(1 << level, 2, -1)
        results = buffer.reshape(1 << level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=results[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=results[:, 1])
        current, buffer = buffer, current
    return current


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision without overflow or underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sample_pairs_with_cosine(
    cosine: float, n_pairs: int, n_dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random pairs of unit vectors with exactly the given cosine similarity."""
    first, other = map(
        directions, np.random.default_rng(seed).normal(size=(2, n_pairs, n_dimensions))
    )
    orthogonal = directions(other - first * (first * other).sum(axis=1, keepdims=True))
    return first, cosine * first + math.sqrt(1 - cosine**2) * orthogonal


def _apply_rotations(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return rotated coordinates indexed by (vector, table, hash, axis)."""
    columns = np.zeros((signs.shape[1], len(vectors), 1, 1), np.float32)
    columns[: vectors.shape[1], :, 0, 0] = directions(vectors).T
    for sign_flips in signs:
        columns = hadamard_transform(columns * sign_flips)
    return np.ascontiguousarray(np.moveaxis(columns[:N_AXES], 0, -1))


def _nearest_vertices(rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest signed axes per rotation and each one's magnitude gap to the first."""
    magnitudes = np.abs(rotated)
    vertices = []
    top_magnitudes = []
    for _ in range(count):
        axis = magnitudes.argmax(axis=-1, keepdims=True)
        value = np.take_along_axis(rotated, axis, -1)
        np.put_along_axis(magnitudes, axis, -1, -1)
        vertices.append(2 * axis + (value < 0))
        top_magnitudes.append(np.abs(value))
    return np.concatenate(vertices, -1).astype(np.uint64), top_magnitudes[
        0
    ] - np.concatenate(top_magnitudes, -1)
