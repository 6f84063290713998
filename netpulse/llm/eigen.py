"""Eigenvectors of a symmetric matrix, first in single precision, then corrected.

The correction is the matrix-multiplication iteration of Ogita and Aishima
("Iterative refinement for symmetric eigenvalue decomposition", 2018), which
about squares the error each time.  It can't tell vectors apart whose
eigenvalues nearly coincide, so each such cluster is solved as a small problem
of its own within the space that its vectors span.
"""

from __future__ import annotations

import numpy as np

MAX_TURNS = 30
# The working precision of the corrections; wider than double where the machine offers it.
WIDE = np.longdouble
_ROUNDING = 1e-17
# Eigenvalues this close, as a share of the greatest, form a cluster until the error is below the second value.
_CLOSE = 1e-4
_SETTLED = 1e-12


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Better eigenvectors, and the eigenvalues and the error of the given ones; entries of ``matrix`` are 1 at most."""
    loss = np.eye(len(matrix), dtype=WIDE) - vectors.T @ vectors
    turned = vectors.T @ (matrix @ vectors)
    turned = (turned + turned.T) / 2
    values = np.diag(turned) / (1 - np.diag(loss))
    off = turned - np.diag(np.diag(turned))
    gaps = values[None, :] - values[:, None]
    norm = lambda x: np.linalg.norm(x.astype(float))
    apart = np.abs(gaps) > 2 * (norm(off) + norm(matrix) * norm(loss)) + _ROUNDING
    turn = (turned + (values[None, :] + values[:, None]) / 2 * loss) / np.where(apart, gaps, 1)
    change = loss / 2 + np.where(apart, turn, 0)
    return vectors + vectors @ change, values, float(max(np.abs(loss).max(), np.abs(off).max()))


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of eigenvalues whose neighbours in size are closer than ``gap``, by cluster."""
    order = np.argsort(values)
    breaks = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [group for group in np.split(order, breaks) if len(group) > 1]


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, gap: float) -> np.ndarray:
    """Turn the vectors of each cluster within their own space, where its small differences show."""
    vectors = vectors.copy()
    for group in _clusters(values, gap):
        inside = vectors[:, group]
        middle = values[group].mean()
        # Without the part that the cluster has in common, its differences keep all their digits.
        rest = inside.T @ (matrix @ inside - middle * inside)
        _, turn = np.linalg.eigh(((rest + rest.T) / 2).astype(float))
        vectors[:, group] = inside @ turn.astype(WIDE)
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the greatest down, and unit eigenvectors as columns, both to double precision.

    Vectors of exactly equal eigenvalues are any orthogonal ones of their space.
    """
    wide = matrix.astype(WIDE)
    scale = np.abs(wide).max(initial=0)
    if scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    wide = wide / scale
    _, start = np.linalg.eigh(wide.astype(np.float32))
    vectors, best = start.astype(WIDE), None
    for _ in range(MAX_TURNS):
        better, values, error = _corrected(wide, vectors)
        if best and best[0] < _SETTLED and error > best[0] / 2:
            break
        if best is None or error < best[0]:
            best = error, values, vectors
        vectors = better if error < _SETTLED else _solve_clusters(wide, better, values, _CLOSE * float(np.abs(values).max()))
    _, values, vectors = best
    # Eigenvalues too small to be told apart can leave their vectors slightly askew.
    vectors = vectors + vectors @ (np.eye(len(wide), dtype=WIDE) - vectors.T @ vectors) / 2
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)
