"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the shifted matrix, from the QR-based dynamically weighted
Halley iteration, projects onto the eigenvectors above the shift and those
below it. Each invariant subspace is then divided in the same way.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: the matrix sign function.

    ``low`` bounds the smallest singular value of the iterate from below; the
    weights follow from it, and six steps take it from 1e-16 to 1.
    """
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low, identity = EPS, np.eye(size)
    while abs(1 - low) > 10 * EPS:
        square = low * low
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        root = math.sqrt(1 + d)
        a = root + math.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, identity]))
        x = b / c * x + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return x


def _divide(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces above and below a shift; None for a multiple of the identity."""
    size = len(matrix)
    shift = np.trace(matrix) / size     # the mean eigenvalue: some lie on either side
    spread = np.linalg.norm(matrix - shift * np.eye(size))
    if spread <= 8 * size * EPS * np.linalg.norm(matrix):
        return None
    draw = np.random.default_rng(size)
    for nudge in (0.0, 1e-3, -1e-3, 1e-2, -1e-2):       # an eigenvalue may equal the shift
        projector = (polar_factor(matrix - (shift + nudge * spread / math.sqrt(size)) * np.eye(size)) + np.eye(size)) / 2
        rank = np.trace(projector)
        above = round(rank)
        if 0 < above < size and abs(rank - above) < 1e-6:
            break
    start = np.hstack([projector @ draw.standard_normal((size, above)),
                       draw.standard_normal((size, size - above))])
    for _ in range(2):      # the second pass removes what the first one's rounding left
        start[:, :above] = np.linalg.qr(projector @ start[:, :above])[0]
        rest = start[:, above:] - projector @ start[:, above:]
        start[:, above:] = np.linalg.qr(rest - start[:, :above] @ (start[:, :above].T @ rest))[0]
    return start[:, :above], start[:, above:]


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Subspaces that hold none of them are not divided further. Each vector's
    largest entry is positive, so the same matrix always gives the same ones.
    """
    vectors, waiting = [], [np.eye(len(matrix))]
    while waiting and len(vectors) < count:
        basis = waiting.pop()
        inner = basis.T @ matrix @ basis
        parts = _divide((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if parts is None:
            vectors.extend(basis.T)
        else:
            waiting += [basis @ parts[1], basis @ parts[0]]      # the larger eigenvalues come next
    found = np.array(vectors[:count]).reshape(-1, len(matrix))
    values = np.einsum("ij,jk,ik->i", found, matrix, found)
    order = np.argsort(-values, kind="stable")
    found = found[order] * np.sign(found[order, np.abs(found[order]).argmax(axis=1)])[:, None]
    return values[order], found.T
