"""Leading eigenpairs of a symmetric matrix that is only known by its products.

Jacobi-Davidson: a small subspace grows by corrections of its best vectors until their
residuals reach double precision. Each correction solves the residual equation, projected
away from the vectors found, by a few steps of MINRES. All wanted vectors advance
together, so that one product with a block of vectors serves them all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Multiplies the matrix with each column of a block.
Multiply = Callable[[np.ndarray], np.ndarray]

#: A residual is at double precision at this share of the largest eigenvalue, times the root of the size.
PRECISION = 4 * np.finfo(float).eps
INNER_STEPS = 3
MAX_OUTER_STEPS = 100


def minres(multiply: Multiply, right: np.ndarray, steps: int = INNER_STEPS, reduction: float = 1e-3) -> np.ndarray:
    """Approximate solutions of ``multiply(x) = right`` for all columns at once.

    Stops after ``steps`` products, or when every column's residual is down to ``reduction``.
    """
    x, previous, last = np.zeros_like(right), np.zeros_like(right), right.copy()
    beta = first = np.linalg.norm(right, axis=0)
    old_beta, cosine, sine = np.zeros_like(beta), -np.ones_like(beta), np.zeros_like(beta)
    shift, next_term, left = np.zeros_like(beta), np.zeros_like(beta), beta
    w, w_before = np.zeros_like(right), np.zeros_like(right)
    tiny = np.finfo(float).tiny
    for step in range(steps):
        # Lanczos: the next direction, orthogonal to the two before it.
        v = last / np.maximum(beta, tiny)
        image = multiply(v)
        if step:
            image = image - previous * (beta / np.maximum(old_beta, tiny))
        alpha = (v * image).sum(axis=0)
        image = image - last * (alpha / np.maximum(beta, tiny))
        previous, last, old_beta = last, image, beta
        beta = np.linalg.norm(image, axis=0)
        # The previous plane rotation, then a new one.
        old_term = next_term
        delta, diagonal = cosine * shift + sine * alpha, sine * shift - cosine * alpha
        next_term, shift = sine * beta, -cosine * beta
        gamma = np.maximum(np.hypot(diagonal, beta), tiny)
        cosine, sine = diagonal / gamma, beta / gamma
        w_before, w = w, (v - w_before * old_term - w * delta) / gamma
        x = x + w * (cosine * left)
        left = left * sine
        if (np.abs(left) <= reduction * first).all():
            break
    return x


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """The directions of ``block`` that ``against`` lacks, as orthonormal columns."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        block = block - against @ (against.T @ block)
        u, size, _ = np.linalg.svd(block, full_matrices=False)
        block = u[:, size > 1e-10]
    return block


def leading_eigenpairs(multiply: Multiply, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    count = min(count, size)
    most = max(12 * count, 20)
    start = np.random.default_rng(0).standard_normal((size, min(2 * count, size)))
    basis = _orthonormal(start, np.zeros((size, 0)))
    images = multiply(basis)
    locked, scale = np.zeros((size, 0)), 0.0
    for _ in range(MAX_OUTER_STEPS):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        scale = max(scale, float(np.abs(values).max(initial=0.0)))
        residuals = images - basis * values
        residuals -= locked @ (locked.T @ residuals)
        reached = np.linalg.norm(residuals, axis=0) <= PRECISION * np.sqrt(size) * scale
        # Lock from the largest on; one that is not there yet keeps the smaller ones back.
        done = int(np.argmin(np.append(reached[: count - locked.shape[1]], False)))
        locked = np.hstack([locked, basis[:, :done]])
        wanted = count - locked.shape[1]
        basis, images, values, residuals = basis[:, done:], images[:, done:], values[done:], residuals[:, done:]
        if wanted == 0:
            break
        if basis.shape[1] + wanted > most:
            basis, images = basis[:, : most // 2], images[:, : most // 2]
        found = np.hstack([locked, basis[:, :wanted]])

        def project(block: np.ndarray, found: np.ndarray = found) -> np.ndarray:
            return block - found @ (found.T @ block)

        def corrected(block: np.ndarray, shifts: np.ndarray = values[:wanted]) -> np.ndarray:
            block = project(block)
            return project(multiply(block) - block * shifts)

        new = minres(corrected, -project(residuals[:, :wanted]))
        new = _orthonormal(new, np.hstack([locked, basis]))
        if new.shape[1] == 0:  # rounding leaves nothing to correct
            locked = np.hstack([locked, basis[:, :wanted]])
            break
        basis, images = np.hstack([basis, new]), np.hstack([images, multiply(new)])
    else:
        raise ArithmeticError(f"no convergence after {MAX_OUTER_STEPS} steps")
    small = locked.T @ multiply(locked)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], locked @ turn[:, ::-1]
