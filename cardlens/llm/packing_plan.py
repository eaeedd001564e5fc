"""Compute a bin-packing plan from a histogram of lengths.

Following Krell et al. (2021), enumerate all ways to fill a window with up to three lengths, then use non-negative
least squares (NNLS) to find the repeat counts that best match the histogram. The counts are rounded and the
remaining items are packed greedily. The cost depends on the window size, not on the number of documents.
"""

from collections import Counter, defaultdict

import numpy as np

# Sizes of the items packed into one window, in descending order.
Pattern = tuple[int, ...]

TOLERANCE = 1e-9


def plan_packing(histogram: np.ndarray) -> dict[Pattern, int]:
    """Return patterns and repeat counts that pack exactly `histogram[size]` items of each positive size.

    The window capacity is the largest size, `len(histogram) - 1`.
    """
    combinations = enumerate_full_combinations(len(histogram) - 1)
    repeats = solve_repeat_counts(combinations, histogram)
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for row in sorted(np.flatnonzero(repeats), key=lambda row: -repeats[row]):
        pattern = tuple(size for size in combinations[row].tolist() if size)
        count = min(
            round(repeats[row]),
            *(int(remaining[size]) // pattern.count(size) for size in pattern),
        )
        np.subtract.at(remaining, list(pattern), count)
        plan[pattern] += count
    return dict(plan + best_fit_decreasing(remaining))


def enumerate_full_combinations(capacity: int) -> np.ndarray:
    """Return all non-increasing triples of sizes that sum to `capacity`, where 0 denotes an empty slot."""
    second, third = np.tril_indices(capacity // 2 + 1)
    first = capacity - second - third
    return np.stack([first, second, third], axis=1)[first >= second]


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimize the squared error against the histogram.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are sizes, so the counts are
    large and robust to rounding. The inverse Gram matrix of the active combinations is updated incrementally.
    """
    scale = max(1, histogram[1:].max())
    target = np.append(0, histogram[1:] / scale)
    active = np.zeros(0, int)
    coefficients = np.zeros(0)
    inverse = np.zeros((0, 0))

    def count_items(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.append(
            0,
            np.bincount(combinations[rows].ravel(), np.repeat(weights, 3), len(target))[
                1:
            ],
        )

    def dot_products(rows: np.ndarray | slice, counts: np.ndarray) -> np.ndarray:
        return sum(counts.take(sizes) for sizes in combinations[rows].T)

    error = np.inf
    while True:
        residual = target - count_items(active, coefficients)
        gains = dot_products(slice(None), residual)
        if gains.max() <= TOLERANCE or residual @ residual >= error:
            return np.bincount(active, coefficients * scale, len(combinations))
        error = residual @ residual
        entering_index = gains.argmax(keepdims=True)
        column = count_items(entering_index, np.ones(1))
        inverse = _expand_inverse(
            inverse, dot_products(active, column), column @ column
        )
        active = np.append(active, entering_index)
        coefficients = np.append(coefficients, 0)
        # Step towards the unconstrained solution and drop the first combination whose count reaches 0.
        while (
            unconstrained := coefficients
            + _matvec(
                inverse,
                dot_products(active, target - count_items(active, coefficients)),
            )
        ).min() < 0:
            step_sizes = np.divide(
                coefficients,
                coefficients - unconstrained,
                out=np.ones(len(unconstrained)),
                where=unconstrained < 0,
            )
            leaving_index = step_sizes.argmin()
            coefficients = np.delete(
                coefficients
                + step_sizes[leaving_index] * (unconstrained - coefficients),
                leaving_index,
            ).clip(min=0)
            active = np.delete(active, leaving_index)
            inverse = _shrink_inverse(inverse, leaving_index)
        coefficients = unconstrained


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack items, largest first, into the fullest bins they fit in. Identical bins are processed in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space: defaultdict[int, Counter[Pattern]] = defaultdict(
        Counter, {capacity: Counter({(): int(histogram.sum())})}
    )
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space = next(
                space
                for space in range(size, capacity + 1)
                if bins_by_free_space.get(space)
            )
            pattern, n_bins = bins_by_free_space[free_space].popitem()
            items_per_bin = min(free_space // size, remaining)
            n_filled = min(n_bins, remaining // items_per_bin)
            bins_by_free_space[free_space - items_per_bin * size][
                pattern + (size,) * items_per_bin
            ] += n_filled
            if n_filled < n_bins:
                bins_by_free_space[free_space][pattern] = n_bins - n_filled
            remaining -= n_filled * items_per_bin
    return Counter(
        {
            pattern: count
            for bins in bins_by_free_space.values()
            for pattern, count in bins.items()
            if pattern
        }
    )


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a matrix-vector product, avoiding the threading overhead of `@` on small inputs."""
    return np.einsum("ij,j->i", matrix, vector)


def _expand_inverse(
    inverse: np.ndarray, border: np.ndarray, corner: float
) -> np.ndarray:
    """Return the inverse of a symmetric matrix after appending a row and column."""
    solution = _matvec(inverse, border)
    update = np.append(solution, -1)
    expanded = np.outer(update / (corner - border @ solution), update)
    expanded[:-1, :-1] += inverse
    return expanded


def _shrink_inverse(inverse: np.ndarray, index: int) -> np.ndarray:
    """Return the inverse of a symmetric matrix after removing the row and column at `index`."""
    reduced = inverse - np.outer(inverse[index] / inverse[index, index], inverse[index])
    return np.delete(np.delete(reduced, index, axis=0), index, axis=1)
