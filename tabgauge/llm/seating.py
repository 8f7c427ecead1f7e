"""Random variates for the Gibbs sampler of a Pitman-Yor Chinese restaurant process.

Sampling is stateless: each draw is a deterministic function of a key, such as a word and a sweep.
Draws are therefore reproducible across task retries and changes in partitioning.
"""

import numpy as np

EXACT_CUSTOMERS = 256
BISECTION_STEPS = 50


def mix_random_keys(*parts: np.ndarray | int) -> np.ndarray:
    """Mix integers into 64 pseudorandom bits using the SplitMix64 finaliser."""
    bits = np.zeros(1, np.uint64)
    for part in parts:
        bits = (bits ^ np.asarray(part).astype(np.uint64)) + np.uint64(
            0x9E3779B97F4A7C15
        )
        bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        bits ^= bits >> np.uint64(31)
    return bits


def sample_gamma(shape: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates with unit scale and positive shape (Marsaglia and Tsang, 2000)."""
    shifted_shape = shape + 2 / 3
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    attempt = 0
    while len(pending):
        attempt += 1
        attempt_keys = mix_random_keys(keys[pending], attempt)
        d = shifted_shape[pending]
        normal = _sample_normal(attempt_keys)
        cube = np.maximum(1 + normal / np.sqrt(9 * d), 1e-90) ** 3
        samples[pending] = d * cube
        accepted = np.log(_sample_uniform(attempt_keys)) < normal**2 / 2 + d * (
            1 - cube + np.log(cube)
        )
        pending = pending[~accepted]
    # The loop samples Gamma(shape + 1) to support shapes below one. Convert back to Gamma(shape).
    return samples * _sample_uniform(keys) ** (1 / shape)


def sample_table_counts(
    customers: np.ndarray, rate: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the table count of each dish, resampling all of its customers as one block.

    The probability of ``t`` tables is proportional to ``S(customers, t) * rate ** t``, where the
    generalised Stirling number ``S`` sums over seating arrangements (Buntine and Hutter, 2012).
    Sampling is exact for up to 256 customers. Larger counts use a saddle-point normal
    approximation, so the cost per dish stays bounded regardless of its customer count.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    log_stirling = _log_stirling(
        discount, min(customers.max(initial=1), EXACT_CUSTOMERS)
    )
    exact_indices = np.flatnonzero((customers > 1) & (customers <= EXACT_CUSTOMERS))
    exact_indices = exact_indices[
        np.argsort(customers[exact_indices].astype(np.int16), kind="stable")
    ]
    sizes, group_starts = np.unique(customers[exact_indices], return_index=True)
    for size, dishes in zip(sizes, np.split(exact_indices, group_starts[1:])):
        candidate_counts = np.arange(1, size + 1)[:, None]
        logits = log_stirling[size, candidate_counts] + candidate_counts * np.log(
            rate[dishes]
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[dishes] = 1 + (
            cumulative < _sample_uniform(keys[dishes]) * cumulative[-1]
        ).sum(axis=0)

    is_large = customers > EXACT_CUSTOMERS
    mean, variance = _table_moments(customers[is_large], rate[is_large], discount)
    tables[is_large] = np.clip(
        np.rint(mean + variance**0.5 * _sample_normal(keys[is_large])),
        1,
        customers[is_large],
    )
    return tables


def _log_stirling(discount: float, max_customers: int) -> np.ndarray:
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for n in range(1, max_customers):
        tables = np.arange(1, n + 1)
        log_s[n + 1, tables] = np.log(n - discount * tables) + log_s[n, tables]
        log_s[n + 1, tables + 1] = np.logaddexp(
            log_s[n + 1, tables + 1], log_s[n, tables]
        )
    return log_s


def _table_moments(customers: np.ndarray, rate: np.ndarray, discount: float) -> tuple:
    """Return the table count's mean and variance at ``rate * z * (1 - z) ** (d - 1) = customers``."""
    low, high = np.full((2, len(customers)), [[-700.0], [700.0]])
    for _ in range(BISECTION_STEPS):
        logit = (low + high) / 2
        log_z = -np.logaddexp(0, -logit)
        log_one_minus_z = -np.logaddexp(0, logit)
        below_target = np.log(rate) + log_z + (discount - 1) * log_one_minus_z < np.log(
            customers
        )
        low = np.where(below_target, logit, low)
        high = np.where(below_target, high, logit)
    mean = -rate * np.expm1(discount * log_one_minus_z) / discount
    variance = np.maximum(mean - customers / (1 + (1 - discount) * np.exp(logit)), 0)
    # At low rates, one table holds nearly all customers, alongside a Poisson number of small tables.
    return mean + variance / mean, variance


def _sample_uniform(keys: np.ndarray) -> np.ndarray:
    return ((keys >> np.uint64(12)) + 0.5) / 2.0**52


def _sample_normal(keys: np.ndarray) -> np.ndarray:
    radius = np.sqrt(-2 * np.log(_sample_uniform(mix_random_keys(keys, -1))))
    return radius * np.cos(2 * np.pi * _sample_uniform(mix_random_keys(keys, -2)))
