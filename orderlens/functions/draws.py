"""Deterministic random columns.

``rand`` can return different values when partitioning changes or a task is retried. Here each sample is derived from
a hash of the seed, a stream name, a tag and the row key, so it is stable across partitionings and recomputation.
Samples with different tags are independent.
"""

import copy
import hashlib
import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, get, lit

RANDOM_KEY_BITS = 52

# The gamma rejection rate is under 5%, so the probability that all attempts fail is below 2 ** -RANDOM_KEY_BITS.
_GAMMA_ATTEMPTS = 13

Parameter = Column | float


class RandomColumns:
    """Random column generator keyed by the ``keys`` columns. Distribution parameters may themselves be columns."""

    def __init__(self, seed: int, stream: str, *keys: str):
        self._prefix = f"{seed}/{stream}"
        self._keys = ", ".join(f"`{key}`" for key in keys)

    def ticket(self, tag: str) -> Column:
        """Return a random sort key: a uniform integer in ``[0, 2 ** RANDOM_KEY_BITS)``."""
        return expr(self._ticket(tag))

    def uniform(self, tag: str, low: float = 0.0, high: float = 1.0) -> Column:
        return expr(f"{float(low)}D + {float(high - low)}D * {self._unit(tag)}")

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high`` inclusive."""
        return expr(self._integer(tag, low, high))

    def number(self, tag: str, low: int, high: int, width: int = 0) -> Column:
        """Sample a uniform integer as a string zero-padded to ``width``, for synthetic document numbers or barcodes."""
        digits = f"CAST({self._integer(tag, low, high)} AS STRING)"
        return expr(
            f"lpad({digits}, {max(width, len(str(high)))}, '0')" if width else digits
        )

    def day(self, tag: str, start: date, end: date) -> Column:
        """Sample a date uniformly from ``start`` to ``end`` inclusive."""
        return expr(
            f"date_add(DATE '{start}', CAST({self._integer(tag, 0, (end - start).days)} AS INT))"
        )

    def chance(self, tag: str, probability: Parameter) -> Column:
        return expr(self._unit(tag)) < probability

    def normal(self, tag: str, mean: Parameter, stddev: Parameter) -> Column:
        return expr(self._standard_normal(tag)) * stddev + mean

    def log_normal(
        self, tag: str, log_mean: Parameter, log_stddev: Parameter
    ) -> Column:
        return exp(self.normal(tag, log_mean, log_stddev))

    def gamma(self, tag: str, shape: float, scale: Parameter) -> Column:
        """Sample a gamma variate, in closed form if ``2 * shape`` is an integer and by rejection sampling otherwise."""
        return expr(self._standard_gamma(tag, shape)) * scale

    def beta(self, tag: str, alpha: float, beta: float) -> Column:
        gamma_ratio = f"{self._standard_gamma(f'{tag}/b', beta)} / {self._standard_gamma(f'{tag}/a', alpha)}"
        return expr(f"1 / (1 + {gamma_ratio})")

    def pick(
        self, tag: str, choices: Mapping[Any, float] | Sequence[Any], rate: float = 1.0
    ) -> Column:
        """Sample from ``choices`` (weighted if a mapping) for a fraction ``rate`` of rows; other rows get null."""
        weights = (
            choices if isinstance(choices, Mapping) else dict.fromkeys(choices, 1.0)
        )
        cum_weights = list(accumulate(weights.values()))
        uniform = self._unit(tag)
        index = " + ".join(
            f"CAST({uniform} >= {rate * bound / cum_weights[-1]}D AS INT)"
            for bound in cum_weights
        )
        return get(lit(list(weights)), expr(index))

    # These helpers build SQL strings: a wide table needs hundreds of samples, and a string takes only one JVM call.

    def _hash(self, tag: str) -> str:
        salt = int.from_bytes(
            hashlib.blake2b(f"{self._prefix}/{tag}".encode(), digest_size=7).digest(),
            "big",
        )
        return f"xxhash64({salt}L, {self._keys})"

    def _ticket(self, tag: str) -> str:
        return f"shiftrightunsigned({self._hash(tag)}, {64 - RANDOM_KEY_BITS})"

    def _unit(self, tag: str) -> str:
        """Return SQL for a uniform sample on the open interval (0, 1), so that its logarithm is finite."""
        return f"(({self._ticket(tag)} + 0.5D) * {2.0**-RANDOM_KEY_BITS}D)"

    def _integer(self, tag: str, low: int, high: int) -> str:
        if high < low:
            raise ValueError(f"cannot draw {tag!r} from the empty range {low}..{high}")
        return f"({low}L + pmod({self._hash(tag)}, {high - low + 1}L))"

    def _standard_normal(self, tag: str) -> str:
        """Return SQL for a standard normal sample using the Box-Muller transform (1958)."""
        radius = self._unit(f"{tag}/radius")
        angle = self._unit(f"{tag}/angle")
        return f"(sqrt(-2 * ln({radius})) * cos({math.tau}D * {angle}))"

    def _standard_gamma(self, tag: str, shape: float) -> str:
        if shape <= 0:
            raise ValueError(f"the gamma shape of {tag!r} must be positive")
        if float(2 * shape).is_integer():
            # Sum floor(shape) exponentials, plus half a squared normal if the shape is a half-integer.
            uniform_product = " * ".join(
                self._unit(f"{tag}/{index}") for index in range(int(shape))
            )
            terms = [f"-ln({uniform_product})"] if uniform_product else []
            if shape % 1:
                terms.append(f"pow({self._standard_normal(tag)}, 2) * 0.5D")
            return f"({' + '.join(terms)})"
        if shape < 1:
            return f"({self._gamma_by_rejection(f'{tag}/up', shape + 1)} * pow({self._unit(tag)}, {1 / shape}D))"
        return self._gamma_by_rejection(tag, shape)

    def _gamma_by_rejection(self, tag: str, shape: float) -> str:
        """Return SQL for a gamma sample using Marsaglia-Tsang rejection sampling (2000). Requires ``shape >= 1``.

        The attempt number is part of the hash key, and evaluation short-circuits after the first accepted candidate.
        Negative candidates are rejected because their logarithm is null.
        """
        rng = copy.copy(self)
        rng._keys += ", gamma_attempt"
        d = shape - 1 / 3
        cube = f"pow(1 + {(9 * d) ** -0.5}D * gamma_normal, 3)"
        is_accepted = f"ln({rng._unit(tag)}) < pow(gamma_normal, 2) / 2 + {d}D * (1 - {cube} + ln({cube}))"
        normal = rng._standard_normal(tag)
        candidate = f"transform(array({normal}), gamma_normal -> if({is_accepted}, {cube}, NULL))"
        merge_fn = (
            f"(gamma_found, gamma_attempt) -> coalesce(gamma_found, {candidate}[0])"
        )
        return f"({d}D * coalesce(aggregate(sequence(1, {_GAMMA_ATTEMPTS}), double(NULL), {merge_fn}), 1))"
