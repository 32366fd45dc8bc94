"""A keyed permutation of mixed-radix numbers, as a Spark expression.

Uses an alternating Feistel network: rounds alternate between the digits at even and odd positions,
shifting them by a keyed hash of the other half. Every round is invertible, so distinct inputs never
collide.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


class FeistelCipher:
    """Permutations keyed by a secret. Set ``inverse`` to apply the inverse permutations."""

    def __init__(self, secret: str, inverse: bool = False):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).hexdigest()
        self._direction = -1 if inverse else 1

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Apply the permutation for ``domain`` to an array of digits, each less than its radix."""
        domain_key = F.lit(f"{self._key}|{domain}")

        def apply_round(state: Column, round_idx: Column, bases: Column) -> Column:
            fixed_digits = F.filter(state, lambda _, pos: pos % 2 != round_idx % 2)
            message = F.concat_ws(
                "|",
                domain_key,
                round_idx,
                F.size(state),
                fixed_digits.cast("array<string>"),
            )

            def shift_digit(digit: Column, pos: Column, digest: Column) -> Column:
                offset = F.xxhash64(digest, pos) % bases[pos] * self._direction
                shifted = F.pmod(digit + offset, bases[pos])
                return F.when(pos % 2 == round_idx % 2, shifted).otherwise(digit)

            return let(
                F.sha2(message, 256),
                lambda digest: F.transform(
                    state, lambda digit, pos: shift_digit(digit, pos, digest)
                ),
            )

        round_indices = F.expr(f"array{tuple(range(NUM_ROUNDS))[:: self._direction]}")
        initial_state = digits.cast("array<bigint>")
        return let(
            radices,
            lambda bases: F.aggregate(
                round_indices,
                initial_state,
                lambda state, i: apply_round(state, i, bases),
            ),
        )
