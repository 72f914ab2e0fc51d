"""A keyed permutation of mixed-radix digit strings, implemented as a column expression.

This is an alternating Feistel network with digit-wise addition, as in the FFX family (Bellare,
Rogaway and Spies, 2010), with SHA-256 as its keyed round function. It is not a certified cipher.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    substring,
    transform,
    when,
)

from idpair.llm.expressions import let

NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by a secret ``key``. Set ``inverse`` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column | int, tweak: Column) -> Column:
        """Encrypt or decrypt ``digits``, keeping each digit below its radix.

        Each ``tweak`` selects an independent permutation. Rounds alternate: digits at even indices
        are shifted by a hash of those at odd indices, then vice versa. The inverse subtracts the
        shifts in reverse round order.
        """
        rounds = list(range(NUM_ROUNDS))[:: -1 if self.inverse else 1]
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_idx: Column) -> Column:
            fixed = F.filter(state, lambda _, idx: idx % 2 != round_idx % 2)
            parts = [
                lit(self.key),
                tweak,
                size(state),
                round_idx,
                fixed.cast("array<string>"),
            ]

            def shift_digit(digit: Column, idx: Column, seed: Column) -> Column:
                hashed = substring(sha2(concat_ws(":", seed, idx), 256), 1, 12)
                shift = sign * conv(hashed, 16, 10).cast("long")
                radix = lit(radices) if isinstance(radices, int) else radices[idx]
                should_shift = idx % 2 == round_idx % 2
                return when(should_shift, pmod(digit + shift, radix)).otherwise(digit)

            return let(
                sha2(concat_ws(":", *parts), 256),
                lambda seed: transform(
                    state, lambda digit, idx: shift_digit(digit, idx, seed)
                ),
            )

        return aggregate(lit(rounds), digits.cast("array<long>"), apply_round)
