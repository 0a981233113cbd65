"""SimHash fingerprints of word spans (Charikar, 2002) and a Hamming distance index, as native SQL expressions.

Bit i of a fingerprint is set if bit i is set in the majority of the span's word hashes. The 60 counters required
are packed three per long into 20 counter columns. The counters are additive, so the fingerprint of any span takes
one subtraction of prefix sums, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, flatten, shiftright, transform

from tabsync.functions.columns import constant

_COUNTER_BITS = 20
_COUNTER_LSB_MASK = f"{1 | 1 << _COUNTER_BITS | 1 << 2 * _COUNTER_BITS}L"
_BLOCKS, _BLOCK_BITS = 6, 10
COUNTER_COLUMNS = [f"tally_{number}" for number in range(_COUNTER_BITS)]
MAX_WORDS = 2**_COUNTER_BITS - 1


def counter_increments(word_hash: str) -> dict[str, Column]:
    """Return one word's increment for each counter column."""
    return {
        name: expr(f"shiftright({word_hash}, {shift}) & {_COUNTER_LSB_MASK}")
        for shift, name in enumerate(COUNTER_COLUMNS)
    }


def fingerprint(counter_sum_sql: Callable[[str], str], n_words: str) -> Column:
    """Compute the fingerprint of ``n_words`` words, given the SQL for each counter column's sum over them.

    A bias is added so that a counter carries into its top bit only if it holds a majority.
    """
    top_bit = _COUNTER_BITS - 1
    bias = f"{_COUNTER_LSB_MASK} * ({2**top_bit - 1} - {n_words} DIV 2)"
    majority_bits = (
        f"shiftright({counter_sum_sql(name)} + {bias}, {top_bit}) & {_COUNTER_LSB_MASK}"
        for name in COUNTER_COLUMNS
    )
    return expr(
        " | ".join(
            f"shiftleft({bits}, {shift})" for shift, bits in enumerate(majority_bits)
        )
    )


def probe_keys(fingerprint_column: str) -> Column:
    """Split a fingerprint into blocks, each tagged with its block index."""
    n_values = 2**_BLOCK_BITS
    shifted = (
        shiftright(fingerprint_column, block_idx * _BLOCK_BITS)
        for block_idx in range(_BLOCKS)
    )
    return array(
        *(
            bits.bitwiseAND(n_values - 1) + block_idx * n_values
            for block_idx, bits in enumerate(shifted)
        )
    )


def index_keys(fingerprint_column: str, radius: int) -> Column:
    """Return keys that match at least one of the :func:`probe_keys` of every fingerprint within ``radius`` bits.

    Such a fingerprint has a block that differs in at most ``radius // _BLOCKS`` bits (Norouzi et al., 2012).
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]
    keys = probe_keys(fingerprint_column)
    masks_col = constant(flip_masks, "ARRAY<BIGINT>")
    return flatten(
        transform(
            keys, lambda key: transform(masks_col, lambda mask: key.bitwiseXOR(mask))
        )
    )
