"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001).

A bitmap has one bit per row, packed into 64-bit words along an array's last axis. A column of non-negative
numbers is stored as a stack of bitmaps along the first axis, least significant bit first.
"""

import numpy as np

WORD = np.dtype("<u8")


def pack_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean mask into 64-bit words along the last axis."""
    padded = np.zeros((*mask.shape[:-1], -(-mask.shape[-1] // 64) * 64), bool)
    padded[..., : mask.shape[-1]] = mask
    return np.packbits(padded, axis=-1, bitorder="little").view(WORD)


def set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    """Return the row indices of the set bits, in ascending order."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def to_bit_slices(attributes: np.ndarray) -> np.ndarray:
    """Convert non-negative values indexed by (attribute, row) to bitmaps indexed by (bit, attribute)."""
    bit_depth = max(1, int(attributes.max(initial=0)).bit_length())
    return np.stack([pack_bitmap(attributes >> bit & 1) for bit in range(bit_depth)])


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each row's weighted sum of attributes as bit slices, and a constant offset that must be added.

    Each set bit of a weight adds a shifted copy of its attribute. A negative weight adds the
    attribute's complement instead, which biases every row equally. The offset corrects that bias.
    """
    bit_depth = len(slices)
    magnitudes = np.abs(weights)
    signed_slices = np.where((weights < 0)[:, None], ~slices, slices)
    weight_bits = int(magnitudes.max(initial=0)).bit_length()
    shifts, attributes = np.nonzero(magnitudes >> np.arange(weight_bits)[:, None] & 1)
    terms = np.zeros(
        (bit_depth + weight_bits, max(1, len(shifts)), slices.shape[-1]), WORD
    )
    terms[np.arange(bit_depth)[:, None] + shifts, np.arange(len(shifts))] = (
        signed_slices[:, attributes]
    )
    while terms.shape[1] > 1:
        terms = _add_halves(terms)
    return terms[:, 0], sum(weights[weights < 0].tolist()) * (2**bit_depth - 1)


def top_rows(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` eligible rows with the largest values. Ties go to earlier rows.

    Slices are scanned from the most significant bit, tracking the rows already selected and those
    still tied at the cutoff. Rows still tied after the last slice have equal values.
    """
    selected = np.zeros_like(eligible)
    tied = eligible
    remaining = k
    for bitmap in slices[::-1]:
        candidates = tied & bitmap
        if (num_candidates := int(np.bitwise_count(candidates).sum())) > remaining:
            tied = candidates
        else:
            selected = selected | candidates
            tied = tied ^ candidates
            remaining = remaining - num_candidates
    return np.concatenate(
        [set_bit_indices(selected), set_bit_indices(tied)[:remaining]]
    )


def decode_values(slices: np.ndarray, rows: np.ndarray) -> list[int]:
    """Decode the bit-sliced values at the given row indices into integers."""
    bits = (slices[:, rows >> 6] >> (rows & 63).astype(WORD) & 1).astype(bool)
    return [
        int.from_bytes(value.tobytes(), "little")
        for value in np.packbits(bits.T, axis=1, bitorder="little")
    ]


def _add_halves(terms: np.ndarray) -> np.ndarray:
    """Add the second half of the terms to the first with a ripple-carry adder. An unpaired term is unchanged."""
    bit_depth, num_terms, num_words = terms.shape
    half = num_terms // 2
    sums = np.zeros((bit_depth + 1, num_terms - half, num_words), WORD)
    sums[:bit_depth, half:] = terms[:, 2 * half :]
    carry = sums[bit_depth, :half]
    for left, right, total in zip(
        terms[:, :half], terms[:, half : 2 * half], sums[:, :half]
    ):
        partial_sum = left ^ right
        np.bitwise_xor(partial_sum, carry, out=total)
        carry &= partial_sum
        carry |= left & right
    return sums if carry.any() else sums[:bit_depth]
