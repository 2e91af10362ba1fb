"""Bounded Levenshtein distance checks using banded, bit-parallel algorithms."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit

# Up to this edit limit, Ukkonen's diagonal algorithm takes fewer steps than banded Myers.
DIAGONAL_LIMIT = 64
# Wide bands are slow, so try a narrow band first as a fast path for similar strings.
NARROW_BAND_LIMIT = 256
# Number of bits an 8-byte read always covers, starting from any bit offset in its first byte.
WORD_BAND_WIDTH = 57
ALPHABET_SIZE = 64


class EditLimit(NamedTuple):
    """Maximum edit distance for a line: `percent` of its length, rounded down, with a minimum of `least`."""

    least: int
    percent: int

    def of(self, lengths: np.ndarray) -> np.ndarray:
        return np.maximum(self.least, lengths * self.percent // 100)

    def column(self, length: Column) -> Column:
        return greatest(lit(self.least), floor(length * self.percent / 100))

    def segment_width(self, length: Column) -> Column:
        """Return a width that splits any line of at least this length into more segments than its edit limit."""
        max_width = F.least(
            length / (self.least + 1), 100 * length / (length * self.percent + 100)
        )
        return greatest(floor(max_width), lit(1))


def within_edits(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between `a` and `b` is at most `limit`."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    if limit <= DIAGONAL_LIMIT:
        return len(a) <= limit or _within_limit_ukkonen(a, b, limit)
    if len(a) - len(b) <= NARROW_BAND_LIMIT < limit < len(a) and _within_limit_myers(
        a, b, NARROW_BAND_LIMIT
    ):
        return True
    return len(a) <= limit or _within_limit_myers(a, b, limit)


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, len(b)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a.startswith(b[low:middle], low) else (low, middle - 1)
        )
    return low


def _within_limit_ukkonen(longer: str, shorter: str, limit: int) -> bool:
    """Check the edit limit with Ukkonen's algorithm, tracking the furthest position in `shorter` per viable diagonal."""
    length_diff = len(longer) - len(shorter)
    end = len(shorter)
    # The padding sentinels never match, and negative diagonals index from the end of `furthest`.
    padded_shorter = [*shorter] + [0] * (limit + 1)
    padded_longer = [*longer] + [1] * (2 * limit + 1)
    furthest = [-1] + [-2] * (2 * limit + 2)
    for edits in range(limit + 1):
        min_diagonal = max(-edits, length_diff - limit + edits)
        prev_pos = furthest[min_diagonal - 1]
        for diagonal in range(
            min_diagonal, min(edits, length_diff + limit - edits) + 1
        ):
            pos = prev_pos
            prev_pos = furthest[diagonal]
            upper_pos = furthest[diagonal + 1]
            if prev_pos >= pos:
                pos = prev_pos + 1
            if upper_pos >= pos:
                pos = upper_pos + 1
            while padded_shorter[pos] == padded_longer[pos + diagonal]:
                pos += 1
            furthest[diagonal] = pos
        if furthest[length_diff] >= end:
            return True
    return False


def _within_limit_myers(longer: str, shorter: str, limit: int) -> bool:
    """Check the edit limit with Hyyrö's banded variant of Myers' bit-parallel algorithm.

    Each column of the edit matrix is stored as two bit vectors marking the +1 (`vp`) and -1 (`vn`)
    vertical deltas within `limit` rows of the main diagonal. `hp` and `hn` mark the horizontal deltas,
    and `d0` the zero diagonal deltas. The band shifts down one row per column. Values never decrease
    along a diagonal, so the scan exits early once the diagonal of the final cell exceeds the limit.
    """
    distance = len(longer) - len(shorter)
    band_mask = (2 << 2 * limit) - 1
    last_row_bit = 1 << 2 * limit
    target_bit = 1 << (limit + distance)
    vp = band_mask >> limit << limit
    vn = (1 << limit) - 1
    # Maps each character to a bitmask of its rows in the band and the column where that mask was last updated.
    char_masks: dict[str, tuple[int, int]] = defaultdict(lambda: (0, -limit))
    for column in range(-limit, len(shorter)):
        if column + limit < len(longer):
            mask, last_column = char_masks[longer[column + limit]]
            char_masks[longer[column + limit]] = (
                mask >> (column - last_column) | last_row_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = char_masks[shorter[column]]
        matches = mask >> (column - last_column)
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        if not d0 & target_bit:
            distance += 1
            if distance > limit:
                return False
        hp, hn = vn | ~(d0 | vp), vp & d0
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def maybe_within_edits(
    texts: Sequence[str],
    shorter_ids: np.ndarray,
    longer_ids: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Prefilter pairs of indices into `texts`, returning False where the edit distance definitely exceeds the limit.

    This vectorizes `_within_limit_myers` using one machine word per pair. Characters are mapped to a
    reduced alphabet, which can only lower the distance. Pairs whose band does not fit in a word always pass.
    """
    is_candidate = np.ones(len(limits), bool)
    pairs = np.flatnonzero(limits < WORD_BAND_WIDTH)
    if not len(pairs):
        return is_candidate
    unique_ids, inverse = np.unique(
        np.append(shorter_ids[pairs], longer_ids[pairs]), return_inverse=True
    )
    symbols, bitmasks = _build_symbol_bitmasks(
        [texts[text_id] for text_id in unique_ids]
    )
    lengths = np.array([len(texts[text_id]) for text_id in unique_ids])
    width = len(symbols)
    shorter_ids, longer_ids = inverse.reshape(2, -1)
    length_diffs = lengths[longer_ids] - lengths[shorter_ids]
    remaining_edits = limits[pairs] - length_diffs
    # Each step above the main diagonal costs two edits: one to move away and one to move back.
    upper_widths = np.maximum(remaining_edits, 0) // 2
    band_mask = np.uint64(2**WORD_BAND_WIDTH - 1)
    one = np.uint64(1)
    vn = (one << upper_widths.astype(np.uint64)) - one
    target_bits = one << (upper_widths + length_diffs).astype(np.uint64)
    vp = band_mask ^ vn
    base_offsets = longer_ids * ALPHABET_SIZE * width + WORD_BAND_WIDTH - upper_widths

    for column in range(width):
        if column % 16 == 0:
            is_candidate[pairs[remaining_edits < 0]] = False
            is_active = (remaining_edits >= 0) & (column < lengths[shorter_ids])
            state = (
                pairs,
                shorter_ids,
                remaining_edits,
                base_offsets,
                target_bits,
                vp,
                vn,
            )
            pairs, shorter_ids, remaining_edits, base_offsets, target_bits, vp, vn = (
                values[is_active] for values in state
            )
            shorter_lengths = lengths[shorter_ids]
            if not len(pairs):
                break
        bit_offsets = (
            base_offsets
            + (
                symbols[WORD_BAND_WIDTH + column].astype(np.int64)
                % ALPHABET_SIZE
                * width
                + column
            )[shorter_ids]
        )
        matches = bitmasks[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        remaining_edits -= (d0 & target_bits == 0) & (column < shorter_lengths)
        hp, hn = vn | ~(d0 | vp), vp & d0
        d0 >>= one
        vp, vn = (hn | ~(d0 | hp)) & band_mask, d0 & hp
    return is_candidate


def _build_symbol_bitmasks(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Build a padded (position, text) symbol matrix and a (text, symbol, position) bitmap.

    The bitmap is returned as a view of overlapping 64-bit words, one per byte offset.
    """
    symbols = np.full(
        (len(texts), (max(map(len, texts)) + 3 * WORD_BAND_WIDTH) // 8 * 8),
        ALPHABET_SIZE,
        np.uint8,
    )
    for row, text in zip(symbols, texts):
        row[WORD_BAND_WIDTH : WORD_BAND_WIDTH + len(text)] = (
            np.frombuffer(text.encode("utf-32-le"), "<u4") % ALPHABET_SIZE
        )
    bits = np.stack(
        [
            np.packbits(symbols == symbol, axis=1, bitorder="little")
            for symbol in range(ALPHABET_SIZE)
        ],
        axis=1,
    )
    return symbols.T.copy(), np.ndarray(bits.size - 7, "<u8", bits, strides=(1,))
