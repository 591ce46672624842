"""Convert between offsets and positions in variable-width units, such as characters.

Only units wider than one are indexed. A conversion uses binary search to find the last wide unit
before the position and adjusts by the cumulative extra width, so ASCII characters need no entries.
"""

import numpy as np


class ExceptionIndex:
    """Sparse index of wide units: their ascending start offsets and extra widths (width - 1)."""

    def __init__(self, starts: np.ndarray, extra_widths: np.ndarray) -> None:
        self._excess_before = np.concatenate([[0], np.cumsum(extra_widths)])
        self._offsets, self._units = starts, starts - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._offsets)

    def to_units(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of units before each offset. Offsets must be on unit boundaries."""
        return offsets - self._excess_before[self._offsets.searchsorted(offsets)]

    def to_offsets(self, units: np.ndarray) -> np.ndarray:
        """Convert unit positions to offsets."""
        return units + self._excess_before[self._units.searchsorted(units)]


def build_character_index(data: np.ndarray, text_offsets: np.ndarray) -> ExceptionIndex:
    """Map code points to bytes in concatenated UTF-8 texts by indexing multibyte characters."""
    return ExceptionIndex(
        *_find_wide_units(np.append(data & 0xC0 == 0x80, False), text_offsets)
    )


def build_token_index(
    data: np.ndarray, text_offsets: np.ndarray, char_index: ExceptionIndex
) -> ExceptionIndex:
    """Map tokens to code points. A token is a run of ASCII letters or any other character."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_letter[1:] & is_letter[:-1]
    starts, extra_widths = _find_wide_units(is_continuation, text_offsets)
    return ExceptionIndex(char_index.to_units(starts), extra_widths)


def _find_wide_units(
    is_continuation: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each wide unit's start offset and continuation byte count. Units never span texts."""
    is_continuation[text_offsets] = False
    first_offsets, last_offsets = (
        np.flatnonzero(is_continuation[1:] != is_continuation[:-1]).reshape(-1, 2).T
    )
    return first_offsets, last_offsets - first_offsets
