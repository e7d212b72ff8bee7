"""Vectorised character-level operations on NumPy arrays of Unicode code points."""

import unicodedata

import numpy as np

# Character class bit flags. Caseless letters and combining marks count as LOWER.
LOWER = 1
UPPER = 2
DIGIT = 4
SPACE = 8
SYMBOL = 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isdigit():
        return DIGIT
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return SYMBOL


_BASIC_PLANE = [chr(code_point) for code_point in range(1 << 16)]
_CHAR_KINDS = np.array(
    [_classify_char(character) for character in _BASIC_PLANE], np.uint8
)
_TO_LOWER = np.array([ord(c) ^ ord(c.lower()[0]) for c in _BASIC_PLANE], np.uint32)


def code_points(text: str) -> np.ndarray:
    """Convert text to a uint32 array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def char_kinds(points: np.ndarray) -> np.ndarray:
    """Return each character's class. Non-BMP characters, such as emoji, count as symbols."""
    return _CHAR_KINDS.take(points, mode="clip")


def to_lowercase(points: np.ndarray) -> np.ndarray:
    """Lowercase each code point, preserving the array length."""
    return points ^ _TO_LOWER.take(points, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that each output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(_BASE)
    return values ^ (values >> 29)


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any substring in constant time."""

    def __init__(self, points: np.ndarray):
        powers = np.full(len(points), _BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((points + 1) * powers, out=self._sums[1:])
        self._inverses = np.full(len(points) + 1, _INVERSE_BASE, np.uint64).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the substring hash for each half-open range [start, end)."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])
