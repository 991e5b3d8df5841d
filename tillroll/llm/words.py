"""Word and shingle kernels on UTF-8 bytes, run inside Arrow tasks.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is
exactly what ``bytes.split()`` returns. Working on bytes avoids decoding.
"""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Also turns all of ASCII but letters and digits into spaces.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

SHINGLE_WORDS = 5
#: Words hashed at a time, so that the tables of powers stay small for very long texts.
_PIECE = 50_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power_table(name: str, factor: int, size: int) -> np.ndarray:
    table = _powers[name]
    if len(table) < size:
        size = 1 << (size - 1).bit_length()
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        table = _powers[name] = np.multiply.accumulate(steps)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, from prefix sums of a polynomial."""
    text = np.frombuffer(b" ".join(words), np.uint8)
    size = len(text) + 1
    prefix = np.zeros(size, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _power_table("base", _BASE, size)[: size - 1], out=prefix[1:])
    spaces = np.flatnonzero(text == 32)
    starts = np.concatenate([[0], spaces + 1])[: len(words) - width + 1]
    ends = np.concatenate([spaces, [size - 1]])[width - 1 :]
    return mix((prefix[ends] - prefix[starts]) * _power_table("inverse", _INVERSE, size)[starts])


def shingles(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` lower-cased words.

    A text with fewer words gives one hash of all its words; a null text or
    one without words gives none.
    """
    words = text.translate(LOWER).split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    parts = [
        _window_hashes(words[at : at + _PIECE + width - 1], width)
        for at in range(0, len(words) - width + 1, _PIECE)
    ]
    return np.unique(np.concatenate(parts))


def plain_words(text: bytes | None) -> list[bytes]:
    """The lower-cased runs of letters and digits of a text; none for a null one."""
    return (text or b"").translate(PLAIN).split()
