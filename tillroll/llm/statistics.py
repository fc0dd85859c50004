"""Statistics of whole document texts, as inputs of quality models."""

from __future__ import annotations

import numpy as np

from tillroll.llm.rolling import RangeHasher, mix
from tillroll.llm.shingles import word_bounds

NAMES = ["characters", "letters", "capitals", "digits", "marks", "other_marks", "word_length", "word_spread",
         "repeated_words", "repeated_lines", "words_per_sentence", "marks_at_word_end", "short_words"]


def _class_of(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars, dtype=np.uint8)] = True
    return table


_CAPITAL = _class_of(bytes(range(65, 91)))
_LETTER = _class_of(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_DIGIT = _class_of(b"0123456789")
_PROSE_MARK = _class_of(b".,;:'\"?-()")
_MARK = _class_of(bytes(c for c in range(33, 127) if not chr(c).isalnum()))
_STOP = _class_of(b".?!")


def _share(count: np.ndarray, of: np.ndarray, usual: float, weight: float) -> np.ndarray:
    """Log-odds of a share, drawn towards what is ``usual`` in prose as if ``weight`` more were counted.

    So a short text isn't judged by the few characters that it has, and an empty one is average.
    """
    return np.log((count + weight * usual) / (np.maximum(of - count, 0) + weight * (1 - usual)))


def _repeats(h: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """How many values of each document occurred before in it."""
    if not len(h):
        return np.zeros(n)
    v = np.sort((h >> np.uint64(16)) | (doc.astype(np.uint64) << np.uint64(48)))
    again = v[1:][v[1:] == v[:-1]]
    return np.bincount((again >> np.uint64(48)).astype(np.int64), minlength=n)


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``NAMES`` per document; finite for every text, the empty one included."""
    n = len(bounds) - 1

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return np.diff(total[bounds]).astype(float)

    size = np.diff(bounds).astype(float)
    start, end, words = word_bounds(data, bounds)
    doc = np.repeat(np.arange(n), words)
    length = (end - start).astype(float)
    total = np.bincount(doc, weights=length, minlength=n)
    square = np.bincount(doc, weights=length**2, minlength=n)
    mean = total / np.maximum(words, 1)
    spread = np.sqrt(np.maximum(square / np.maximum(words, 1) - mean**2, 0))
    hasher = RangeHasher(data)
    breaks = np.flatnonzero(data == 10)
    line_start = np.union1d(bounds[:-1][size > 0], breaks[~np.isin(breaks + 1, bounds)] + 1)
    line_end = np.append(line_start[1:], len(data)) if len(line_start) else line_start
    line_doc = np.searchsorted(bounds, line_start, side="right") - 1
    lines = np.bincount(line_doc, minlength=n).astype(float)
    letters, marks, prose = count(_LETTER[data]), count(_MARK[data]), count(_PROSE_MARK[data])
    ends_marked = np.bincount(doc, weights=_MARK[data[end - 1]] if len(end) else None, minlength=n)
    characters, whole_words = 40, 8
    return np.stack([
        np.log1p(size), _share(letters, size, 0.81, characters),
        _share(count(_CAPITAL[data]), letters, 0.02, characters), _share(count(_DIGIT[data]), size, 0.01, 10 * characters),
        _share(prose, size, 0.025, characters), _share(marks - prose, size, 0.001, characters),
        np.log((total + whole_words * 5.5) / (words + whole_words)), np.log1p(spread * words / (words + whole_words)),
        _share(_repeats(mix(hasher.raw(start, end)), doc, n), words, 0.2, whole_words),
        _share(_repeats(mix(hasher.raw(line_start, line_end)), line_doc, n), lines, 0.05, whole_words),
        np.log((words + 10) / (count(_STOP[data]) + 1)), _share(ends_marked, words, 0.14, whole_words),
        _share(np.bincount(doc, weights=length <= 3, minlength=n), words, 0.3, whole_words)], axis=1)
