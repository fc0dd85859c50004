"""Word shingles of whole documents, hashed in bulk."""

from __future__ import annotations

import numpy as np

from tillroll.llm.rolling import RangeHasher, mix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words per document.

    Words are runs of bytes other than space and the control characters 9 to 13. A word never
    crosses a document's bounds.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[edges] = inside[1:-1][edges]
    lasts = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[lasts] = inside[1:-1][lasts]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(first, bounds))


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of every document, ascending, and how many each document has.

    Letters A-Z count as a-z. A document of fewer words than a shingle has its whole sequence as
    its only shingle; one without words has none. At most 65,536 documents at a time.
    """
    data = _LOWER[data]
    start, end, per_doc = word_bounds(data, bounds)
    word = mix(RangeHasher(data).raw(start, end))
    first_word = np.concatenate([[0], np.cumsum(per_doc)])
    n = np.where(per_doc >= words, per_doc - words + 1, (per_doc > 0).astype(np.int64))
    doc = np.repeat(np.arange(len(per_doc)), n)
    at = first_word[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    size = np.minimum(per_doc, words)[doc]
    h = np.zeros(len(doc), dtype=np.uint64)
    for k in range(words):
        use = size > k
        nxt = word[np.minimum(at + k, max(len(word) - 1, 0))] if len(word) else h
        h = np.where(use, mix(h * _STEP + nxt), h)
    # One sort does for all documents: the hash keeps 48 bits below the document's number.
    h = np.sort((h >> np.uint64(16)) | (doc.astype(np.uint64) << np.uint64(48)))
    new = np.ones(len(h), dtype=bool)
    new[1:] = h[1:] != h[:-1]
    h = h[new]
    counts = np.bincount((h >> np.uint64(48)).astype(np.int64), minlength=len(per_doc))
    return h & np.uint64(2**48 - 1), counts
