"""Token ids of whole documents, encoding each distinct word once per worker."""

from __future__ import annotations

import numpy as np

from tillroll.llm.rolling import RangeHasher, mix, ranges
from tillroll.llm.shingles import word_bounds

# Stands between words while many are encoded in one call; texts holding it are encoded alone.
_MARK = "\x01"


class WordEncoder:
    """Encodes texts with a tokenizer that treats words between white space independently.

    That holds for tokenizers whose pre-tokenizer drops white space. Ids equal those of
    ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str, remember: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = np.array(self._encode(_MARK), dtype=np.uint32)
        self.remember = remember
        self._forget()

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.slot = np.zeros(0, dtype=np.int64)
        self.at = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        lists: list[np.ndarray] = []
        for i in range(0, len(words), 4096):
            some = [w.decode("utf-8", "replace") for w in words[i:i + 4096]]
            if len(self.mark) == 1 and not any(_MARK in w for w in some):
                ids = np.array(self._encode(f" {_MARK} ".join(some)), dtype=np.uint32)
                first, *others = np.split(ids, np.flatnonzero(ids == self.mark[0]))
                lists += [first, *[x[1:] for x in others]]
            else:
                lists += [np.array(self._encode(w), dtype=np.uint32) for w in some]
        slots = len(self.at) - 1 + np.arange(len(words))
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum([len(x) for x in lists])])
        self.ids = np.concatenate([self.ids, *lists])
        order = np.argsort(known := np.concatenate([self.known, hashes]))
        self.known, self.slot = known[order], np.concatenate([self.slot, slots])[order]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in ``data``, and how many each document has."""
        start, end, per_doc = word_bounds(data, bounds)
        if not len(start):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(per_doc), dtype=np.int64)
        h = mix(RangeHasher(data).raw(start, end) + mix((end - start).astype(np.uint64)))
        distinct, first, word = np.unique(h, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.remember:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            self._learn(distinct[new], [data[a:b].tobytes() for a, b in
                                        zip(start[first[new]], end[first[new]], strict=True)])
        slot = self.slot[np.searchsorted(self.known, distinct)][word]
        size = self.at[slot + 1] - self.at[slot]
        total = np.concatenate([[0], np.cumsum(size)])
        at_word = np.concatenate([[0], np.cumsum(per_doc)])
        return self.ids[ranges(self.at[slot], size)], np.diff(total[at_word])
