"""Token ids of whole texts, with each distinct word tokenized once per task."""

from __future__ import annotations

import sys
from string import ascii_letters, punctuation
from types import ModuleType

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mailrisk.llm.words import WORD_KINDS, fingerprint, locate

# Letters and punctuation never share a token. Apostrophes and bars may: "'s", "<|endoftext|>".
TOKEN_KINDS = WORD_KINDS.copy()
TOKEN_KINDS[list(ascii_letters.encode())] = 1
TOKEN_KINDS[[c for c in punctuation.encode() if c not in b"'|"]] = 2


class CachedTokenizer:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, only faster.

    It is for tokenizers that lower-case texts and drop white space, so that words don't
    influence each other. The cache is emptied when it holds ``most`` words.
    """

    def __init__(self, path: str, most: int = 400_000):
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.reset()

    def reset(self) -> None:
        self.index: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and bounds: text i has ids bounds[i]:bounds[i + 1]."""
        if len(self.index) > self.most:
            self.reset()
        data, starts, ends, bounds = locate(texts, TOKEN_KINDS)
        words, first, which = np.unique(fingerprint(data, starts, ends), return_index=True, return_inverse=True)
        codes = np.fromiter((self.index.get(word, -1) for word in words.tolist()), np.int64, len(words))
        new = np.flatnonzero(codes < 0)
        if len(new):
            texts = [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            found = [e.ids for at in range(0, len(texts), 5000) for e in self.tokenizer.encode_batch_fast(texts[at:at + 5000], add_special_tokens=False)]
            codes[new] = np.arange(len(self.index), len(self.index) + len(new))
            self.index.update(zip(words[new].tolist(), codes[new].tolist()))
            self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])])
        codes = codes[which]
        lengths = self.ends[codes + 1] - self.ends[codes]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(self.ends[codes] - total[:-1], lengths) + np.arange(total[-1])], total[bounds]


def worker_tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of this Python worker, which keeps its cache when Spark reuses the worker."""
    kept = vars(sys.modules.setdefault("mailrisk_tokenizers", ModuleType("mailrisk_tokenizers")))
    if path not in kept:
        kept[path] = CachedTokenizer(path)
    return kept[path]
