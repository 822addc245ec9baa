"""Splitting texts where no token crosses, and remembering what the pieces encode to."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

_AFTER_SPACE = re.compile(r"\s ")
_BEFORE_WORD = re.compile(r"(?<=\S) ")
BATCH_ROWS = 256


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    """Cut before each space that follows another character than white space.

    The first piece stands as it is; each other one is preceded by the space it was cut at.
    """
    return (_BEFORE_WORD.split if _AFTER_SPACE.search(text) else lambda t: t.split(" "))(text)


class Remembered(dict):
    """Results of a function by its argument, forgotten together once there are ``limit``."""

    def __init__(self, make: Callable, limit: int = 600_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def in_small_batches(batches):
    """The same rows in batches of few rows, so that what is made of long texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def id_lists(parts: list[np.ndarray]) -> pa.Array:
    """Arrays of token ids as one Arrow column of lists."""
    ends = np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32) if parts else [], pa.int32()))
