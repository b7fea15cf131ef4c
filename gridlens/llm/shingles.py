"""Word shingles of whole texts as numpy arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

#: One random 64-bit number per byte, and an odd multiplier with its inverse: a word's hash is a polynomial in them.
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled by a bijection, so that all of its bits depend on all of the input's."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every white-space separated word of all texts, with A-Z taken as a-z, and each word's text."""
    coded = [(t or "").encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b" ".join([*coded, b""]), np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[raw], [True]])))
    starts, lengths = edge[::2], edge[1::2] - edge[::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # the i-th letters of all words that have one are added at once, longest words first
    letters, order = _BYTES[raw], np.argsort(-lengths, kind="stable")
    at, shorter = starts[order], -lengths[order]
    values = np.zeros(len(starts), np.uint64)
    for i in range(-int(shorter[0])):
        n = np.searchsorted(shorter, -i, side="left")
        values[:n] = values[:n] * _STEP + letters[at[:n] + i]
    hashes = np.empty_like(values)
    hashes[order] = values
    ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) + 1)
    return mixed(hashes), np.searchsorted(ends, starts, side="right")


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of all runs of `size` words of each text, and the text of each, sorted by text and hash.

    A text of fewer words has one run, the whole; one without words has none.
    """
    runs, text = word_hashes(texts)
    words, count = runs, np.bincount(text, minlength=len(texts))
    place = np.arange(len(words)) - np.repeat(np.cumsum(count) - count, count)
    left = count[text] - place
    for i in range(1, size):
        more = np.flatnonzero(left > i)
        runs = runs.copy()
        runs[more] = mixed(runs[more] * _STEP + words[more + i])
    whole = (place == 0) | (left >= size)
    runs, text = runs[whole], text[whole]
    order = np.argsort(runs)
    order = order[np.argsort(text[order].astype(np.int32), kind="stable")]
    runs, text = runs[order], text[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1]))[: len(runs)]
    return runs[new], text[new]


def shared_counts(left: list[str | None], right: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the intersection and the union of the shingle sets of each pair of texts."""
    runs, pairs = (np.concatenate(x) for x in zip(shingle_sets(left, size), shingle_sets(right, size), strict=True))
    order = np.argsort(runs)
    order = order[np.argsort(pairs[order].astype(np.int32), kind="stable")]
    runs, pairs = runs[order], pairs[order]
    twice = np.flatnonzero((runs[1:] == runs[:-1]) & (pairs[1:] == pairs[:-1]))
    both = np.bincount(pairs[twice], minlength=len(left))
    return both, np.bincount(pairs, minlength=len(left)) - both
