"""Character shingles of many lines at once, as NumPy arrays.

A line's shingles are the windows of five characters that begin at every
character; a shorter line is one shingle.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
#: Bits of a shingle's hash; the rest of 64 bits numbers the lines that are worked on together.
HASH_BITS = 40
#: Lines that can be worked on together.
LINES_AT_ONCE = 1 << (64 - HASH_BITS - 1)
#: Characters that are worked on together, unless one line has more.
CHARS_AT_ONCE = 1 << 20
_MASK = np.uint64((1 << HASH_BITS) - 1)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers of which every bit depends on all bits of the given ones (the finalizer of SplitMix64)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def shingle_sets(lines: list[str]) -> np.ndarray:
    """The distinct shingles of each line as sorted numbers: the line's place above ``HASH_BITS`` bits of hash."""
    sizes = np.array([max(len(line), WIDTH) for line in lines], np.int64)
    points = np.frombuffer("".join(line.ljust(WIDTH, "\0") for line in lines).encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(points):
        return np.empty(0, np.uint64)
    window = np.zeros(len(points) - WIDTH + 1, np.uint64)
    for i in range(WIDTH):
        window = window * np.uint64(0x9E3779B97F4A7C15) + points[i:len(points) - WIDTH + 1 + i]
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), sizes)
    inside = np.ones(len(points), bool)
    for i in range(1, WIDTH):
        inside[np.cumsum(sizes) - i] = False
    inside = inside[:len(window)]
    keys = np.sort((owner[:len(window)][inside] << np.uint64(HASH_BITS)) | (mixed(window[inside]) & _MASK))
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))]


def set_sizes(keys: np.ndarray, lines: int) -> np.ndarray:
    return np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=lines)


def band_keys(keys: np.ndarray, lines: int, sample: int, bands: int, hashes: int) -> np.ndarray:
    """``bands`` numbers of each line that similar lines probably share.

    The smallest hashes of a line are a sample of its shingles. Every band takes
    the first ``hashes`` of the sample in another order: that of the hashes mixed anew.
    """
    sizes = set_sizes(keys, lines)
    begins = np.cumsum(sizes) - sizes
    places = begins[:, None] + np.arange(sample)
    filled = np.arange(sample) < sizes[:, None]
    smallest = np.where(filled, keys[np.minimum(places, len(keys) - 1)] & _MASK, 0).astype(np.uint64)
    found = np.empty((lines, bands), np.int64)
    for band in range(bands):
        order = np.where(filled, mixed(smallest + np.uint64((band + 1) << HASH_BITS)), np.uint64(2 ** 64 - 1))
        first = np.sort(np.partition(order, hashes, axis=1)[:, :hashes], axis=1)
        key = np.full(lines, band, np.uint64)
        for i in range(hashes):
            key = mixed(key * np.uint64(31) + first[:, i])
        found[:, band] = key.view(np.int64)
    return found


def parity_words(keys: np.ndarray, lines: int, words: int) -> np.ndarray:
    """``words`` 64-bit numbers of each line; two lines differ in no more bits of them than in shingles.

    Every shingle flips the one bit that its hash points at, so shingles that
    two lines share leave no difference between them.
    """
    found = np.zeros(lines * words, np.uint64)
    word = (keys >> np.uint64(6)) % np.uint64(words)
    np.bitwise_xor.at(found, ((keys >> np.uint64(HASH_BITS)) * np.uint64(words) + word).astype(np.int64),
                      np.uint64(1) << (keys & np.uint64(63)))
    return found.view(np.int64).reshape(lines, words)


def jaccard(ones: list[str], twos: list[str]) -> np.ndarray:
    """The similarity of the shingle sets of each pair of lines: shared shingles as a part of all."""
    one, two = shingle_sets(ones), shingle_sets(twos)
    both = np.sort(np.concatenate((one, two)))
    shared = set_sizes(both[1:][both[1:] == both[:-1]], len(ones))
    return shared / (set_sizes(one, len(ones)) + set_sizes(two, len(ones)) - shared)


def portions(lines: list[str]) -> list[tuple[int, int]]:
    """Bounds of stretches of ``lines`` that can be worked on together."""
    bounds, start, chars = [], 0, 0
    for i, line in enumerate(lines):
        if i > start and (chars + len(line) > CHARS_AT_ONCE or i - start >= LINES_AT_ONCE):
            bounds.append((start, i))
            start, chars = i, 0
        chars += len(line)
    return bounds + ([(start, len(lines))] if lines else [])
