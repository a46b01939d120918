"""Deep-shallow suffix sorting in array form: which stretches of a byte buffer are equal.

Suffixes are first split by their leading bytes, eight at a time, as multikey quicksort does
with a character.  Groups that still agree at the shallow depth are ordered by blind tries:
each node looks only at the first byte in which its members differ.  All groups advance
together, so every step is a few array operations.
"""

from __future__ import annotations

import numpy as np

from ordertide.llm.arrays import starts_of

SHALLOW = 24


def words_at_every_byte(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    out = np.empty(len(text) + 8, np.uint64)
    for r in range(8):
        part = padded[r:r + (len(padded) - r) // 8 * 8].view(">u8")
        into = out[r::8]
        into[:] = part[:len(into)]
    return out


def _agreement(eight: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width``, how many leading bytes two suffixes share, given that ``known`` do."""
    out = np.full(len(a), width)
    left = np.arange(len(a))
    depth = known.copy()
    while len(left):
        differ = eight[a[left] + depth] ^ eight[b[left] + depth]
        hit = differ != 0
        if hit.any():
            x = differ[hit]
            at = np.zeros(len(x), np.int64)
            for step in (32, 16, 8):
                zero = (x >> np.uint64(64 - step)) == 0
                x = np.where(zero, x << np.uint64(step), x)
                at += zero * (step // 8)
            out[left[hit]] = np.minimum(depth[hit] + at, width)
        go = ~hit & (depth + 8 < width)
        left, depth = left[go], depth[go] + 8
    return out


def equal_suffixes(text: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes whose first ``width`` bytes equal another's: (indexes into ``starts``, group number).

    Members of a group stand together, in their original order.
    """
    eight = words_at_every_byte(text)
    member = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for depth in range(0, min(SHALLOW, width - 8), 8):
        key = eight[starts[member] + depth]
        order = np.argsort(key, kind="stable") if depth == 0 else np.lexsort((key, group))
        member, group, key = member[order], group[order], key[order]
        member, group, _ = _groups_of_two(member, starts_of(group, key))
    known = np.full(len(member), min(SHALLOW, max(0, (width - 1) // 8 * 8)))
    found, number, total = [], [], 0
    while len(member):
        first = starts_of(group)
        size = np.diff(np.append(first, len(member)))
        shared = _agreement(eight, starts[member], np.repeat(starts[member[first]], size), known, width)
        branch = np.repeat(np.minimum.reduceat(shared, first), size)
        leaf = branch >= width
        if leaf.any():
            found.append(member[leaf])
            number.append(group[leaf] + total)
            total += int(group[-1]) + 1
        member, group, branch = member[~leaf], group[~leaf], branch[~leaf]
        key = text[starts[member] + branch]
        order = np.argsort(group * 256 + key, kind="stable")
        member, group, key, branch = member[order], group[order], key[order], branch[order]
        member, group, kept = _groups_of_two(member, starts_of(group, key))
        known = branch[kept] + 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(number)


def _groups_of_two(member: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members of groups with two members at least, their groups numbered, and which they are."""
    size = np.diff(np.append(first, len(member)))
    kept = np.repeat(size > 1, size)
    return member[kept], np.repeat(np.arange(len(size)), size)[kept], kept
