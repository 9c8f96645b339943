"""Edit distance by Myers' bit-parallel method, with Python's integers as bit vectors of any length."""

from __future__ import annotations

from math import inf


def letter_masks(pattern: str) -> dict[str, int]:
    """For each character of a pattern, one bit per place where it stands."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def least_distance(masks: dict[str, int], size: int, text: str, anywhere: bool, most: float = inf) -> int:
    """Edits between a pattern of ``size`` characters and the text, or the part of the text nearest to it.

    A whole text is read only as far as the distance may still be ``most`` or less; else the result is some number above it.
    """
    full, top, first = (1 << size) - 1, 1 << (size - 1), 0 if anywhere else 1
    most = inf if anywhere else most + len(text)
    up, down, score, best = full, 0, size, size
    for c in text:
        equal = masks.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise = down | (full & ~(horizontal | up))
        fall = up & horizontal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            if score < best:
                best = score
        rise = (rise << 1 | first) & full
        up = (fall << 1) & full | full & ~(vertical | rise)
        down = rise & vertical
        # Each further character lowers the distance by one at most.
        most -= 1
        if score > most:
            break
    return best if anywhere else score


def edit_distance(a: str, b: str, most: float = inf) -> int:
    """Least number of inserted, deleted and replaced characters that turn one text into the other.

    Where that is above ``most``, some number above ``most`` is returned, which is found much sooner.
    """
    start, limit = 0, min(len(a), len(b))
    while start < limit and a[start] == b[start]:
        start += 1
    end = 0
    while end < limit - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    return least_distance(letter_masks(a), len(a), b, anywhere=False, most=most)
