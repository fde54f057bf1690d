"""Edit distance inside a band of diagonals."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def banded_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable], band: int, within: bool = False, budget: int | None = None
) -> int | None:
    """Fewest insertions, deletions and replacements that turn ``pattern`` into ``text``.

    Only alignments that stay within ``band`` diagonals of the main one count.
    With ``within`` the pattern may lie anywhere in the text: what stands
    before and after it is free. Null when the distance exceeds ``budget``
    (default: ``band``) or no alignment fits the band.

    The band's cells of one text position are the bits of an integer, so a
    step costs a few integer operations whatever the band's width.
    """
    budget = band if budget is None else budget
    n, m = len(pattern), len(text)
    if not within and abs(n - m) > min(band, budget) or within and n - m > band:
        return None
    if not n or not m:
        return (n if within else max(n, m)) if (n if within else max(n, m)) <= budget else None
    places: dict[Hashable, int] = {}
    for i, symbol in enumerate(pattern):
        places[symbol] = places.get(symbol, 0) | 1 << i
    # Bit b at text position j stands for pattern row j - band + b; rows of 0 and less lie before the pattern.
    width = 2 * band + 1
    mask = (1 << width) - 1
    up, down = mask & ~((1 << band) - 1), 0  # steps of +1 and -1 from the row above
    last = max(0, n - band)  # until there the lowest row of the band is followed, then the pattern's last row
    value = best = min(n, band)
    if n > band:
        best = budget + 1
    for j in range(1, m + 1):
        shift = j - band - 1
        equal = places.get(text[j - 1], 0)
        equal = (equal >> shift if shift >= 0 else equal << -shift) & mask
        if within and shift < 0:
            equal |= (1 << -shift) - 1
        same = ((((equal & up) + up) ^ up) | equal | down) & mask  # no cost along the diagonal
        right, left = (down | ~(same | up)) & mask, same & up
        if j <= last:
            value += not same >> width - 1 & 1
        else:
            bit = n - j + band
            if bit < 0:
                break
            value += (right >> bit & 1) - (left >> bit & 1)
        if j >= last:
            best = min(best, value)
        elif not within and value - 2 * band > budget:
            return None
        up, down = (left | ~(right | same >> 1)) & mask, right & same >> 1
    found = best if within else value
    return found if found <= budget else None
