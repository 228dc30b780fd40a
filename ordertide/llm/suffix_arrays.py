"""Suffix array of a short byte string by grouping suffixes under their Lyndon prefixes."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order.

    1. The longest Lyndon word that begins at each position is grown from the right: it takes in the next words
       while they are larger.  What does not join is the position's next smaller suffix; what joins has the position as its
       previous smaller one.
    2. Suffixes with the same word form a group, and groups are in the order of their words.
    3. Going through the order from its smallest suffix on, each suffix settles the one to its left, and then those that the
       previous-smaller pointers lead to, at the next free place of their groups.
    """
    n = len(text)
    words = [text[i : i + 1] for i in range(n)]
    end, previous = list(range(1, n + 1)), [-1] * n
    for i in range(n - 1, -1, -1):
        word, j = words[i], i + 1
        while j < n and word < words[j]:
            word += words[j]
            previous[j] = i
            j = end[j]
        words[i], end[i] = word, j

    sizes: dict[bytes, int] = {}
    for w in words:
        sizes[w] = sizes.get(w, 0) + 1
    free, at = {}, n
    for w in sorted(sizes, reverse=True):  # from the largest group down
        at -= sizes[w]
        free[w] = at

    order, waiting = [-1] * n, bytearray(b"\1") * n
    j = n - 1
    for i in range(n):
        while j >= 0 and waiting[j]:
            waiting[j] = 0
            w = words[j]
            order[free[w]] = j
            free[w] += 1
            j = previous[j]
        j = order[i] - 1
    return order
