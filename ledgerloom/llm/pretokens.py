"""Splitting text into the pieces within which byte-level BPE merges bytes.

The split is the one stated by the pattern below, found for a whole column at
once from the character classes of the UTF-8 bytes.  A piece starts where the
class changes; one plain space joins the piece after it; the last white space
of a run stands apart from the rest; and the listed English endings are pieces
of their own after an apostrophe that starts one.

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT_ENDINGS = b"stmd"
LONG_ENDINGS = (b"re", b"ve", b"ll")


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point."""
    major = np.frombuffer("".join(unicodedata.category(chr(c))[0]
                                  for c in range(sys.maxunicode + 1)).encode(), np.uint8)
    classes = np.full(len(major), OTHER, np.uint8)
    classes[major == ord("L")] = LETTER
    classes[major == ord("N")] = NUMBER
    classes[WHITE_SPACE] = SPACE
    return classes


def _byte_classes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of the character each byte belongs to, and whether the byte continues one."""
    table = character_classes()
    kinds = np.concatenate([table[:128], np.full(128, OTHER, np.uint8)])[data]
    inner = (data & 0xC0) == 0x80
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int32)
        width = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> width)
        for k in (1, 2, 3):
            more = width > k
            at = np.minimum(lead + k, len(data) - 1)
            code = np.where(more, code << 6 | (data[at] & 0x3F), code)
        kind = table[np.minimum(code, sys.maxunicode)]
        kinds[lead] = kind
        for k in (1, 2, 3):
            some = width > k
            kinds[np.minimum(lead[some] + k, len(data) - 1)] = kind[some]
    return kinds, inner


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces start; no piece crosses a row of ``offsets``."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kinds, inner = _byte_classes(data)
    row_start = np.zeros(n + 1, bool)
    row_start[offsets] = True  # the end of the data counts as one
    starts = np.empty(n, bool)
    starts[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:])
    starts |= row_start[:n]

    # The last white-space character of a run that text follows starts a piece ...
    space = kinds == SPACE
    text_at = np.flatnonzero(starts[1:] & ~space[1:] & space[:-1] & ~row_start[1:n]) + 1
    before = text_at - 1
    while (back := inner[before]).any():
        before = before - back
    starts[before] = True
    # ... which goes on into the text if it is a plain space.
    starts[text_at[data[text_at - 1] == 0x20]] = False

    quote = np.flatnonzero((data == 0x27) & starts)
    for length in (2, 3):
        at = quote[quote + length <= n]
        if length == 2:
            found = np.isin(data[at + 1], np.frombuffer(SHORT_ENDINGS, np.uint8))
        else:
            found = np.zeros(len(at), bool)
            for a, b in LONG_ENDINGS:
                found |= (data[at + 1] == a) & (data[at + 2] == b)
        at = at[found]
        for k in range(1, length):  # within one row only
            at = at[~row_start[at + k]]
        starts[at + 1] = False
        after = at + length
        starts[after[after < n]] = True
    return np.flatnonzero(starts)
