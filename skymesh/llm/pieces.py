"""Token ids of whole Arrow columns: each distinct piece of text is encoded once.

A byte-level tokenizer keeps a single space with the word after it, so a text can be cut
before every such space, and around single line ends, without changing a token.  The cut
works on the column's bytes; equal pieces are then found by Arrow.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# Bytes that are or may be white space themselves.
BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
# First bytes of characters among which some are white space (no-break, ideographic and other spaces).
MAYBE_BLANK_2, MAYBE_BLANK_3 = 0xC2, (0xE1, 0xE2, 0xE3)
BLANK_AFTER = BLANK | np.isin(np.arange(256), [MAYBE_BLANK_2, *MAYBE_BLANK_3])


def cut_pieces(texts: pa.StringArray, whole: np.ndarray | None = None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in order, and how many each text has.

    A blank with another one beside it is not cut off, as the length of such a run decides its
    tokens.  Texts marked in ``whole`` stay in one piece.
    """
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2].slice(int(at[0]), int(at[-1] - at[0])) if at[-1] > at[0] else pa.py_buffer(b"")
    at = at - at[0]
    # Three bytes before and one after, so that every byte has neighbours.
    chars = np.concatenate([np.zeros(3, np.uint8), np.frombuffer(data, np.uint8), np.zeros(1, np.uint8)])
    blanks = np.flatnonzero((chars == 32) | (chars == 10))
    before = chars[blanks - 1]
    alone = ~BLANK[before] & ~BLANK_AFTER[chars[blanks + 1]]
    alone &= (before < 128) | ~((chars[blanks - 2] == MAYBE_BLANK_2) | np.isin(chars[blanks - 3], MAYBE_BLANK_3))
    blanks = blanks[alone]
    starts = np.zeros(len(chars), bool)
    starts[blanks] = True
    starts[blanks[chars[blanks] == 10] + 1] = True
    starts = starts[3:-1]
    if whole is not None:
        for i in np.flatnonzero(whole):
            starts[at[i]:at[i + 1]] = False
    starts[at[:-1][at[1:] > at[:-1]]] = True
    edges = np.append(np.flatnonzero(starts), len(starts)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), data])
    return pieces.dictionary_encode(), np.diff(np.searchsorted(edges[:-1], at))


def column_ids(texts: pa.StringArray, encode: Mapping[bytes, bytes],
               whole: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in one array, and where each text's begin (and the last one's end).

    ``encode`` gives a piece's ids, four bytes each.
    """
    pieces, counts = cut_pieces(texts, whole)
    found = [encode[piece] for piece in pieces.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                     pa.array(np.frombuffer(b"".join(found), "<i4")))
    places = pieces.indices.to_numpy()
    ends = np.append(0, np.cumsum(sizes[places]))[np.append(0, np.cumsum(counts))]
    return lists.take(pieces.indices).flatten().to_numpy(), ends
