"""Token lookups that call the tokenizer once for each distinct piece of text."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Mapping

import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text into words, numbers, marks and blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_json(path: str | None, name: str) -> str:
    """The definition in ``path``, or in ``name`` of the folder that TOKENIZER_DIR names.

    Read once where the job starts and sent to the workers, which need no file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()


class TokenCache(dict):
    """Values by piece: a fixed table of known pieces, and others computed when first met.

    Computed values are dropped together when there are more than ``limit``, and
    pieces longer than ``longest`` characters are never kept.
    """

    def __init__(self, compute: Callable, known: Mapping | None = None, limit: int = 400_000,
                 longest: int = 100):
        super().__init__(known or {})
        self.compute, self.known, self.longest = compute, known or {}, longest
        self.limit = limit + len(self.known)

    def __missing__(self, piece):
        if len(piece) > self.longest:
            return self.compute(piece)
        if len(self) >= self.limit:
            self.clear()
            self.update(self.known)
        value = self[piece] = self.compute(piece)
        return value


def kept(shared, name: str, make: Callable):
    """What ``make`` returned when this worker first asked for ``name``.

    ``shared`` is a broadcast dict.  A worker process has one copy of it for all its
    tasks, so caches in it are filled once for each worker, not for each task.
    """
    if name not in shared.value:
        shared.value[name] = make()
    return shared.value[name]


def byte_level_encoder(definition: str) -> Callable[[bytes], bytes]:
    """Function from a piece of UTF-8 text to its token ids, four bytes each, by a byte-level BPE tokenizer.

    Pieces with a special string go through the tokenizer itself.  Others go through
    tiktoken with the same vocabulary, which gives the same ids several times faster; it
    merges by id, so the definition's merges must be in the order of their ids.
    """
    model = json.loads(definition)["model"]
    vocab, merges = model["vocab"], [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    made = [vocab[left + right] for left, right in merges]
    if made != sorted(made):
        raise ValueError("the tokenizer's merges are not in the order of their ids")
    # Byte-level vocabularies write printable bytes as themselves and the others as letters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    letters = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    tokenizer = Tokenizer.from_str(definition)
    specials = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token.encode() not in specials}
    fast = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(piece: bytes) -> bytes:
        text = piece.decode()
        if any(special in piece for special in specials):
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", fast.encode_ordinary(text)).tobytes()

    return encode


def piece_encoder(definition: str) -> Callable[[str], bytes]:
    """Function from a piece of text to its token ids, four bytes each.

    It runs the tokenizer's own steps: words and marks are encoded one by one and
    remembered, so "word," costs nothing after "word" and ",".  Pieces with a
    special string go through the tokenizer as a whole.
    """
    tokenizer = Tokenizer.from_str(definition)
    specials = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    normalizer, split, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
    # A byte-level splitter writes a space as another letter; with it, plain words need no splitting.
    lead = split.pre_tokenize_str(" a")[0][0][:-1]
    keeps_space = lead != "" and normalizer is None
    parts = TokenCache(lambda part: array("I", [t.id for t in model.tokenize(part)]).tobytes())

    def encode(piece: str) -> bytes:
        if any(special in piece for special in specials):
            return array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if keeps_space and piece[:1] == " " and piece.isascii():
            word = piece[1:]
            if word.isalpha():
                return parts[lead + word]
            if word[-1:] in (".", ",") and word[:-1].isalpha():
                return parts[lead + word[:-1]] + parts[word[-1]]
        text = normalizer.normalize_str(piece) if normalizer else piece
        return b"".join([parts[part] for part, _ in split.pre_tokenize_str(text)])

    return encode
