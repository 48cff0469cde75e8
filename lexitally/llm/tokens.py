"""Token ids of texts, by the byte-level tokenizers of the ``tokenizers``
library."""

from __future__ import annotations

import ctypes
import os
import re
import string
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

# White space as Unicode defines it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the white space before it. Byte-level tokenizers never join
# text across the start of such a piece, so its ids do not depend on what
# surrounds it.
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Pieces whose ids a process keeps; most words of a text are among them.
_KEPT = 500_000

# How byte-level vocabularies spell bytes: printable characters of Latin-1 as
# they are, the others by the characters from 256 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELLING = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def tokenizer_path(folder: str | None = None) -> str:
    """The default tokenizer's file in ``folder``, or else in the folder that
    the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, keeping the ids of
    frequent words. With ``plain`` set, a special token's name in a text is
    ordinary text."""

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self._model = self.tokenizer.model
        self._special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._packed = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]
        self._ids: dict[str, bytes] = {}

    def _ending(self, marks: str) -> bytes:
        if marks not in self._ids:
            self._ids[marks] = np.array(self.tokenizer.encode(marks, add_special_tokens=False).ids, "<u4").tobytes()
        return self._ids[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, without any special tokens around it."""
        pieces = [[text] if any(s in text for s in self._special) else _PIECES.findall(text) for text in texts]
        wanted = set().union(*pieces)
        if len(self._ids) > _KEPT:
            self._ids = {piece: self._ids[piece] for piece in wanted.intersection(self._ids)}
        others = []
        for piece in wanted.difference(self._ids):
            # Punctuation after a word has ids of its own.
            word = piece.rstrip(string.punctuation)
            if word.removeprefix(" ").isalpha():
                if word not in self._ids:
                    # Letters alone are never split up before the vocabulary's
                    # merges apply, which saves most of the cost of a call.
                    plain = word.isascii()
                    spelt = word.replace(" ", chr(_SPELLING[32])) if plain else word.encode().decode("latin-1").translate(_SPELLING)
                    tokens = self._model.tokenize(spelt)
                    self._ids[word] = b"".join([self._packed[t.id] for t in tokens])
                if word != piece:
                    self._ids[piece] = self._ids[word] + self._ending(piece[len(word) :])
            else:
                others.append(piece)
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._ids[piece] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self._ids.__getitem__, text)) for text in pieces]


@cache
def text_encoder(path: str, plain: bool = False) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    return TextEncoder(path, plain)


def _marked(*of: int | range) -> np.ndarray:
    """A table that is true at the given bytes."""
    table = np.zeros(256, bool)
    for k in of:
        table[k if isinstance(k, int) else slice(k.start, k.stop)] = True
    return table


_BLANK = _marked(range(0x09, 0x0E), 0x20)
# First bytes of characters that are never white space or control characters.
_VISIBLE = _marked(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))
_LETTER = _marked(range(0x41, 0x5B), range(0x61, 0x7B))
_NO_LETTER = ~_LETTER & _marked(range(0x80))


def _give_back() -> None:
    """Return freed memory to the system, where the C library can. Workers live
    on after a task, and would hold it beside later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


class BulkEncoder:
    """Encodes many texts at once as little-endian unsigned 32-bit ids.

    All texts of a call are cut together into words and marks, and each
    different one is encoded once. Those already met are kept in two Arrow
    arrays of bounded size."""

    # Bytes of pieces and ids that are kept, characters that are cut up
    # together, and pieces that are encoded together.
    KEPT = 24 << 20
    CHARACTERS = 4 << 20
    PORTION = 10_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies spell each byte of a token by one character.
        self._bytes = np.array([len(self.tokenizer.id_to_token(k) or "") for k in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _cuts(self, texts: pa.LargeStringArray, ends: np.ndarray) -> np.ndarray:
        """Where pieces begin, and the end of the last.

        Byte-level tokenizers never join text across these places, whatever
        stands around them: before the last blank of a gap, after it unless it
        is a space, and after a letter that no letter follows."""
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
        begins = np.zeros(len(data) + 1, bool)
        begins[ends] = True
        here, following = data[:-1], data[1:]
        gap = _BLANK[here] & _VISIBLE[following] & ~begins[1:-1]
        begins[: len(gap)] |= gap
        begins[1 : len(gap) + 1] |= (gap & (here != 0x20)) | (_LETTER[here] & _NO_LETTER[following])
        return np.flatnonzero(begins)

    def _encoded(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        parts = [np.empty(0, "<u4")]
        for at in range(0, len(pieces), self.PORTION):
            part = pieces[at : at + self.PORTION].to_pylist()
            (found,) = self.tokenizer.encode_batch_fast([part], is_pretokenized=True, add_special_tokens=False)
            parts.append(np.array(found.ids, "<u4"))
        ids = np.concatenate(parts)
        # Every byte is in one token, so lengths tell where each piece's ids end.
        ends = np.cumsum(np.concatenate([[0], pc.binary_length(pieces).to_numpy()]))
        places = 4 * np.searchsorted(np.cumsum(self._bytes[ids]), ends, "right")
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(places), pa.py_buffer(ids)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, without any special tokens around it."""
        # A special token's name may go across pieces.
        whole = [k for k, text in enumerate(texts) if any(name in text for name in self._special)]
        rest = list(texts)
        for k in whole:
            rest[k] = ""
        found, part = [], np.cumsum([len(text) for text in rest]) // self.CHARACTERS
        for _, texts_of_part in groupby(zip(part, rest), lambda row: row[0]):
            found += self._in_pieces([text for _, text in texts_of_part])
            _give_back()
        for k, ids in zip(whole, self.tokenizer.encode_batch_fast([texts[k] for k in whole], add_special_tokens=False)):
            found[k] = np.array(ids.ids, "<u4").tobytes()
        return found

    def _in_pieces(self, texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64)[: len(texts) + 1]
        cuts = self._cuts(column, ends)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), column.buffers()[2]).dictionary_encode()
        if self._pieces.nbytes + self._ids.nbytes > self.KEPT:
            self._forget()
        known = pc.index_in(pieces.dictionary, self._pieces)
        new = pieces.dictionary.filter(known.is_null())
        at = np.array(known.fill_null(-1))
        at[at < 0] = np.arange(len(self._pieces), len(self._pieces) + len(new))
        self._pieces = pa.concat_arrays([self._pieces, new])
        self._ids = pa.concat_arrays([self._ids, self._encoded(new)])
        ids = self._ids.take(pa.array(at)).take(pieces.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, ends)].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(places, places[1:])]


@cache
def bulk_encoder(path: str) -> BulkEncoder:
    """This process's encoder of many texts for a tokenizer file."""
    return BulkEncoder(path)
