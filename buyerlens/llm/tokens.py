"""Encode texts with a published tokenizer, piece by piece.

Tokenizers that cut a text at white space before they look for tokens give a word the
same tokens wherever it stands.  Words repeat far more than texts do, so each worker
remembers the tokens of the pieces that it has seen and asks the library for new ones.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa

from buyerlens.llm.words import blocks, run_hashes, running_sums

#: After so many pieces a worker starts a new memory.  It keeps the last one beside it and
#: takes over what is used again, so frequent pieces are never forgotten.
REMEMBERED_PIECES = 500_000

_VALUES = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _bytes(wanted) -> np.ndarray:
    """Which of the 256 bytes are in ``wanted``."""
    found = np.zeros(256, bool)
    found[list(wanted)] = True
    return found


_SPACE, _NEWLINE = 32, 10
_VISIBLE = _bytes(range(33, 127))
_LETTER = _bytes(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_MARK = _bytes(b'!"#$%&*,.:;?')


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each byte of a UTF-8 text.

    Pieces start at a space or line break after a visible character, at a mark after an
    ASCII letter, and at a letter after a single line break.  No token reaches over such places.
    """
    starts = np.zeros(len(data), bool)
    if not len(data):
        return starts
    starts[0] = True
    before, own = data[:-1], data[1:]
    visible = _VISIBLE[before]
    starts[1:] = visible & ((own == _SPACE) | (own == _NEWLINE)) | _LETTER[before] & _MARK[own]
    starts[2:] |= visible[:-1] & (before[1:] == _NEWLINE) & _LETTER[own[1:]]
    # A space after another character, unless that may be one of the blank ones.
    at = np.flatnonzero((own[2:] == _SPACE) & (before[2:] >= 128)) + 3
    second, third = data[at - 2], data[at - 3]
    blank = (second == 0xC2) | (third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A))
    starts[at[~blank]] = True
    return starts


class Remembered:
    """Token ids of pieces, found by the pieces' hashes."""

    def __init__(self):
        self.n, self.bits = 0, 16
        self.keys, self.ends, self.ids = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.uint32)
        self.slots = np.full(1 << self.bits, -1, np.int32)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = self._first_slots(keys)
        found = self.slots[slot]
        left = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(left):
            slot[left] = (slot[left] + 1) & (len(self.slots) - 1)
            found[left] = self.slots[slot[left]]
            left = left[(found[left] >= 0) & (self.keys[found[left]] != keys[left])]
        return found

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Remember distinct new keys; ``ids`` has the token ids of one after the other."""
        first, end = self.n, self.n + len(keys)
        used = int(self.ends[first - 1]) if first else 0
        self.keys, self.ends = _room(self.keys, end), _room(self.ends, end)
        self.ids = _room(self.ids, used + len(ids))
        self.keys[first:end], self.ids[used : used + len(ids)] = keys, ids
        self.ends[first:end] = used + np.cumsum(sizes)
        self.n = end
        if 2 * end > len(self.slots):
            self.bits = int(4 * end - 1).bit_length()
            self.slots, first = np.full(1 << self.bits, -1, np.int32), 0
        left = np.arange(first, end, dtype=np.int32)
        slot = self._first_slots(self.keys[first:end])
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            wait = self.slots[slot] != left
            left, slot = left[wait], (slot[wait] + 1) & (len(self.slots) - 1)

    def tokens(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces at these positions, and how many each has."""
        starts = np.where(places > 0, self.ends[places - 1], 0)
        sizes = self.ends[places] - starts
        shift = starts - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """``array`` with room for ``size`` values at least."""
    if size <= len(array):
        return array
    larger = np.empty(max(size, 2 * len(array)), array.dtype)
    larger[: len(array)] = array
    return larger


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers in bytes.

    A ``.json`` file is read by the tokenizers library and a ``.model`` file by
    sentencepiece.  No begin, end or other special tokens are added.
    """

    def __init__(self, path: str):
        self.recent, self.older = Remembered(), Remembered()
        self.separator = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._ids = lambda texts: model.encode(texts, num_threads=1)
            self.by_piece = False
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._ids = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
            settings = json.loads(model.to_str())
            self.by_piece = _cuts_at_spaces(settings)
            for token in settings["added_tokens"]:
                if token["special"] and not (token["normalized"] or token["lstrip"] or token["rstrip"] or token["single_word"]):
                    self.separator = token["content"].encode(), token["id"]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        if not self.by_piece:
            return [np.array(x, "<u4").tobytes() for x in self._ids([t or "" for t in texts.to_pylist()])]
        result = []
        for _, data, bounds in blocks(texts):
            begins = piece_starts(data)
            begins[bounds[bounds < len(data)]] = True
            starts = np.flatnonzero(begins)
            ids, sizes = self._block(data, starts, np.append(starts[1:], len(data)))
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)] * 4
            ids = ids.astype("<u4", copy=False).tobytes()
            result += [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        return result

    def _block(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.recent.n > REMEMBERED_PIECES:
            self.recent, self.older = Remembered(), self.recent
        keys = run_hashes(running_sums(data, _VALUES), starts, ends)
        places = self.recent.find(keys)
        missed = np.flatnonzero(places < 0)
        if len(missed):
            new, first = np.unique(keys[missed], return_index=True)
            known = self.older.find(new)
            old = known >= 0
            if old.any():
                ids, sizes = self.older.tokens(known[old])
                self.recent.add(new[old], sizes, ids)
            if not old.all():
                first = missed[first[~old]]
                pieces = [data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                ids, sizes = self._encoded(pieces)
                self.recent.add(new[~old], sizes, ids)
            places[missed] = self.recent.find(keys[missed])
        return self.recent.tokens(places)

    def _encoded(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and the number of each piece's ids.

        The library takes long texts faster than many short ones, so pieces are joined by a
        special token, which it looks for first, and cut apart at its id.
        """
        content, sign = self.separator or (b"", None)
        if sign is None or content in b"\0".join(pieces):
            found = self._ids([x.decode() for x in pieces])
            sizes = np.array([len(x) for x in found], np.int64)
            return np.array([i for x in found for i in x], np.uint32), sizes
        joined = [content.join(pieces[k : k + 256]).decode() for k in range(0, len(pieces), 256)]
        ids = np.concatenate([np.array([*x, sign], np.uint32) for x in self._ids(joined)])
        ends = np.flatnonzero(ids == sign)
        return ids[ids != sign], np.diff(ends, prepend=-1) - 1


def _cuts_at_spaces(model: dict) -> bool:
    """Whether the tokenizer cuts a text wherever a piece starts.

    That holds for the byte-level pattern and for a pattern that drops white space, if no
    added token reaches over the start of a piece.
    """
    for token in model["added_tokens"]:
        if piece_starts(np.frombuffer(token["content"].encode(), np.uint8))[1:].any():
            return False
    first = model.get("pre_tokenizer") or {}
    first = (first.get("pretokenizers") or [first])[0]
    words = r"[^\s\p{L}\p{N}]+"
    return bool(first.get("use_regex")) or first.get("type") == "Split" and words in str(first["pattern"].get("Regex"))


@cache
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; it lives as long as the worker."""
    return Encoder(path)
