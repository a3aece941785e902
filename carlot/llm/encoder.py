"""Token ids of texts, looked up piece by piece."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carlot.llm.shingles import chunks

CACHED_PIECES = 500_000

LETTER, DIGIT, SIGN, APOSTROPHE, BLANK, GAP, OTHER = range(7)
_KIND = np.full(256, OTHER, np.uint8)
_KIND[0x21:0x7F] = SIGN
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = LETTER
_KIND[ord("0"):ord("9") + 1] = DIGIT
_KIND[ord("'")] = APOSTROPHE
_KIND[ord(" ")] = BLANK
_KIND[0x09:0x0E] = GAP
#: Whether byte-level vocabularies always split between two kinds of bytes.  OTHER may be of any kind.
_SPLIT = np.zeros((7, 7), bool)
_SPLIT[LETTER, [DIGIT, SIGN, APOSTROPHE, BLANK, GAP]] = True
_SPLIT[DIGIT, [LETTER, SIGN, APOSTROPHE, BLANK, GAP]] = True
_SPLIT[SIGN, [LETTER, DIGIT, BLANK, GAP]] = True
_SPLIT[APOSTROPHE, [DIGIT, BLANK, GAP]] = True
_SPLIT[GAP, [LETTER, DIGIT, SIGN, APOSTROPHE]] = True
_SPLIT = _SPLIT.ravel()
#: Pieces that stay apart when they are encoded in one text with line feeds between them.
JOINABLE = r"^ ?[^\pZ\x00-\x20\x{85}]+\z"


def piece_starts(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start in their UTF-8 bytes, and the end.  ``places`` has the same for the texts.

    No token reaches from one piece into the next.
    """
    kind = _KIND[data]
    new = np.zeros(len(data) + 1, bool)
    new[1:-1] = _SPLIT[kind[:-1] * np.uint8(7) + kind[1:]]
    # Of the white space before a word the last character stands apart or, if it is a blank, with the word.
    last = (kind[:-1] >= BLANK) & (kind[:-1] < OTHER) & (kind[1:] < BLANK)
    last[places[(places > 0) & (places < len(data))] - 1] = False
    new[:-2] |= last
    new[places] = True
    return np.flatnonzero(new)


def binaries(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Arrow values of little-endian 32-bit ``ids``, cut at ``ends``."""
    places = np.concatenate(([0], 4 * ends)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(places), pa.py_buffer(ids)])


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    Byte-level vocabularies split texts into words, numbers, signs and white space before
    they look for tokens, and what follows a split does not depend on what precedes it.
    So texts are cut at places that are such splits for sure, each different piece is
    looked up once, and only new pieces go to the tokenizer.  With other vocabularies
    texts are encoded whole.

    When more than ``CACHED_PIECES`` pieces are known, only those of the latest texts stay.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        parsed = json.loads(definition)
        self.vocabulary = 1 + max([*parsed["model"]["vocab"].values(), *[x["id"] for x in parsed["added_tokens"]]])
        # Names of special tokens are ordinary text.
        self.tokenizer = Tokenizer.from_str(json.dumps(parsed | {"added_tokens": []}))
        rule = parsed.get("pre_tokenizer") or {}
        self.splits = (rule.get("type") == "ByteLevel" and rule.get("use_regex", True)
                       and not rule.get("add_prefix_space", True) and not parsed.get("normalizer"))
        self.pieces, self.ids = self.latest = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _whole(self, texts: pa.Array) -> pa.Array:
        """Ids of texts straight from the tokenizer."""
        found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(x.ids, "<u4").tobytes() for x in found], pa.large_binary())

    def _joined(self, pieces: pa.Array) -> pa.Array:
        """Ids of ``JOINABLE`` pieces, many of them in one text."""
        words = pieces.to_pylist()
        texts = ["\n".join([*words[k:k + 256], ""]) for k in range(0, len(words), 256)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *[np.array(x.ids, "<u4") for x in found]])
        between = ids == self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        return binaries(ids[~between], np.flatnonzero(between) - np.arange(len(pieces)))

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Ids of different pieces; those that are new are remembered."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces, self.ids = self.latest
        at = pc.index_in(pieces, self.pieces).fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        joinable = pc.match_substring_regex(pieces.take(pa.array(new)), JOINABLE).to_numpy(zero_copy_only=False)
        joined, rest = new[joinable], new[~joinable]
        at[np.concatenate((joined, rest))] = len(self.pieces) + np.arange(len(new))
        joined, rest = pieces.take(pa.array(joined)), pieces.take(pa.array(rest))
        self.ids = pa.concat_arrays([self.ids, self._joined(joined), self._whole(rest)])
        self.pieces = pa.concat_arrays([self.pieces, joined, rest])
        ids = self.ids.take(pa.array(at))
        self.latest = pieces, ids
        return ids

    def __call__(self, texts: pa.Array) -> list[bytes]:
        texts = texts.fill_null("").cast(pa.large_string())
        if not self.splits:
            return self._whole(texts).to_pylist()
        _, places, data = texts.buffers()
        places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        low, high = int(places[0]), int(places[-1])
        if low == high:
            return [b""] * len(texts)
        data, places = data.slice(low, high - low), places - low
        starts = piece_starts(np.frombuffer(data, np.uint8), places)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
        pieces = pieces.dictionary_encode()
        _, ends, ids = self._look_up(pieces.dictionary).take(pieces.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(starts, places)].tolist()
        ids = memoryview(ids)
        return [bytes(ids[a:b]) for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a vocabulary, given as the text of its file."""
    return Encoder(definition)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_slices(batch: pa.RecordBatch, column: str, most: int = 1 << 22):
    """Slices of the batch with about ``most`` bytes of text, at least one row each, and their texts."""
    for part in chunks(batch, column, most):
        yield part, part[column]
