"""Byte-level BPE over many texts at once.

The vocabulary splits a text before every space that a visible character
follows, whatever stands around it.  Texts are cut there, every distinct
piece is encoded once per batch, and the ids are put together again with
numpy.  The result equals encoding each text on its own.

Strings that the vocabulary keeps for special tokens, such as ``<|endoftext|>``, are ordinary
text unless the encoder is told to give them their own ids.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

from tabspark.llm.textbuf import Substrings

VOCABULARY = "byte_bpe_50k"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3] = True  # first byte of the accented Latin letters


def tokenizer_folder(folder: str | None = None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


class Encoder:
    """Token ids of texts; with ``special``, strings of special tokens in a text get their own ids."""

    def __init__(self, folder: str, vocabulary: str = VOCABULARY, special: bool = False):
        with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(vocabulary, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)
        self._special: dict[bytes, int] = {}
        if special:
            with open(os.path.join(folder, f"{vocabulary}.json"), encoding="utf-8") as described:
                self._special = {token["content"].encode(): token["id"] for token in json.load(described)["added_tokens"]}

    def _cut_special(self, raw: bytes, offsets: np.ndarray, starts: np.ndarray, spaced: np.ndarray) -> None:
        """Give every special string a piece of its own; a space before it ends the piece before."""
        found = []
        for token in self._special:
            at = raw.find(token)
            while at >= 0:
                end = at + len(token)
                if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, end - 1, side="right"):
                    found.append((at, end))
                at = raw.find(token, at + 1)
        for at, _ in found:
            if at and raw[at - 1] == 0x20:
                starts[at - 1] = spaced[at - 1] = False
        for place in (place for span in found for place in span if place < len(raw)):
            starts[place] = True

    def count(self, text: str) -> int:
        return len(self._encoding.encode_ordinary(text))

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct pieces with their offsets, the piece at each place, and each text's first place."""
        starts = np.zeros(len(data), bool)
        starts[:-1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
        texts = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
        spaced = starts.copy()
        # a space that ends a text is followed by another text's first byte
        ends_text = texts[texts > 0] - 1
        starts[ends_text] = spaced[ends_text] = False
        raw = data.tobytes()
        self._cut_special(raw, offsets, starts, spaced)
        starts[texts] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))
        _, first, place = np.unique(Substrings(data).hashes(starts, ends), return_index=True, return_inverse=True)
        joined = spaced[starts[first]]
        ids, sizes = [], np.zeros(len(first), np.int64)
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        together = first[joined]
        if len(together):
            text = b"".join([raw[a:b] for a, b in zip(starts[together].tolist(), ends[together].tolist(), strict=True)])
            found = np.array(self._encoding.encode_ordinary(text.decode()), np.int64)
            reached = np.cumsum(self._sizes[found])
            sizes[joined] = np.diff(np.searchsorted(reached, np.cumsum(ends[together] - starts[together])) + 1, prepend=0)
            ids.append(found)
        for i in np.flatnonzero(~joined):
            piece = raw[starts[first[i]]:ends[first[i]]]
            found = [self._special[piece]] if piece in self._special else self._encoding.encode_ordinary(piece.decode())
            sizes[i] = len(found)
            ids.append(np.array(found, np.int64))
        begins = np.zeros(len(first), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(ids), begins, sizes, place, np.searchsorted(starts, offsets)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of ids of each text."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        _, _, sizes, place, first = self._pieces(data, offsets)
        return np.diff(np.append(0, np.cumsum(sizes[place]))[first])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin."""
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        ids, begins, sizes, place, first = self._pieces(data, offsets)
        counts = sizes[place]
        reached = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat(begins[place] - reached[:-1], counts) + np.arange(reached[-1])
        return ids[source], reached[first]


@lru_cache(maxsize=2)
def encoder(folder: str, vocabulary: str = VOCABULARY, special: bool = False) -> Encoder:
    """One encoder of each kind per Python worker."""
    return Encoder(folder, vocabulary, special)
