"""Byte-level BPE token ids, encoded word by word with a bounded cache."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000


def read_vocabulary(folder: str | None = None) -> tuple[bytes, dict[str, int]]:
    """The rank file and the ids of added tokens; ``folder`` defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = file.read()
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        return ranks, {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class _Words(dict):
    """Ids of a space and the word after it; common words are kept.

    A space between two other characters always starts a new piece of the
    split, so texts may be cut there. Runs of white space must stay together:
    a word that is empty or has white space at an end gives None.
    """

    def __init__(self, encode):
        self._encode = encode

    def __missing__(self, word: str) -> bytes | None:
        ids = array("I", self._encode(" " + word)).tobytes() if word and word.strip() == word else None
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit token ids."""

    def __init__(self, ranks: bytes, added: dict[str, int]):
        import tiktoken
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encode = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=merges,
                                         special_tokens={})._core_bpe.encode_ordinary
        self._word = _Words(self._encode).__getitem__
        self._added = {token: array("I", [number]).tobytes() for token, number in added.items()}
        names = sorted(map(re.escape, added), key=len, reverse=True)
        self._split = re.compile(f"({'|'.join(names)})").split if names else lambda text: [text]

    def encode(self, text: str) -> bytes:
        """The ids of a text. Added tokens are found first; what stands between them is split on its own."""
        parts = self._split(text)
        if len(parts) == 1:
            return self._ordinary(text)
        return b"".join(self._added[part] if i % 2 else self._ordinary(part) for i, part in enumerate(parts))

    def _ordinary(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if first and first.rstrip() == first:
            try:
                return array("I", self._encode(first)).tobytes() + b"".join(map(self._word, rest))
            except TypeError:
                pass
        return array("I", self._encode(text)).tobytes()
