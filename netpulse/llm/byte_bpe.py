"""Token ids of a byte-level BPE tokenizer file, several times faster than by the file's own library."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE divides a text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """The file's spelling of bytes: printable Latin-1 as itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class ByteBpe:
    """Encodes texts as the file's library does without adding special tokens.

    Strings of special tokens inside a text become those tokens.
    """

    def __init__(self, tokenizer_json: str):
        self._file, self._library = tokenizer_json, None
        file = json.loads(tokenizer_json)
        spelled = _byte_of_char()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {
            bytes(spelled[c] for c in token): number
            for token, number in file["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        try:
            ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Hundreds of thousands of white-space characters in a row are too many for the fast encoder's pattern.
            self._library = self._library or Tokenizer.from_str(self._file)
            ids = np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)
        return ids.astype("<u4").tobytes()
