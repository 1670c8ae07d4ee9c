"""Token ids of whole texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

#: How this family of vocabularies cuts a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters whose classes can't differ between Unicode versions, in runs
#: short enough for either library.  Other texts go to the reference encoder.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa0-ɏ‐-‧]*")
_LONG_SPACE = re.compile(r"\s{4}")  # in every 250th character



def is_plain(text: str) -> bool:
    return _PLAIN.fullmatch(text) is not None


def plain_pieces() -> re.Pattern:
    """``PIECES`` for plain texts, in the standard library, which is faster."""
    plain = [c for c in map(chr, range(0x2028)) if is_plain(c)]
    letters, numbers = ("".join(c for c in plain if unicodedata.category(c)[0] == kind) for kind in "LN")
    others = PIECES.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{letters}{numbers}]")
    return re.compile(others.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]"))


def byte_of_symbol() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], list[int]]:
    """A function from text to token ids, without special tokens added.  Plain
    texts take a faster library whose ids are the same."""
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(path)
    exact.no_truncation()
    exact.no_padding()
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    byte = byte_of_symbol()
    ranks = {bytes(map(byte.__getitem__, word)): k for word, k in stored["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if _PLAIN.fullmatch(text) and not _LONG_SPACE.search(text[::250]) and not any(x in text for x in special):
            return fast.encode_ordinary(text)
        return exact.encode(text, add_special_tokens=False).ids

    return encode
