"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {chr(b if b in printable else next(hidden)): b for b in range(256)}


class ByteBpe:
    """Encodes texts as the ``tokenizers`` library does with the same file and no added special tokens."""

    def __init__(self, path: str):
        import tiktoken

        self.path, letters = path, _byte_letters()
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        vocabulary, added = model["model"]["vocab"], model["added_tokens"]
        self.special = [t["content"] for t in added]
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in self.special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size = max(*vocabulary.values(), *(t["id"] for t in added)) + 1
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    @cached_property
    def whole(self):
        """The library's own encoder. Few texts need it, so most workers never hold it in memory."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, as an array of ``kind``; none for a null text."""
        if not isinstance(text, str) or not text:
            return b""
        if any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(self.kind).tobytes()


@lru_cache(maxsize=2)
def coder(path: str) -> ByteBpe:
    """The coder of a vocabulary file, loaded once per worker process."""
    return ByteBpe(path)
