"""Byte-level BPE ids for whole texts, by the ``tokenizers`` library.

Such a vocabulary never joins letters with the white space or the punctuation
after them, so a text can be cut there and its parts encoded alone. Texts repeat
most of their parts, and the library is called once for each distinct one. Words of
Latin letters go straight to the library's model, as it would not split them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

#: White space, then letters up to white space or ASCII punctuation (an apostrophe
#: may begin a contraction), or else all up to the next white space. The control
#: characters U+001C to U+001F are white space to Python, but not to the library.
PARTS = re.compile(
    r"[^\S\x1c-\x1f]*+(?:[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[!-&(-/:-@\[-`{-~]|[^\S\x1c-\x1f])|[\S\x1c-\x1f]++)|[^\S\x1c-\x1f]+"
)

#: A word that the vocabulary's own rules don't split any further.
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def byte_alphabet() -> dict[int, int]:
    """The character that stands for each byte in the vocabulary: a visible Latin-1
    character for itself, the others in order from U+0100 on."""
    hidden = [b for b in range(256) if b == 0x20 or not chr(b).isprintable()]
    return {b: b for b in range(256)} | {b: 0x100 + i for i, b in enumerate(hidden)}


class SubwordEncoder:
    """Encodes texts as the library does when it adds no special tokens. Where a text
    itself spells one, that is its id.

    Parts of up to ``longest`` characters are remembered until there are ``most``; then only
    those of the latest texts are.
    """

    def __init__(self, path: str, most: int = 400_000, longest: int = 40):
        # Spark runs one task for each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.most, self.longest = most, longest
        self.known: dict[str, bytes] = {}
        self.alphabet = byte_alphabet()
        line_break = chr(self.alphabet[0x0A])
        self.line_break = self.library.token_to_id(line_break)
        self.words = Tokenizer(self.library.model)
        self.words.pre_tokenizer = Split(line_break, "isolated")

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; null is empty."""
        parts = [PARTS.findall(text) if text else [] for text in texts]
        present = set().union(*parts)
        new = list(present.difference(self.known))
        for start in range(0, len(new), 10_000):
            self._learn(new[start : start + 10_000])
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, some)), np.uint32) for some in parts]
        if len(self.known) > self.most:
            # Those of the latest texts stay, as frequent parts are among them.
            self.known = {part: self.known[part] for part in present}
        for part in new:
            if len(part) > self.longest:
                self.known.pop(part, None)
        return ids

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts: words as the lines of one text, others one by one."""
        words = list(filter(WORD.fullmatch, parts))
        if words:
            lines = "\n".join(words).encode().decode("latin-1").translate(self.alphabet)
            ids = np.array(self.words.encode_batch_fast([lines], add_special_tokens=False)[0].ids, np.uint32)
            breaks = 4 * np.flatnonzero(ids == self.line_break)
            data, starts, ends = ids.tobytes(), [0, *(breaks + 4).tolist()], [*breaks.tolist(), 4 * len(ids)]
            self.known.update(zip(words, (data[a:b] for a, b in zip(starts, ends)), strict=True))
        others = [part for part in parts if not WORD.fullmatch(part)]
        for part, e in zip(others, self.library.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = array("I", e.ids).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> SubwordEncoder:
    """One encoder for each file and Python worker."""
    return SubwordEncoder(path)
