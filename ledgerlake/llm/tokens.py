"""Encoding texts with a public word-level BPE vocabulary, remembering each word's ids."""

from __future__ import annotations

import functools
import json
import os
import re
import struct

import numpy as np

#: The tokenizer's split rule for which words can be encoded one by one.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A word of Latin letters, perhaps followed by full stops and commas: two tokens of the split rule.
PLAIN = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]+)([.,]*)")
#: A full stop or comma that continues a run of marks, which is one token.
MARK_RUN = re.compile(r"[^0-9A-Za-zÀ-ÖØ-öø-ÿ ][.,]")
#: Distinct words remembered per process before starting afresh.
REMEMBERED = 400_000


def read_vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's JSON text, from ``path`` or the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def is_latin(text: str) -> bool:
    """Whether all characters are in Latin-1, where lower case needs no context."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Known(dict):
    """Ids of words, worked out when a word is first asked for."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer, self.letters = tokenizer, byte_letters()

    def _part(self, part: str) -> bytes:
        if not part.isascii():
            part = "".join(map(self.letters.__getitem__, part.encode()))
        found = [t.id for t in self.tokenizer.model.tokenize(part)]
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN.fullmatch(word):
            core, marks = plain.groups()
            core = core.lower()
            ids = self[core] if marks or core != word else self._part(core)
            if marks:
                ids += self.get(marks) or self.setdefault(marks, self._part(marks))
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes as the tokenizer itself does, faster on texts that repeat words.

    Where the tokenizer drops white space and splits at it, a text's ids are its words' ids
    in order. Any other tokenizer encodes whole texts.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = (steps[0].get("pattern") or {}).get("Regex") == SPLIT
        self.known = Known(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """Token ids of the text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.known) > REMEMBERED:
            self.known = Known(self.tokenizer)
        text = (text or "").replace("\n", " ")
        if is_latin(text):  # folding case and parting marks from words first leaves fewer distinct words
            text = text.lower()
            if not MARK_RUN.search(text):
                text = text.replace(", ", " , ").replace(". ", " . ")
        return b"".join(map(self.known.__getitem__, text.split(" ")))


@functools.cache
def encoder(vocabulary: str) -> WordEncoder:
    """The process's encoder for a vocabulary, which keeps its words from task to task."""
    return WordEncoder(vocabulary)
