"""Token ids of whole texts, by the tokenizers library.

Words repeat, so each worker keeps the ids of words it has seen. This gives the
ids of the whole text because no token of these tokenizers reaches over the
end of a word into the white space after it; where spaces do depend on their
neighbours, the text is given to the library whole.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

END_ID = 2
MAX_WORDS = 400_000
#: A space between two white-space characters, or last after one, is split by what surrounds it.
_SPACE_RUN = re.compile(r"\s \s|\s \Z")


_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"  # ASCII punctuation but the apostrophe, which starts endings like 's
#: A word of Western letters and what ends it: always tokens of their own, whatever the neighbours.
#: The cache writes a space before words that follow a newline; no other word it is given holds a space.
_PLAIN_WORD = re.compile(rf"( ?)([{_LETTERS}]+)([{_MARKS}]*)")
#: Such words with only newlines between them.
_PLAIN_LINES = re.compile(rf"[{_LETTERS}]+[{_MARKS}]*(?:\n[{_LETTERS}]+[{_MARKS}]*)+")
_PROBES = ["a", "The", "plain", "Éclair", "straße", "ABCdef", "end.", "sure?!", "one.\nTwo", "x***\nÀ,\ny"]
#: Longer words are rare and seldom repeat; keeping them would let the cache outgrow its bound.
_LONGEST_KEPT = 100


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class WordCache(dict):
    """Ids of a word with the space before it, as little-endian unsigned 32-bit integers.

    Plain words go straight to the tokenizer's model, which skips most of the work
    the library does for a text; tokenizers for which that gives other ids do without.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.normalize = self._normalizer()
        self.space = _BYTE_LETTERS[32] if self.encode(" ") else ""
        self.newline = self.encode("\n")
        self.marks: dict[str, bytes] = {}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.plain = True
        self.plain = all(self[w] == self.encode(" " + w) for w in _PROBES)
        self.clear()

    def _normalizer(self):
        """What the tokenizer's normalizer does to plain words: often nothing or lower case, which Python does faster."""
        normalizer = self.tokenizer.normalizer
        letters = [c for c in map(chr, range(256)) if re.match(f"[{_LETTERS}]", c)]
        for known in (str, str.lower):
            if normalizer is None or all(normalizer.normalize_str(c) == known(c) for c in letters):
                return known
        return normalizer.normalize_str

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def from_model(self, word: str, space: str) -> bytes:
        word = self.normalize(word)
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(space + word)])

    def _marks(self, marks: str) -> bytes:
        ids = self.marks.get(marks)
        if ids is None:
            ids = self.encode(marks)
            if len(marks) <= 3:
                self.marks[marks] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()  # frequent words come back at once
        plain = _PLAIN_WORD.fullmatch(word) if self.plain else None
        if plain is None:
            if self.plain and _PLAIN_LINES.fullmatch(word):
                first, *rest = word.split("\n")
                return self[first] + b"".join([self[" " + w] for w in rest])
            ids = self.encode(" " + word)
        else:
            after_newline, letters, marks = plain.groups()
            bare = after_newline + letters
            ids = self.get(bare) if marks else None
            if ids is None:
                ids = self.newline + self.from_model(letters, "") if after_newline else self.from_model(letters, self.space)
                if marks and len(bare) <= _LONGEST_KEPT:
                    self[bare] = ids
            if marks:
                ids += self._marks(marks)
        if len(word) <= _LONGEST_KEPT:
            self[word] = ids
        return ids


@cache
def word_cache(path: str) -> WordCache:
    """The tokenizer of a file with its cache, one per worker process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return WordCache(tokenizer)


def encode(text: str | None, path: str, end_id: int = END_ID) -> bytes:
    """Ids of a whole text and the end id, as little-endian unsigned 32-bit integers; null is an empty text."""
    words, end = word_cache(path), end_id.to_bytes(4, "little")
    text = text or ""
    if _SPACE_RUN.search(text):
        return words.encode(text) + end
    first, *rest = text.split(" ")
    return words.encode(first) + b"".join(map(words.__getitem__, rest)) + end
