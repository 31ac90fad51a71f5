"""Token ids of many texts, asking the tokenizer only for what it hasn't met yet."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

MAX_KNOWN = 400_000
#: Latin letters that fold to one letter each and that no later mark changes: all below U+0250 but the dotted capital I.
_LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PLAIN = re.compile(f"[!-&(-~{_LATIN}]+")
_PARTS = re.compile(f"[{_LATIN}]+|[0-9]|[^0-9{_LATIN}]+")
_LETTERS = re.compile(f"[{_LATIN}]+")


class WordTokenizer:
    """Token ids of texts, packed as little-endian unsigned 32-bit numbers.

    For byte-level tokenizers that fold case, drop white space, and split a text into runs of letters, single
    digits and runs of other characters.  Texts are cut at ASCII white space and each distinct word is
    encoded once: Latin letters by the tokenizer's model alone, all that is unusual by the whole tokenizer.
    What was met lately is kept, a bounded number of words.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.largest_id = max(self._tokenizer.get_vocab().values())
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = filter(_LETTERS.fullmatch, map(chr, range(0x250)))
        self._folded = {ord(letter): as_bytes.pre_tokenize_str(letter.lower())[0][0] for letter in letters}
        self._known: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}

    def _encode_part(self, part: str) -> bytes:
        key = part.encode()
        ids = self._known.get(key) or self._earlier.get(key)
        if ids is None:
            if _LETTERS.fullmatch(part):
                found = [token.id for token in self._model.tokenize(part.translate(self._folded))]
            else:
                found = self._tokenizer.encode(part, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self._known[key] = ids
        return ids

    def _encode_word(self, key: bytes) -> bytes:
        ids = self._earlier.get(key)
        if ids is None:
            word = key.decode()
            parts = _PARTS.findall(word) if _PLAIN.fullmatch(word) and "<|" not in word else [word]
            ids = b"".join(map(self._encode_part, parts))
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens around it."""
        if len(self._known) > MAX_KNOWN:
            self._earlier, self._known = self._known, {}
        split = [_words(text) for text in texts]
        for word in set().union(*split).difference(self._known):
            self._known[word] = self._encode_word(word)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


def _words(text: str) -> list[bytes]:
    """The text cut at ASCII white space, ASCII letters in lower case unless a mark or a special token may need them."""
    data = text.encode()
    if b"\xcc" not in data and b"\xcd" not in data and b"<|" not in data:
        data = data.lower()
    return data.split()


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python process runs, with the words it has met."""
    return WordTokenizer(path)


def default_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
