"""Token ids of texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import functools
import os
from array import array

CACHED_WORDS = 1_000_000
PUNCTUATION = ".,;:!?"


def _byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Ids of each word as it follows a space, or of a line feed and the word after it.

    None marks white space that doesn't stand alone before a word."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize, self.characters = tokenizer, tokenizer.model.tokenize, _byte_characters()
        self.punctuation = functools.lru_cache(maxsize=10_000)(self.whole)

    def __missing__(self, word: str) -> bytes | None:
        stem = word.rstrip(PUNCTUATION)
        if stem.isalpha():
            if stem != word:
                ids = self[stem] + self.punctuation(word[len(stem):])
            else:
                space = self.characters[32]
                text = space + (stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.characters))
                ids = array("I", [t.id for t in self.tokenize(text)]).tobytes()
        elif word.startswith("\n") and word[1:2].strip():
            ids = self.whole(word)
        elif word[:1].strip():
            ids = self.whole(" " + word)
        else:
            ids = None
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class IdEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Such a tokenizer cuts a text before each space or line feed that a word follows, and
    between a word and the punctuation after it. So each different word is encoded once and
    looked up afterwards. Texts with longer runs of white space, where those cuts don't hold,
    and texts that hold the string of an added token, which has an id of its own, are encoded whole."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for null."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        text = text or ""
        if any(token in text for token in self.added):
            return self.words.whole(text)
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            return self.words.whole(first) + b"".join(map(self.words.__getitem__, words))
        except TypeError:
            return self.words.whole(text)


@functools.lru_cache(maxsize=2)
def id_encoder(path: str) -> IdEncoder:
    """One encoder for each file and Python worker."""
    return IdEncoder(path)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
