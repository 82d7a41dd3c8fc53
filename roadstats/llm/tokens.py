"""Token ids of whole texts by a tokenizer that treats words on their own."""

from __future__ import annotations

import os
import sys
from types import ModuleType

from tokenizers import Tokenizer

CACHED_WORDS = 400_000
#: Marks that the tokenizer always splits from the letters before them.
TAIL = b".,;:!?|%&*#$"


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that never joins characters across blanks.

    The ids of a text are then those of its words in a row. Each distinct word
    is encoded once, and words that differ in ASCII case or in closing marks
    share their letters' ids. At most ``2 * CACHED_WORDS`` words and as many
    stems are remembered, which bounds the memory.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Most tokenizers pass lower-case ASCII letters to their vocabulary as they are.
        probe = "thequickbrownfox"
        direct = [t.id for t in self.tokenizer.model.tokenize(probe)]
        self.direct = direct == self.tokenizer.encode(probe, add_special_tokens=False).ids
        self.as_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {b"": b""}

    def _learn(self, words: set[bytes]) -> None:
        split = []
        for word in words:
            stem = word.rstrip(TAIL)
            # After a letter only: elsewhere the marks may belong to a longer run of marks.
            split.append((word, stem.lower(), word[len(stem) :]) if stem[-1:].isalpha() else (word, word.lower(), b""))
        parts = {part for _, stem, tail in split for part in (stem, tail)}.difference(self.stems)
        others = []
        for part in parts:
            if self.direct and part.isalpha():
                self.stems[part] = b"".join([self.as_bytes[t.id] for t in self.tokenizer.model.tokenize(part.decode())])
            else:
                others.append(part)
        found = self.tokenizer.encode_batch_fast([p.decode() for p in others], add_special_tokens=False)
        for part, encoding in zip(others, found):
            self.stems[part] = b"".join(map(self.as_bytes.__getitem__, encoding.ids))
        for word, stem, tail in split:
            self.words[word] = self.stems[stem] + self.stems[tail]

    def encode(self, text: bytes | None) -> bytes:
        """Ids of one text as little-endian 32-bit numbers; nothing for a null text."""
        words = (text or b"").split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > 2 * CACHED_WORDS:
                self.words, self.stems = {}, {b"": b""}
            self._learn(set(words).difference(self.words))
        return b"".join(map(self.words.__getitem__, words))


def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept for the tasks that it runs next."""
    kept = vars(sys.modules.setdefault("_word_encoders", ModuleType("_word_encoders")))
    if path not in kept:
        kept[path] = WordEncoder(path)
    return kept[path]
