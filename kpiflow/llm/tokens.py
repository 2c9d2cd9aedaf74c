"""Token ids of whole texts, by the tokenizers library.

A tokenizer looks at one piece of text at a time, and no piece spans the border
between a visible character and a space after it. Cut there, a text's ids are
those of its parts in a row; since most parts recur, each worker encodes a part
once and remembers its ids for as long as it keeps coming up. Texts with rare kinds of white space or with a
special token's string are encoded as a whole.

Most new parts are plain words with marks behind them. If a tokenizer takes such words
and marks as one piece each, they go straight to its model, which spares the search for pieces.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
from pathlib import Path

import numpy as np

#: A space whose neighbours may belong to one run of white space; the texts' parts begin with spaces.
OPEN_SPACE = re.compile(r" (?:\s|\Z)")
#: Letters that a tokenizer sees one by one, whatever stands beside them in a plain part.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
MARKS = f"[{re.escape(string.punctuation)}]"
#: Words with ASCII marks or none behind them; a line end stands before any further word.
PLAIN = re.compile(" ?{0}(?:\n{0})*".format(f"[{LETTERS}]+{MARKS}*"))
BEFORE_MARKS = re.compile(f"(?<!{MARKS})(?={MARKS})")
#: Parts remembered before those not met lately are forgotten; at most twice as many are held.
REMEMBERED = 400_000


def tokenizer_json(name_or_path: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; a bare name is looked up in ``folder``, else in ``TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name_or_path)
    return path.read_text(encoding="utf-8")


class Encoder:
    """Encodes texts to 32-bit ids, without special tokens added."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = ["\0", *(t["content"] for t in json.loads(tokenizer).get("added_tokens", []))]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        self.spelling = {ord(c): "".join(self._pieces(c)) for c in " " + LETTERS}
        self.spelling |= {ord(c): f" {''.join(self._pieces(c))} " for c in "\n\0"}
        self.border = self._model_ids("\0")
        self.takes_words = self._takes_words()

    def _takes_words(self) -> bool:
        """Whether plain parts may go to the model, with an id of its own for the border between them."""
        sample = f" {LETTERS * 2}{string.punctuation}\n{LETTERS * 2}"
        own_id = len(self.border) == 1 and self.tokenizer.id_to_token(int(self.border[0])).startswith(self.spelling[0].strip())
        return own_id and self._pieces(sample) == self._spelled(sample).split()

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _spelled(self, plain: str) -> str:
        """The same for plain parts, with spaces between the pieces."""
        return BEFORE_MARKS.sub(" ", plain.translate(self.spelling))

    def _model_ids(self, plain: str) -> np.ndarray:
        return np.array(self.model.encode_batch_fast([self._spelled(plain)], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, parts: set[str]) -> bool:
        """Take in the ids of these parts of a text; false if the text can't be cut into them."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        unmet = parts.difference(self.known)
        new = unmet.difference(self.older)
        plain = list(filter(PLAIN.fullmatch, new)) if self.takes_words else []
        rest = list(new.difference(plain))
        if any(map(OPEN_SPACE.match, rest)):
            return False
        self.known.update((p, self.older[p]) for p in unmet - new)
        if plain:
            ids = self._model_ids("\0".join(plain))
            ends, found = (4 * np.flatnonzero(ids == self.border)).tolist(), ids.tobytes()
            own = map(slice, [0, *(e + 4 for e in ends)], [*ends, len(found)])
            self.known.update(zip(plain, map(found.__getitem__, own), strict=True))
        for part, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[part] = np.array(found.ids, "<u4").tobytes()
        return True

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        parts = [] if any(s in text for s in self.special) else text.replace(" ", "\0 ").split("\0")
        try:
            ids = b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            parts = parts if self._learn(set(parts)) else []
            ids = b"".join(map(self.known.__getitem__, parts))
        if not parts:
            return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        return np.frombuffer(ids, "<u4")


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """The worker's encoder for a tokenizer, kept from task to task."""
    return Encoder(tokenizer)
