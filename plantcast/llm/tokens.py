"""Token ids of whole texts, encoded by the tokenizers library through a word cache.

Tokenizers that drop white space give a text the ids of its words one after another, so
a worker encodes each new word once and looks up the rest. Arrow splits the texts and joins
the ids, so Python sees each distinct word of a few megabytes of text once. Other tokenizers
encode whole texts.
"""

from __future__ import annotations

import os
import string
import sys
import types
from array import array

CACHED_WORDS = 1_000_000
BYTES_AT_ONCE = 16_000_000
#: ASCII marks that part from a letter before them; an apostrophe may belong to the word.
MARKS = string.punctuation.replace("'", "")


def default_tokenizer_path(file_name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


class _Letters(dict):
    """How the model spells each letter, by code point, for ``str.translate``."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(letter))
        spelled = self[letter] = "".join(piece for piece, _ in pieces)
        return spelled


class _Words(dict):
    """Ids of each word as little-endian unsigned 32-bit bytes, encoded on first use."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        self.letters = _Letters(tokenizer)
        self.splits_marks = all(same_ids(tokenizer, "ab" + m, "ab", m) for m in (*MARKS, MARKS))
        known = ("hello", "stra\u00dfe", "\u00e9l\u00e8ve", "ni\u00f1o", "x", "\u00c9t\u00c9")
        self.spells_letters = tokenizer.pre_tokenizer is not None and all(
            self._of_letters(w.lower()) == whole_ids(tokenizer, w.encode()) for w in known
        )

    def _of_letters(self, word: str) -> bytes:
        return array("I", [t.id for t in self.tokenize(word.translate(self.letters))]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        lowered = text.lower()
        # the normaliser only lower-cases Latin letters in composed form
        if self.spells_letters and lowered.isalpha() and (text.isascii() or max(text) < "\u0250"):
            ids = self._of_letters(lowered)
        else:
            # "word.)" is "word" and ".)" for tokenizers that part letters from marks
            stem = text.rstrip(MARKS) if self.splits_marks else text
            if stem != text and stem[-1:].lower().isalpha():
                return self[stem.encode()] + self[text[len(stem) :].encode()]
            ids = whole_ids(self.tokenizer, word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


def whole_ids(tokenizer, text: bytes) -> bytes:
    """The ids of a text as the tokenizer gives them."""
    encoded = tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
    return array("I", encoded.ids).tobytes()


def same_ids(tokenizer, whole: str, *parts: str) -> bool:
    """Whether a text has the ids of its parts, one after another."""
    return whole_ids(tokenizer, whole.encode()) == b"".join(
        whole_ids(tokenizer, p.encode()) for p in parts
    )


class TextEncoder:
    """Encodes UTF-8 texts to the bytes of their ids (little-endian, unsigned 32-bit)."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = same_ids(self.tokenizer, " ab\t\n cd1 ", "ab", "cd1") and same_ids(
            self.tokenizer, "AB \u00c9", "ab", "\u00c9"
        )
        self.added = [
            t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.words = _Words(self.tokenizer) if self.by_word else None

    def encode(self, texts, end_id: int):
        """The ids of each text of a binary Arrow array, then ``end_id``; null texts are empty."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        read = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(read // BYTES_AT_ONCE)) + 1
        bounds = [0, *cuts.tolist(), len(texts)]
        end, between = (pa.scalar(b, pa.binary()) for b in (int(end_id).to_bytes(4, "little"), b""))
        return pa.concat_arrays(
            pc.binary_join_element_wise(self._encode(texts[a:b]), end, between)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)
        )

    def _encode(self, texts):
        import pyarrow as pa
        import pyarrow.compute as pc

        if not self.by_word:
            return pa.array([whole_ids(self.tokenizer, t.as_py() or b"") for t in texts], pa.binary())
        lowered = pc.ascii_lower(texts.view(pa.string()))
        split = pc.ascii_split_whitespace(lowered)
        words = split.values.view(pa.binary()).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        found = pa.array([self.words[w] for w in distinct], pa.binary())
        ids = pc.binary_join(pa.ListArray.from_arrays(split.offsets, found.take(words.indices)), b"")
        for mark in self.added:
            marked = pc.match_substring(lowered, mark).fill_null(False)
            whole = [whole_ids(self.tokenizer, t.as_py()) for t in texts.filter(marked)]
            ids = pc.replace_with_mask(ids, marked, pa.array(whole, pa.binary()))
        return ids


def worker_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker; it outlives a task, and so do its cached words."""
    name = "plantcast_worker_encoders"
    kept = sys.modules.setdefault(name, types.ModuleType(name)).__dict__
    if path not in kept:
        kept[path] = TextEncoder(path)
    return kept[path]
