"""Token ids of whole texts by a public vocabulary, fast enough for a whole corpus.

Encoding a text is dominated by its words, and most words recur. Texts are cut
where the vocabulary's own splitting rule always cuts (before a space that
follows a non-space), each distinct unit is encoded once per Python worker, and
a text's ids are gathered from the units' ids. The result equals encoding the
whole text with the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_UNIT_BORDER = re.compile(r"(?<=\S)(?= )")
_CLOSING_MARKS = ".,;:!?"
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 2_000_000
#: Units remembered per worker before the memory is emptied, about 200 bytes each.
REMEMBERED_UNITS = 800_000
#: How byte-level vocabularies split a text.
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The vocabulary file's content; ``folder`` defaults to TOKENIZER_DIR.

    Read where the job starts and sent to the tasks, so executors need no copy
    of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class _Numbers(dict):
    """Numbers units in the order in which they first appear and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, unit):
        self[unit] = number = len(self)
        self.new.append(unit)
        return number


def plain_encoding(vocabulary: dict[str, int], split: str, suffix: str = "") -> tiktoken.Encoding:
    """The same ids from the ``tiktoken`` library, which is several times as fast on short texts.

    Byte-level vocabularies write printable Latin-1 bytes as themselves and the
    others, in order, as the characters from 256 on. Where tokens that end a word
    carry a ``suffix``, a zero byte stands for it, behind the word too.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    byte = {chr(b if b in printable else next(others)): b for b in range(256)}
    ranks = {}
    for token, number in vocabulary.items():
        ends = bool(suffix) and token.endswith(suffix)
        core = token.removesuffix(suffix) if ends else token
        if all(c in byte for c in core) and not token.startswith("<|"):
            ranks[bytes(byte[c] for c in core) + b"\0" * ends] = number
    return tiktoken.Encoding("units", pat_str=split, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Encodes texts with a vocabulary in the ``tokenizers`` library's JSON form."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        rules = json.loads(vocabulary)
        self.size = 1 + max(max(rules["model"]["vocab"].values()), *(t["id"] for t in rules["added_tokens"]), 0)
        self._tokenizer = Tokenizer.from_str(vocabulary)
        # A byte-level rule leaves each space with the word behind it; the others given here drop white space.
        self._keeps_space = (rules.get("pre_tokenizer") or {}).get("type") == "ByteLevel"
        suffix = rules["model"].get("end_of_word_suffix") or ""
        self._plain = plain_encoding(rules["model"]["vocab"], _BYTE_LEVEL_SPLIT if self._keeps_space else r"(?s).+", suffix)
        self._forget()

    def _forget(self) -> None:
        self._marks = {"": []}
        self._numbers = _Numbers()
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _units(self, text: str) -> list:
        if not self._keeps_space:
            if text.isascii() and "<|" not in text:
                text = text.lower()
            return text.replace("\n", " ").split(" ")
        if _SPACE_AFTER_SPACE.search(text):
            first, *rest = _UNIT_BORDER.split(text)
            return [(first,), *(u[1:] for u in rest)]
        units: list = text.split(" ")
        units[0] = (units[0],)  # the only unit without a space before it
        return units

    def _ids_with_space(self, units: list) -> list:
        """Ids of units of a byte-level vocabulary; those that may name a special token go the slower way."""
        encode, slow = self._plain.encode_ordinary, self._tokenizer
        texts = [u[0] if isinstance(u, tuple) else " " + u for u in units]
        return [slow.encode(t, add_special_tokens=False).ids if "<|" in t else encode(t) for t in texts]

    def _ids_of_words(self, units: list) -> list:
        """Ids of units of a vocabulary of lower-case words; those that aren't a Latin word and closing marks go the slower way."""
        encode, ids, slow = self._plain.encode_ordinary, [], []
        for i, unit in enumerate(units):
            word = unit.rstrip(_CLOSING_MARKS)
            if word.isalpha() and (word.isascii() or max(word) < "\u0250" and "\u0130" not in word):
                marks = unit[len(word):]
                if marks not in self._marks:
                    self._marks[marks] = self._tokenizer.encode(marks, add_special_tokens=False).ids
                ids.append(encode(word.lower() + "\0") + self._marks[marks])
            else:
                slow.append(i)
                ids.append(None)
        for i, found in zip(slow, self._tokenizer.encode_batch_fast([units[i] for i in slow], add_special_tokens=False)):
            ids[i] = found.ids
        return ids

    def _learn(self, units: list) -> None:
        ids = self._ids_with_space(units) if self._keeps_space else self._ids_of_words(units)
        ends = self._ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        self._ends = np.concatenate([self._ends, ends])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; call with a bounded group of texts."""
        if len(self._numbers) > REMEMBERED_UNITS:
            self._forget()
        split = [self._units(t) for t in texts]
        n = sum(map(len, split))
        units = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(split)), np.int64, n)
        if self._numbers.new:
            self._learn(self._numbers.new)
            self._numbers.new = []
        starts, lengths = self._ends[units], self._ends[units + 1] - self._ends[units]
        upto = np.cumsum(lengths)
        ids = self._ids[np.repeat(starts - upto + lengths, lengths) + np.arange(upto[-1] if n else 0)]
        per_text = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        return np.split(ids, upto[per_text - 1][:-1])


_ENCODERS: dict[int, Encoder] = {}


def shared_encoder(vocabulary: str) -> Encoder:
    """This worker's encoder of the vocabulary; what it has learnt serves later tasks too."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(vocabulary)
    return _ENCODERS[key]


def text_groups(batches: Iterable[pa.RecordBatch], text_at: int = 1) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Arrow rows and their texts in groups of bounded size; null texts are empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(text_at).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= GROUP_CHARS or i == len(texts):
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
