"""Token ids of whole texts as raw little-endian unsigned 32-bit payloads."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: White space as Unicode defines it, without blank and line feed; Python's own ``\s`` also holds four control characters.
_RARE_SPACE = "\t\v\f\r\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_SPACE = f" \n{_RARE_SPACE}"
#: White space with the word after it. Pre-tokenizers join no text across the start of white space,
#: so these pieces can be encoded apart.
_UNITS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CUT = "\0"
_BLANKS = frozenset(" \n")
#: Marks that pre-tokenizers part from a letter before them, where white space or the end follows.
_MARKS = ".,;:!?#$%&*"
_LETTERS = frozenset(map(chr, (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x180))))
#: New words that are encoded as one text.
_WORDS_AT_ONCE = 100
END_ID = 0
_END = array("I", [END_ID]).tobytes()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_units(text: str) -> list[str]:
    """``text`` cut before each run of white space; joined, the units give it again."""
    if not any(c in text for c in _RARE_SPACE + _CUT):
        units = text.replace(" ", f"{_CUT} ").replace("\n", f"{_CUT}\n").split(_CUT)
        # A unit of white space alone tells of a longer run that was cut inside.
        if _BLANKS.isdisjoint(units):
            return units
    return _UNITS.findall(text)


class PayloadEncoder:
    """Encodes texts with a byte-pair tokenizer, remembering the ids of words it has met.

    Words repeat, so most of a text is looked up rather than encoded again, and new words
    are encoded many at a time. At ``most_words`` words the memory becomes the old one and a
    new one starts, into which words move when they are met again; the two bound what is held.
    """

    def __init__(self, path: str, most_words: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._most_words = most_words
        self._known: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        # Of the tokens of a word one alone has the suffix that ends words or, where there is none, the white space before it.
        vocab, self._suffix = self._tokenizer.get_vocab(), getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._edge = np.zeros(max(vocab.values(), default=0) + 1, bool)
        self._edge[[i for token, i in vocab.items() if (token.endswith(self._suffix) if self._suffix else token.startswith(("\u0120", "\u010a")))]] = True

    def _encode_apart(self, units: list[str]) -> None:
        for unit, found in zip(units, self._tokenizer.encode_batch_fast(units, add_special_tokens=False), strict=True):
            self._known[unit] = array("I", found.ids).tobytes()

    def _encode_words(self, words: list[str]) -> None:
        """Remember the ids of ``words``, each a blank or line feed and letters, from texts of many words, which cost half as much."""
        groups = [words[i : i + _WORDS_AT_ONCE] for i in range(0, len(words), _WORDS_AT_ONCE)]
        for group, found in zip(groups, self._tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            edges = np.flatnonzero(self._edge[ids])
            if len(edges) != len(group):  # Some letters become a letter and a mark, which stand apart.
                self._encode_apart(group)
                continue
            cuts = [0, *(4 * edges + 4).tolist()] if self._suffix else [*(4 * edges).tolist(), 4 * len(ids)]
            payload = ids.tobytes()
            self._known.update(zip(group, [payload[a:b] for a, b in pairwise(cuts)], strict=True))

    def _learn(self, units: set[str]) -> None:
        """Remember the ids of ``units``, from the old memory where it has them."""
        known, old = self._known, self._old
        known.update([(u, old[u]) for u in units if u in old])
        words, others = [], []
        for unit in units.difference(known):
            (words if unit[:1] in _BLANKS and unit[1:].isalpha() else others).append(unit)
        self._encode_words(words)
        self._encode_apart(others)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """For each text its ids (null: none) followed by the end id."""
        own = [split_units(t or "") for t in texts]
        if len(self._known) > self._most_words:
            self._old, self._known = self._known, {}
        known, old = self._known, self._old
        units = list(chain.from_iterable(own))
        ids = list(map(known.get, units))
        unknown = [i for i, found in enumerate(ids) if found is None]
        fresh = {units[i] for i in unknown}
        # A word is encoded once, whatever marks end it.
        marked = [(u, word, u[len(word) :]) for u in fresh if u[-1:] in _MARKS and u not in old and (word := u.rstrip(_MARKS))[-1:] in _LETTERS]
        fresh.difference_update([u for u, _, _ in marked])
        fresh.update([w for _, w, _ in marked], [m for _, _, m in marked])
        self._learn(fresh.difference(known))
        known.update([(u, known[word] + known[marks]) for u, word, marks in marked])
        for i in unknown:
            ids[i] = known[units[i]]
        ends = list(accumulate(map(len, own), initial=0))
        return [b"".join(ids[a:b]) + _END for a, b in pairwise(ends)]


@cache
def shared_encoder(path: str) -> PayloadEncoder:
    """The encoder that all tasks of one Python worker use in turn, so that later ones know the words of earlier ones."""
    return PayloadEncoder(path)


def texts_of(batch: pa.RecordBatch, column: str, size: int = 500) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Short slices of ``batch`` with their texts, so that few texts are held twice at once."""
    for start in range(0, batch.num_rows, size):
        part = batch.slice(start, size)
        yield part, part.column(column).to_pylist()
