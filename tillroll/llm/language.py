"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary. A
text can be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them, so that no single segmentation decides. Pieces don't
cross white space, hence a text's probability is the product of its words'.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import texts_of

UNDETERMINED = "und"
_MARK = "▁"
#: Added to every piece's count.
SMOOTHING = 0.5
#: Probability of a character that the vocabulary lacks, the same in every language.
UNKNOWN = 1e-7
#: Characters after which probabilities are scaled anew, so that they never vanish.
_RESCALE = 8
#: Words scored side by side.
_BLOCK = 4096
_MOST_WORDS = 400_000


@dataclass
class LanguageModel:
    """``chances[i, j]`` is the probability of piece ``i`` in ``languages[j]``."""

    languages: list[str]
    chances: np.ndarray
    vocabulary: str


def _pieces(vocabulary: str) -> list[str]:
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


def _count_pieces(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    words: dict[str, Counter] = {}
    counts: dict[str, np.ndarray] = {}

    def flush() -> None:
        for lang, found in words.items():
            own = counts.setdefault(lang, np.zeros(model.get_piece_size(), "i8"))
            ids = model.encode(list(found), num_threads=1)
            times = np.repeat(np.fromiter(found.values(), "i8"), [len(x) for x in ids])
            np.add.at(own, np.fromiter((i for x in ids for i in x), "i8"), times)
        words.clear()

    for batch in batches:
        for part, texts in texts_of(batch, "text"):
            for text, lang in zip(texts, part.column("lang").to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(text.split())
            if sum(map(len, words.values())) > _MOST_WORDS:
                flush()
    flush()
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "piece": pa.array(used.astype("i4")), "n": pa.array(own[used])})


def fit_languages(labelled: DataFrame, vocabulary: str) -> LanguageModel:
    """Piece probabilities of every language in ``labelled`` (text, lang), from all of its rows.

    Rows with a null in either column teach nothing. The driver receives at most one
    count for each piece and language.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counted = rows.mapInArrow(lambda batches: _count_pieces(batches, vocabulary), "lang string, piece int, n long")
    found = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((len(_pieces(vocabulary)), len(languages)), SMOOTHING)
    place = {lang: i for i, lang in enumerate(languages)}
    np.add.at(counts, (found["piece"].to_numpy("i8"), found["lang"].map(place).to_numpy("i8")), found["n"].to_numpy(float))
    return LanguageModel(languages, counts / counts.sum(axis=0), vocabulary)


def _hash(codes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """``before``, hashes of strings, each extended by one character code."""
    return (before ^ codes) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)


class _Scorer:
    """Log probabilities of words in every language, remembered while memory allows."""

    def __init__(self, model: LanguageModel):
        pieces = _pieces(model.vocabulary)
        self._longest = max(map(len, pieces))
        hashes = np.zeros(len(pieces), "u8")
        for i, piece in enumerate(pieces):
            for c in piece:
                hashes[i : i + 1] = _hash(np.uint64(ord(c)), hashes[i : i + 1])
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        # Most strings are no piece, and this table tells so for nearly all of them.
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self._hashes >> np.uint64(44)] = True
        # The last row stands for a character that is no piece.
        self._chances = np.vstack([model.chances[order], np.full((1, len(model.languages)), UNKNOWN)])
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(model.languages)))

    def _forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each of ``words``, longest first, over all segmentations.

        All words advance by one character at a time. A word keeps, for each of the last
        starts that a piece may have, the hash of the text since and the probability of
        the text before.
        """
        lengths = np.array([len(w) for w in words])
        first = np.cumsum(lengths) - lengths
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "u4").astype("u8")
        since = np.zeros((len(words), self._longest), "u8")
        before = np.zeros((len(words), self._longest, self._chances.shape[1]))
        now, logs = np.ones((len(words), self._chances.shape[1])), np.zeros((len(words), self._chances.shape[1]))
        for at in range(lengths[0]):
            going = int(np.searchsorted(-lengths, -at))
            logs[going : len(now)] += np.log(now[going:])
            now = now[:going]
            if at and at % _RESCALE == 0:
                logs[:going] += np.log(now)
                before[:going] /= now[:, None]
                now = np.ones_like(now)
            slot = at % self._longest
            since[:going, slot], before[:going, slot] = 0, now
            hashes = _hash(codes[first[:going] + at][:, None], since[:going, : at + 1])
            since[:going, : at + 1] = hashes
            likely = self._maybe[hashes >> np.uint64(44)]
            likely[:, slot] = True
            word, start = np.nonzero(likely)
            found = hashes[word, start]
            piece = np.minimum(np.searchsorted(self._hashes, found), len(self._hashes) - 1)
            real, single = self._hashes[piece] == found, start == slot
            piece[~real] = len(self._hashes)
            used = real | single
            word, start, piece = word[used], start[used], piece[used]
            now = np.add.reduceat(before[word, start] * self._chances[piece], np.flatnonzero(np.diff(word, prepend=-1)), axis=0)
        logs[: len(now)] += np.log(now)
        return logs

    def _learn(self, words: list[str]) -> None:
        words = sorted((_MARK + w for w in words), key=len, reverse=True)
        scores = [self._forward(words[i : i + _BLOCK]) for i in range(0, len(words), _BLOCK)]
        self._rows.update(zip((w[1:] for w in words), range(len(self._rows), len(self._rows) + len(words)), strict=True))
        self._scores = np.concatenate([self._scores, *scores])

    def score(self, texts: list[str]) -> np.ndarray:
        """Log probability of each text in every language."""
        words = [t.split() for t in texts]
        if len(self._rows) > _MOST_WORDS:
            self._rows, self._scores = {}, self._scores[:0]
        self._learn([w for w in set(chain.from_iterable(words)) if w not in self._rows])
        place = self._rows.__getitem__
        return np.array([self._scores[np.fromiter(map(place, own), "i8", len(own))].sum(axis=0) for own in words])


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    scorer = _Scorer(model)
    for batch in batches:
        for part, texts in texts_of(batch, "_text", 2000):
            logs = scorer.score([t or "" for t in texts])
            best = logs.argmax(axis=1)
            share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            known = [bool(t) and any(map(str.isalpha, t)) for t in texts]
            columns = [part.column(i) for i, name in enumerate(part.schema.names) if name != "_text"]
            names = [name for name in part.schema.names if name != "_text"]
            lang = pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, lang, pa.array(np.where(known, share, 0.0))], [*names, "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The likeliest language of every whole text, and its probability among the model's languages.

    A text that is null or has no letter, and any text under a model without
    languages, is ``und`` with score 0. Equal likelihoods go to the first language in
    order. Returns the columns ``keep`` of ``docs``, lang_pred and score.
    """
    rows = docs.select(*keep, F.col("text").alias("_text"))
    if not model.languages:
        return rows.drop("_text").withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = rows.drop("_text").withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(lambda batches: _identify(batches, shared.value), schema)
