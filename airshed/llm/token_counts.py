"""Exact token counts of texts under a SentencePiece BPE vocabulary.

Most words of a text are whole entries of the vocabulary.  Which entries encode
alone as one token is proved once, with the tokenizer itself; such words are
then counted by a look-up and only the others are merged piece by piece.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import in_parts, text_of

MARK = "▁"  # how the vocabulary writes a space
REMEMBERED = 1 << 20
LONGEST_REMEMBERED = 64
# Lengths tried for a piece of a long word, and the share of its room that is enough.
TRIES = 6
FULL = 0.95


class WordCounts(dict):
    """Tokens of a word that follows one space, by word.

    It starts with the words that are one token.  Counts of further words are
    remembered unless they are long, up to a limit at which they are forgotten and
    begun again.
    """

    def __init__(self, model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = [self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.vocab_size())]
        # A token that goes on beyond a space would tie neighbouring words together.
        self.separable = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in vocabulary) and self._is_plain()
        words = [p[1:] for p in vocabulary if p[:1] == MARK and p[1:] and MARK not in p[1:]]
        encoded = self.tokenizer.encode(words, num_threads=1)
        super().__init__((w, 1) for w, ids in zip(words, encoded, strict=True) if len(ids) == 1)
        # A single space at the end of a text has no word behind it.
        self[""] = len(self.tokenizer.encode("a ")) - len(self.tokenizer.encode("a"))
        self.whole = len(self)

    def _is_plain(self) -> bool:
        """Whether the tokenizer takes texts as they are, with one space put in front."""
        sample = " a  b\tc ﬁ \n"
        return self.tokenizer.normalize(sample) == MARK + sample.replace(" ", MARK)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        if not self.separable:
            return [len(ids) for ids in self.tokenizer.encode(texts, num_threads=1)]
        return [sum(sizes) for _, sizes in self._sized(texts)]

    def _sized(self, texts: list[str]) -> Iterator[tuple[list[str], list[int]]]:
        """The words of each text and their tokens."""
        # Some texts at a time, so that what they hold besides known words stays small.
        for part in in_parts(texts):
            split = [_words(text) for text in part]
            if len(self) > self.whole + REMEMBERED:
                for old in list(self)[self.whole :]:
                    del self[old]
            rest = [word for word in set().union(*split) if word not in self]
            self.update(zip(rest, map(len, self.tokenizer.encode(rest, num_threads=1)), strict=True))
            for words in split:
                yield words, list(map(self.__getitem__, words))
            # Texts without spaces are words too; kept, they would fill the memory.
            for word in rest:
                if len(word) > LONGEST_REMEMBERED:
                    del self[word]

    def cut(self, texts: list[str], longest: int) -> Iterator[list[tuple[int, int]]]:
        """Consecutive pieces of each text with at most ``longest`` tokens, as (characters, tokens).

        The tokens are those of the piece as a text of its own.  Pieces end
        after a space where they can; a longer word is cut inside.
        """
        if not self.separable:
            for text in texts:
                yield self._cut_word(text, longest)
            return
        # The space after a piece's last word stays with it and takes tokens too.
        room = longest - self[""]
        for words, sizes in self._sized(texts):
            ends = list(accumulate(sizes, initial=0))
            starts = list(accumulate((len(word) + 1 for word in words), initial=0))
            # The piece begins at character ``at``; ``before`` is what ``ends`` holds too much for it.
            pieces, i, at, before = [], 0, 0, 0
            while ends[-1] - before > longest:
                j = bisect_right(ends, before + room) - 1
                if j > i:
                    pieces.append((starts[j] - at, ends[j] - before + self[""]))
                    i, at, before = j, starts[j], ends[j]
                else:
                    *full, (_, left) = parts = self._cut_word(words[i], room)
                    pieces += full
                    at += sum(size for size, _ in parts[:-1])
                    before = ends[i + 1] - left
            pieces.append((max(starts[-1] - 1, 0) - at, ends[-1] - before))
            yield pieces

    def _cut_word(self, text: str, longest: int) -> list[tuple[int, int]]:
        """Pieces of a text that is not cut at its spaces, found by trying lengths."""
        pieces, at, total = [], 0, self._tokens(text)
        if total <= longest:
            return [(len(text), total)]
        guess = max(1, len(text) * longest // total)
        while True:
            # The longest piece known to fit, and the shortest known not to.
            fits, over = (0, 0), len(text) - at + 1
            size = min(guess, over - 1)
            for _ in range(TRIES):
                tokens = self._tokens(text[at : at + size])
                if tokens <= longest:
                    fits = (size, tokens)
                    if size == over - 1 or tokens >= FULL * longest:
                        break
                else:
                    over = size
                size = min(max(size * longest // max(tokens, 1), fits[0] + 1), over - 1)
            while not fits[0]:
                size = max(1, size // 2)
                tokens = self._tokens(text[at : at + size])
                if tokens > longest and size == 1:
                    raise ValueError(f"one character takes more than {longest} tokens")
                fits = (size, tokens) if tokens <= longest else fits
            size, tokens = fits
            if at + size < len(text):
                # Other white space than spaces does not part words for the tokenizer, but for readers.
                end = max(text.rfind(c, at + size // 2, at + size) for c in "\n\r\t\v\f ") + 1
                if end and (shorter := self._tokens(text[at:end])) <= longest:
                    size, tokens = end - at, shorter
            pieces.append((size, tokens))
            at, guess = at + size, size
            if at >= len(text):
                return pieces

    def _tokens(self, text: str) -> int:
        """Tokens of a text that is not worth remembering."""
        return len(self.tokenizer.encode(text, num_threads=1))


def _words(text: str) -> list[str]:
    """What follows each space that follows no other one; more spaces in a row belong to the word after them."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    words = text.split(" ")
    return re.findall(" ( *[^ ]*)", " " + text) if "" in words else words


@lru_cache(maxsize=2)
def _word_counts(model: bytes) -> WordCounts:
    return WordCounts(model)


def default_model(name: str = "piece_bpe_32k.model") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(model_path: str) -> bytes:
    with open(model_path, "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, as the tokenizer itself gives it.

    No begin or end tokens are added; strings that look like special tokens
    are ordinary text.  Null and empty texts have 0 tokens.  Every row stays,
    repeated ones too; a column already named ``into`` is replaced.  The
    vocabulary file is read here and sent along, so executors need no copy.
    """
    model = _read(model_path)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _word_counts(model)
        for texts in batches:
            yield pd.Series(counts.count(list(texts)), dtype="int64")

    return docs.withColumn(into, counted(text_of(text_col)))


def cut_by_tokens(text: Column, model_path: str, longest: int) -> Column:
    """Consecutive pieces of at most ``longest`` tokens, as arrays ``starts``, ``sizes`` (characters) and ``tokens``.

    A piece's tokens are those that :func:`count_tokens` gives for it.
    """
    model = _read(model_path)

    @F.pandas_udf("starts array<int>, sizes array<int>, tokens array<int>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = _word_counts(model)
        for texts in batches:
            rows = []
            for found in counts.cut(list(texts), longest):
                sizes, tokens = map(list, zip(*found, strict=True))
                rows.append((list(accumulate(sizes[:-1], initial=0)), sizes, tokens))
            yield pd.DataFrame(rows, columns=["starts", "sizes", "tokens"])

    return pieces(text)
