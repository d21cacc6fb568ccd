"""Token ids of texts under a BPE vocabulary, and texts of token ids.

A text of ordinary length is encoded word by word, words being remembered.  A
long text is cut into parts that all tasks encode at once.  Parts end at white
space where they can.  Text that the tokenizer does not split for longer than a
part is cut anywhere, and the parts are put together again as a tree: two
neighbours at a time, a growing window around their join is encoded anew until
its first token agrees with the left side and its last with the right side.
Merges never cross a border between tokens that both encodings share, so the
joined tokens are those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from airshed.llm.common import SPACE, free_name, in_parts, staged, text_of

# Characters of a text, or symbols of an unsplit word, that one part holds.
PART = 1 << 16
# Neighbours joined by one task before the joined tokens are dealt out again.
JOINED = 16
# Words up to this length are remembered, so many of them at a time.
SHORT, REMEMBERED = 64, 1 << 18
# Characters, or tokens, that a task works on at once.
AT_ONCE = 1 << 19

# Most words: letters that no neighbour changes, and marks behind them.
_LETTERS, _MARKS = string.ascii_letters + "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)])), ".,;:!?"
_SIMPLE = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")
_WORD = re.compile(rf"[^{SPACE}]+")
_GAP = re.compile(rf"[{SPACE}]")
_PARTS = "row long, word int, part int, kind string, text string"
_TOKENS = "row long, word int, part int, joins boolean, ids array<int>"


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    # A task has one core; threads of the library's own would take those of other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(spec)


class Encoder:
    """One vocabulary file's tokenizer, with what it gave for the words seen last."""

    def __init__(self, spec: str):
        self.tokenizer = _tokenizer(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        self.specials = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        plain = not any(t["lstrip"] or t["rstrip"] or t["normalized"] or t["single_word"] for t in parts["added_tokens"])
        # White space only parts words here; vocabularies that keep it in their tokens encode whole texts.
        probe = "a b\n c \t1"
        self.separable = plain and self._plain([probe])[0] == sum(self._plain(["a", "b", "c", "1"]), [])
        self.separable &= parts["model"]["type"] == "BPE" and not parts["model"].get("continuing_subword_prefix")
        self.spelling = self._spelling()
        # Ids as the bytes of 32-bit integers.
        self.known: dict[str, bytes] = {}

    def _spelling(self) -> dict[int, str] | None:
        """How the tokenizer spells letters and marks, if it leaves a simple word's letters and its marks together."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def spell(text: str) -> list[str]:
            return [piece for piece, _ in split.pre_tokenize_str(normal.normalize_str(text) if normal else text)]

        if not self.separable or split is None:
            return None
        spelt = {ord(c): "".join(spell(c)) for c in _LETTERS + _MARKS}
        return spelt if spell(_LETTERS + _MARKS) == [_LETTERS.translate(spelt), _MARKS.translate(spelt)] else None

    def _word_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each word, simple ones without all that other text needs."""
        other, tokenize = [], self.tokenizer.model.tokenize
        for word in words:
            if self.spelling and (parts := _SIMPLE.fullmatch(word)):
                letters, marks = parts.groups()
                ids = [t.id for t in tokenize(letters.translate(self.spelling))]
                if marks:
                    ids += [t.id for t in tokenize(marks.translate(self.spelling))]
                yield word, array("i", ids).tobytes()
            else:
                other.append(word)
        for word, ids in zip(other, self._plain(other), strict=True):
            yield word, array("i", ids).tobytes()

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @cached_property
    def inner(self) -> models.BPE:
        """The same merges where no symbol carries the mark of a word's end."""
        model = json.loads(self.tokenizer.to_str())["model"]
        return models.BPE(vocab=model["vocab"], merges=[tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text."""
        if not self.separable:
            return [np.array(ids, np.int32) for ids in self._plain(texts)]
        split = [_WORD.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [word for word in set().union(*split) if word not in self.known]
        self.known.update(self._word_ids(new))
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word in new:
            if len(word) > SHORT:
                del self.known[word]
        return found

    def tokens(self, symbols: str, last: bool) -> list[int]:
        """Ids for symbols of one unsplit word, ``last`` if they end it."""
        return [t.id for t in (self.tokenizer.model if last else self.inner).tokenize(symbols)]

    def cut(self, text: str, size: int) -> Iterator[tuple[int, int, str, str]]:
        """Parts of a text as (word, part, kind, text).

        Kind ``text`` is plain text.  ``words`` are words as the tokenizer splits
        and spells them, parted by spaces.  ``inner`` and ``last`` are pieces of
        one such word that is longer than ``size``; all pieces have its number.
        """
        at = word = 0
        while at < len(text):
            end = at + size
            if end < len(text):
                gap = max(text.rfind(c, at, end) for c in " \n\t\r\v\f")
                if gap < at:
                    stop = found.start() if (found := _GAP.search(text, end)) else len(text)
                    for parts in self._cut_run(text[at:stop], size):
                        yield from ((word, i, *part) for i, part in enumerate(parts))
                        word += 1
                    at = stop
                    continue
                end = gap + 1
            yield word, 0, "text", text[at:end]
            at, word = end, word + 1

    def _cut_run(self, run: str, size: int) -> Iterator[list[tuple[str, str]]]:
        """Parts of text without white space; those in one list belong to one word."""
        specials = "|".join(map(re.escape, self.specials))
        for text in re.split(f"({specials})", run) if specials else [run]:
            if text in self.specials:
                yield [("text", text)]
                continue
            normal = self.tokenizer.normalizer
            spelt = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(text) if normal else text)
            short, held = [], 0
            for word, _ in spelt:
                if len(word) > size or held > size:
                    if short:
                        yield [("words", " ".join(short))]
                    short, held = [], 0
                if len(word) > size:
                    starts = range(0, len(word), size)
                    yield [("last" if i + size >= len(word) else "inner", word[i : i + size]) for i in starts]
                else:
                    short.append(word)
                    held += len(word)
            if short:
                yield [("words", " ".join(short))]

    def join(self, left: tuple[list[int], bool], right: tuple[list[int], bool]) -> tuple[list[int], bool]:
        """Tokens of two neighbouring pieces of one word put together; each side also says if it ends the word."""
        (a, _), (b, last) = left, right
        name = self.tokenizer.model.id_to_token
        mark = self.tokenizer.model.end_of_word_suffix or ""
        reach = 4
        while True:
            i, j = max(len(a) - reach, 0), min(reach, len(b))
            ends = last and j == len(b)
            symbols = "".join(map(name, a[i:] + b[:j]))
            again = self.tokens(symbols.removesuffix(mark) if ends else symbols, ends)
            if (i == 0 or again[0] == a[i]) and (j == len(b) or again[-1] == b[j - 1]):
                return a[:i] + again + b[j:], last
            reach *= 2


@lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


def default_vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _cut(spec: str, size: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"], strict=True):
                for word, part, kind, piece in _encoder(spec).cut(text, size):
                    yield pd.DataFrame([(row, word, part, kind, piece)], columns=["row", "word", "part", "kind", "text"])

    return cut


def _encode_parts(spec: str):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(spec)
        for batch in batches:
            ids = []
            for kind, text in zip(batch["kind"], batch["text"], strict=True):
                if kind == "text":
                    ids += encoder.encode([text])
                elif kind == "words":
                    ids.append([i for word in text.split(" ") for i in encoder.tokens(word, True)])
                else:
                    ids.append(encoder.tokens(text, kind == "last"))
            yield batch[["row", "word", "part"]].assign(joins=batch["kind"].isin(["inner", "last"]), ids=ids)

    return encode


def _join_neighbours(spec: str):
    def join(group: pd.DataFrame) -> pd.DataFrame:
        """Up to ``JOINED`` neighbours, two and two until one is left."""
        encoder, group = _encoder(spec), group.sort_values("part")
        pieces = [(list(ids), last) for ids, last in zip(group["ids"], group["last"], strict=True)]
        while len(pieces) > 1:
            pairs = [encoder.join(*pieces[i : i + 2]) for i in range(0, len(pieces) - 1, 2)]
            pieces = pairs + pieces[2 * len(pairs) :]
        first = group.iloc[0]
        row = (first["row"], first["word"], first["part"] // JOINED, pieces[0][1], pieces[0][0])
        return pd.DataFrame([row], columns=["row", "word", "part", "last", "ids"])

    return join


def _encode_long(texts: DataFrame, spec: str, size: int) -> DataFrame:
    """``row, ids`` of texts given as ``row, text``, all tasks encoding parts of them."""
    parts = texts.mapInPandas(_cut(spec, size), _PARTS)
    # Parts of one text lie in one task until they are dealt out.
    parts = parts.repartition("row", "word", "part")
    tokens = staged(parts.mapInPandas(_encode_parts(spec), _TOKENS), "tokens")
    whole, open_ = tokens.where("not joins").select("row", "word", "ids"), tokens.where("joins")
    most = open_.agg(F.max("part")).first()[0]
    if most is not None:
        ends = open_.groupBy("row", "word").agg(F.max("part").alias("end"))
        pieces = open_.join(ends, ["row", "word"]).select("row", "word", "part", (F.col("part") == F.col("end")).alias("last"), "ids")
        while most > 0:
            near = pieces.groupBy("row", "word", F.floor(F.col("part") / JOINED).alias("near"))
            pieces = staged(near.applyInPandas(_join_neighbours(spec), pieces.schema), "tokens")
            most //= JOINED
        whole = whole.unionByName(pieces.select("row", "word", "ids"))
    in_order = F.sort_array(F.collect_list(F.struct("word", "ids")))
    return whole.groupBy("row").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))


def _texts_of(spec: str, tokens: list[np.ndarray]) -> list[str]:
    return _tokenizer(spec).decode_batch(list(map(np.ndarray.tolist, tokens)), skip_special_tokens=False)


def encode(
    docs: DataFrame,
    vocabulary: str | None = None,
    text_col: str = "text",
    into: str = "ids",
    decoded_into: str | None = None,
    part: int = PART,
) -> DataFrame:
    """Add the token ids of each whole text, as the tokenizers library gives them for a ``.json`` vocabulary.

    With ``decoded_into`` the text that :func:`decode` gives for these ids is
    added too, in the same pass.  No begin or end tokens are added; special
    tokens written out in a text are recognised, as is the library's default.
    Truncation and padding of the vocabulary file are not applied.  Null and
    empty texts, and texts of white space alone, get an empty array.  Texts
    longer than ``part`` characters are encoded in parts by all tasks; the
    result does not depend on ``part``.  Every row stays, repeated ones too,
    and an empty table stays empty.  Columns already named ``into`` or
    ``decoded_into`` are replaced.
    """
    spec = _read(vocabulary or default_vocabulary())

    @F.pandas_udf("ids array<int>, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in in_parts(list(batch), AT_ONCE):
                ids = _encoder(spec).encode(texts)
                yield pd.DataFrame({"ids": ids, "decoded": _texts_of(spec, ids) if decoded_into else None})

    docs = docs.drop(into, *([decoded_into] if decoded_into else []))
    found = free_name(docs, f"{into}_and_{decoded_into}")
    added = {into: F.col(found)["ids"]} | ({decoded_into: F.col(found)["decoded"]} if decoded_into else {})
    # Texts of vocabularies that keep white space are not cut.
    is_long = (F.length(text_of(text_col)) > part) & F.lit(_encoder(spec).separable)
    short = docs.where(~is_long).withColumn(found, coded(text_of(text_col))).withColumns(added).drop(found)
    if not _encoder(spec).separable:
        return short
    # The number of a row must stay the same in both uses of the long texts.
    row = free_name(short, "row")
    long = staged(docs.where(is_long).withColumn(row, F.monotonically_increasing_id()), "long_texts")
    tokens = _encode_long(long.select(F.col(row).alias("row"), text_of(text_col).alias("text")), spec, part)
    long = long.join(tokens.select(F.col("row").alias(row), F.col("ids").alias(into)), row)
    if decoded_into:
        long = decode(long, vocabulary, into, decoded_into)
    return short.unionByName(long.drop(row))


def decode(tokens: DataFrame, vocabulary: str | None = None, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that the tokenizers library gives for each array of token ids, special tokens included.

    A null or empty array gives an empty text; null ids in an array are passed over.
    """
    spec = _read(vocabulary or default_vocabulary())

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for part in in_parts(list(batch), AT_ONCE):
                yield pd.Series(_texts_of(spec, part), dtype=object)

    return tokens.withColumn(into, text(F.coalesce(F.array_compact(ids_col), F.array().cast("array<int>"))))
