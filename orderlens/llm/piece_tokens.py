"""SentencePiece encoding and decoding with merges done for all words of a batch at once.

Texts are cut into words, each with the spaces before it, and every distinct word is encoded
once.  The characters of all new words lie in one flat array.  In each round every word finds
the best rank among its neighbouring pairs, and all words merge their leftmost pairs of that
rank at the same time; words without a pair left are taken out, until none remains.

Merging several pairs of a word in one round gives what merging them one by one gives unless
a merge opens a pair of equal or better rank.  Such merges are known from the vocabulary, and a
word that meets one merges only its leftmost pair in that round.

Made for BPE models with byte fallback whose normalisation only marks spaces.  Defined results:
null and empty texts have no ids, and no ids decode to an empty text; only the named column is
read, and the other columns keep their names and values.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
CACHED_WORDS = 500_000
# Characters of new words, and bytes of text, that are worked on at a time.
CHUNK = 1 << 20
_NEVER = np.iinfo(np.int32).max
_CODE_POINTS = 0x110000


class PieceVocabulary:
    """Tables of a model's pieces.  A symbol is a piece's id, or, for a character that is no
    piece, the number of pieces plus its code point."""

    def __init__(self, model: bytes) -> None:
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        if reader.normalize("  Ａ ﬁ\t ") != f"{SPACE * 3}Ａ{SPACE}ﬁ\t{SPACE}":
            raise ValueError("the model changes more than spaces before it encodes")
        self.size = reader.vocab_size()
        byte_ids = [i for i in range(self.size) if reader.is_byte(i)]
        if len(byte_ids) != 256 or any(reader.is_unused(i) for i in range(self.size)):
            raise ValueError("the model has no byte fallback, or pieces out of use")
        pieces = {reader.id_to_piece(i): i for i in range(self.size)
                  if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i))}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("the model has pieces that span words")
        self.byte_ids = np.array(sorted(byte_ids, key=reader.id_to_piece), dtype=np.int32)

        self.symbols = np.arange(self.size, self.size + _CODE_POINTS, dtype=np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self._read_merges(pieces, {piece: reader.get_score(i) for piece, i in pieces.items()})
        self._read_spaces(pieces, reader)

        # What each id stands for, as bytes one after the other.
        texts = [b"" if reader.is_control(i) else " ⁇ ".encode() if reader.is_unknown(i)
                 else reader.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.size)]
        for value, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([value])
        self.text_bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.text_lengths = np.array([len(text) for text in texts], dtype=np.int64)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.opens_with_space = np.array([reader.id_to_piece(i).startswith(SPACE) for i in range(self.size)])

    def _read_merges(self, pieces: dict[str, int], scores: dict[str, float]) -> None:
        """All pairs of symbols that make a piece, sorted, with the piece and its rank."""
        rank = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        merges = []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = (int(self.symbols[ord(part)]) if len(part) == 1 else pieces.get(part)
                               for part in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    merges.append((self._pair(left, right), i, rank[scores[piece]], left, right))
        merges.sort()
        self.pairs, self.merged, self.ranks, left, right = np.array(merges, dtype=np.int64).T.copy()
        self.neighbours = np.unique([ord(a) * _CODE_POINTS + ord(b) for piece in pieces for a, b in pairwise(piece)])
        # Pieces that may form a pair of equal or better rank as soon as they are made.
        own_rank = np.full(self.size + _CODE_POINTS, -1)
        own_rank[self.merged] = self.ranks
        self.opens_better = np.zeros(self.size, dtype=bool)
        for part in (left, right):
            self.opens_better[part[(own_rank[part] >= self.ranks)]] = True

    def _read_spaces(self, pieces: dict[str, int], reader: sentencepiece.SentencePieceProcessor) -> None:
        """The pattern of words.  Where pieces of spaces are all merged last, from the left, and
        make up the longest of them, a longer run of spaces falls into such pieces and is cut there."""
        runs = [len(piece) for piece in pieces if set(piece) == {SPACE} and len(piece) > 1]
        last = min(map(reader.get_score, pieces.values()))
        alike = runs and all(reader.get_score(pieces[SPACE * length]) == last for length in runs)
        longest = max(runs) if alike and len(self.merge_words([SPACE * max(runs)])[0]) == 1 else ""
        apart = "" if any("\n" in piece for piece in pieces) else "\n"
        self.words = f" {{0,{longest}}}[^ {apart}]+| {{1,{longest}}}" + (f"|{apart}+" if apart else "")

    def _pair(self, left: int, right: int) -> int:
        return left * (self.size + _CODE_POINTS) + right

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols."""
        pairs = self._pair(left.astype(np.int64), right)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        found = self.pairs[at] == pairs
        return np.where(found, self.ranks[at], _NEVER), self.merged[at]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        lengths = np.array([len(word) for word in words])
        symbols = self.symbols[characters]
        # Characters that are neighbours in no piece part a word for good.
        parted = ~np.isin(characters[:-1] * _CODE_POINTS + characters[1:], self.neighbours)
        parted[np.cumsum(lengths)[:-1] - 1] = True
        word = np.concatenate([[0], np.cumsum(parted)])
        origin = np.repeat(np.arange(len(words)), lengths)[np.flatnonzero(np.diff(word, prepend=-1))]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        # The rank of each symbol with its right neighbour, and what they make.
        rank, merged = self._look_up(symbols, np.append(symbols[1:], 0))
        rank[np.flatnonzero(np.diff(word, append=-1))] = _NEVER
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            best = np.repeat(best, np.diff(starts, append=len(word)))
            active = best < _NEVER
            if not active.all():
                done.append((word[~active], symbols[~active]))
                symbols, word, rank, merged, best = (a[active] for a in (symbols, word, rank, merged, best))
            at = np.flatnonzero(rank == best)
            # Of pairs that overlap, the first, third, ... are merged.
            opens = np.diff(at, prepend=-2) > 1
            at = at[(at - np.maximum.accumulate(np.where(opens, at, 0))) % 2 == 0]
            careful = np.zeros(len(origin), dtype=bool)
            careful[word[at[self.opens_better[merged[at]]]]] = True
            at = at[~careful[word[at]] | (np.diff(word[at], prepend=-1) != 0)]
            symbols[at] = merged[at]
            keep = np.ones(len(word), dtype=bool)
            keep[at + 1] = False
            symbols, word, rank, merged = (a[keep] for a in (symbols, word, rank, merged))
            at -= np.arange(len(at))
            changed = np.zeros(len(word) + 1, dtype=bool)
            changed[at] = changed[at - 1] = True  # a pair before the first symbol falls on the spare last place
            renewed = np.flatnonzero(changed[:-2])
            rank[renewed], merged[renewed] = self._look_up(symbols[renewed], symbols[renewed + 1])
            rank[np.flatnonzero(np.diff(word, append=-1))] = _NEVER
        word, symbols = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(origin[word[order]], symbols[order], len(words))

    def _with_bytes(self, word: np.ndarray, symbols: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
        lengths = np.ones(len(symbols), dtype=np.int64)
        bare = np.flatnonzero(symbols >= self.size)
        text = (symbols[bare] - self.size).astype("<u4").tobytes().decode("utf-32-le")
        lengths[bare] = [len(c.encode()) for c in text]
        ids = np.repeat(symbols, lengths)
        ids[np.repeat(symbols >= self.size, lengths)] = self.byte_ids[np.frombuffer(text.encode(), dtype=np.uint8)]
        return ids.astype(np.int32), np.bincount(word, weights=lengths, minlength=words).astype(np.int64)


class PieceTokenizer:
    """Encodes and decodes texts, and remembers the words that it has encoded."""

    def __init__(self, vocabulary: PieceVocabulary, known: dict[str, bytes]) -> None:
        self.vocabulary, self.known = vocabulary, known
        self.find_words = re.compile(vocabulary.words).findall

    def _learn(self, words: list[str]) -> None:
        start = 0
        while start < len(words):
            end, size = start, 0
            while end < len(words) and size < CHUNK:
                size, end = size + len(words[end]), end + 1
            ids, counts = self.vocabulary.merge_words([word.replace(" ", SPACE) for word in words[start:end]])
            data, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            self.known.update(zip(words[start:end], (data[a:b] for a, b in zip([0, *ends], ends))))
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        parts = [self.find_words(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        self._learn(list(set().union(*parts).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of ids in a row, of which each text has ``counts``."""
        tables = self.vocabulary
        lengths = tables.text_lengths[ids]
        ends = np.cumsum(lengths)
        data = tables.text_bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(tables.text_starts[ids] - ends + lengths, lengths)]
        data, ends = data.tobytes(), np.concatenate([[0], ends])
        last = np.cumsum(counts)
        starts, stops = ends[last - counts], ends[last]
        # The space that encoding puts before a text goes again: one at the start of its first piece with a text.
        opening = np.searchsorted(ends, starts, side="right") - 1
        starts = starts + [a < b and bool(tables.opens_with_space[ids[i]]) for a, b, i in zip(starts, stops, opening)]
        return [data[a:b].decode("utf-8", "each-byte") for a, b in zip(starts.tolist(), stops.tolist())]


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Rows of about ``CHUNK`` bytes in that column, one row at least."""
    rows = max(1, batch.num_rows * CHUNK // max(1, batch.column(column).nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _add_column(df: DataFrame, model: bytes, column: str, name: str, kind: DataType,
                work: Callable[[PieceTokenizer, pa.Array], pa.Array]) -> DataFrame:
    """``df`` with ``name`` added, which ``work`` makes of ``column``."""
    if name in df.columns:
        raise ValueError(f"there is a column {name} already")
    # The words that a worker has seen stay with its copy, for its next tasks.
    shared, at = df.sparkSession.sparkContext.broadcast((PieceVocabulary(model), {})), df.columns.index(column)
    schema = StructType([*df.schema.fields, StructField(name, kind)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs.register_error("each-byte", lambda error: ("\ufffd", error.start + 1))
        tokenizer = PieceTokenizer(*shared.value)
        for batch in batches:
            for part in _slices(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns, work(tokenizer, part.column(at))], names=names)

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text`` in a new column.  ``model`` is the content of a model file."""
    def work(tokenizer: PieceTokenizer, texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))

    return _add_column(docs, model, text, ids, ArrayType(IntegerType()), work)


def decode(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``ids`` stand for in a new column."""
    def work(tokenizer: PieceTokenizer, rows: pa.Array) -> pa.Array:
        counts = rows.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return pa.array(tokenizer.decode(rows.flatten().to_numpy(), counts), pa.string())

    return _add_column(docs, model, ids, text, StringType(), work)
