"""Packing tokenised documents into training sequences of one length.

Every partition keeps a fixed number of sequences open.  A document's tokens
go where they leave the least room.  When they fit nowhere, the fullest
sequence is filled up with their first part and given out.  What is still
open at the end of a partition is merged with that of neighbouring ones."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from threading import Lock, Timer
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import release_memory, stored

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Documents tokenised at a time, and partitions whose leftovers are merged together.
BATCH, MERGED = 1024, 16


def _is_latin(text: str) -> bool:
    try:
        return bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class WordTokens:
    """Token ids of texts, looked up word by word.

    For tokenizers that drop white space, and join neither what it separates
    nor letters with the punctuation after them: a text's ids are then those
    of its words.  Each different word is tokenised once."""

    #: Words whose ids are kept for the next texts, and new ones tokenised in one call.
    REMEMBERED, JOINED = 800_000, 500
    #: Seconds after a task for which the next one can take the words over.
    IDLE = 5
    PUNCTUATION = ".,;:!?%&$#*"

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.plain = self._without_rules(tokenizer)
        suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.used, self.later = Lock(), None
        self.forget()

    @staticmethod
    def _without_rules(tokenizer):
        """For lower-case words of Latin-1 letters, on which the usual rules for
        normalising and splitting have no effect but take much of the time, a
        tokenizer with the same vocabulary that skips them.  None where
        ``tokenizer`` has other rules."""
        parts = json.loads(tokenizer.to_str())
        normalizers, splitters = ((parts[x] or {}).get(y, []) for x, y in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
        blanks = [x["pattern"] for x in normalizers if x["type"] == "Replace"]
        usual = sorted(x["type"] for x in normalizers) == ["Lowercase", "NFC", "Replace"] and blanks == [{"Regex": r"\s+"}]
        if not usual or [x["type"] for x in splitters] != ["Split", "ByteLevel"] or r"[\p{L}]+" not in splitters[0]["pattern"].get("Regex", ""):
            return None
        splitters = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, splitters[1]]}
        return type(tokenizer).from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": splitters, "added_tokens": []}))

    def keep(self) -> None:
        """A task begins: the words stay."""
        if self.later:
            self.later.cancel()

    def leave(self) -> None:
        """A task ends: without another one soon, the words' memory goes back."""
        self.later = Timer(self.IDLE, self._clear)
        self.later.daemon = True
        self.later.start()

    def _clear(self) -> None:
        with self.used:
            self.forget()
        release_memory()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words``, one after another, and their number by word."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for x in found for i in x], "<u4"), np.array([len(x) for x in found], np.int64)

    def _joined(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As :meth:`_each`, for words of letters: many are tokenised as one
        text and told apart by the tokens that end a word."""
        for part in (words[i : i + self.JOINED] for i in range(0, len(words), self.JOINED)):
            text, tokenizer = " ".join(part), self.tokenizer
            if self.plain and _is_latin(text):
                text, tokenizer = text.lower(), self.plain
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            last = np.flatnonzero(self.ends_word[ids])
            # Rare letters are normalised to more than one word.
            yield (ids, np.diff(last, prepend=-1)) if len(last) == len(part) else self._each(part)

    def _tokenised(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, n_parts = [], []
        for word in words:
            core = word.rstrip(self.PUNCTUATION)
            # Some letters are normalised to a letter and a mark, which punctuation joins.
            split = core != word and core[-1:].isalpha() and normalize("NFC", core[-1:].lower())[-1:].isalpha()
            parts += (core, word[len(core) :]) if split else (word,)
            n_parts.append(1 + split)
        different = set(parts)
        letters = [x for x in different if x.isalpha()]
        others = list(different.difference(letters))
        ids, counts = zip(*self._joined(letters), self._each(others))
        row = dict(zip(letters + others, range(len(different))))
        ids, counts = self._picked(
            np.concatenate(ids), np.concatenate([[0], *counts]).cumsum(), np.fromiter(map(row.__getitem__, parts), np.int64, len(parts))
        )
        return ids, np.add.reduceat(counts, np.cumsum(n_parts) - n_parts)

    @staticmethod
    def _picked(ids: np.ndarray, ends: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the table rows ``row``, and their number by row."""
        first, count = ends[row], ends[row + 1] - ends[row]
        return ids[np.repeat(first - (count.cumsum() - count), count) + np.arange(count.sum())], count

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        with self.used:
            return self._encode(texts)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        every = split.flatten().dictionary_encode()
        words = every.dictionary.to_numpy(zero_copy_only=False)
        row = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        if len(self.rows) + (row < 0).sum() > self.REMEMBERED:
            self.forget()
            row[:] = -1
        new = words[row < 0].tolist()
        row[row < 0] = np.arange(len(self.rows), len(self.rows) + len(new))
        if new:
            ids, counts = self._tokenised(new)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + counts.cumsum()])
        ids, count = self._picked(self.ids, self.ends, row[every.indices.to_numpy()])
        return np.split(ids, count.cumsum()[split.value_lengths().to_numpy().cumsum()[:-1] - 1])


@lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One per process, so that tasks inherit the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordTokens(Tokenizer.from_file(tokenizer_file))


class Packer:
    """Sequences of ``size`` tokens, of which at most ``n_open`` are unfinished.

    A piece is ``[doc, start, ids, doc_tokens]``; finished sequences are lists
    of pieces."""

    def __init__(self, size: int, n_open: int):
        self.size, self.n_open = size, n_open
        self.open: list[tuple[int, list]] = []  # room left and pieces

    def add(self, doc, ids: np.ndarray, start: int = 0, doc_tokens: int | None = None) -> Iterator[list]:
        """Place one document, or a piece of one; give out what gets full."""
        doc_tokens = len(ids) if doc_tokens is None else doc_tokens
        while len(ids) >= self.size:
            yield [[doc, start, ids[: self.size], doc_tokens]]
            ids, start = ids[self.size :], start + self.size
        if not len(ids):
            return
        fitting = [k for k, (room, _) in enumerate(self.open) if room >= len(ids)]
        if fitting:
            best = min(fitting, key=lambda k: self.open[k][0])
        elif len(self.open) < self.n_open:
            self.open.append((self.size, []))
            best = len(self.open) - 1
        else:
            best = min(range(len(self.open)), key=lambda k: self.open[k][0])
            room, pieces = self.open[best]
            yield [*pieces, [doc, start, ids[:room], doc_tokens]]
            ids, start = ids[room:], start + room
            self.open[best] = (self.size, [])
        room, pieces = self.open[best]
        pieces.append([doc, start, ids, doc_tokens])
        if room == len(ids):
            self.open.pop(best)
            yield pieces
        else:
            self.open[best] = (room - len(ids), pieces)


def _rows(sequences: list[tuple[int, list]]) -> dict[str, list]:
    """Columns of :data:`SCHEMA` for numbered sequences."""
    out: dict[str, list] = {name.split()[0]: [] for name in SCHEMA.split(", ")}
    for number, pieces in sequences:
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            for name, value in zip(out, (doc, start, len(ids), ids.tobytes(), doc_tokens, number, offset)):
                out[name].append(value)
            offset += len(ids)
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    separator: int = 1,
    size: int = 2048,
    n_open: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens.

    Each document's tokens end with ``separator``; ``tokenizer_file`` is a
    file of the tokenizers library that every executor can read, for a
    tokenizer that drops white space.  Columns:
    doc_id, start (tokens of the document before the piece), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset
    (tokens of the sequence before the piece).

    A NULL or empty text is a document of the separator alone; repeated rows
    are packed each.  All sequences are full but one per group of merged
    partitions.  An empty table gives an empty result."""
    columns = [x.split() for x in SCHEMA.split(", ")]
    arrow = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}[t]) for n, t in columns] + [("unfinished", pa.bool_())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer, end = word_tokens(tokenizer_file), Packer(size, n_open), np.array([separator], "<u4")
        number = TaskContext.get().partitionId() << 33
        tokens.keep()
        for batch in batches:
            for part in (batch.slice(i, BATCH) for i in range(0, batch.num_rows, BATCH)):
                done, texts = [], [x or "" for x in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), tokens.encode(texts)):
                    for pieces in packer.add(doc, np.concatenate([ids, end])):
                        done.append((number, pieces))
                        number += 1
                if done:
                    yield _batch(done, False)
        if packer.open:
            yield _batch([(number + k, pieces) for k, (_, pieces) in enumerate(packer.open)], True)
        tokens.leave()

    def _batch(sequences: list, unfinished: bool) -> pa.RecordBatch:
        rows = _rows(sequences)
        return pa.RecordBatch.from_pydict(rows | {"unfinished": [unfinished] * len(rows["doc_id"])}, schema=arrow)

    def merge(key: tuple, rest: pd.DataFrame) -> pd.DataFrame:
        """Fill sequences up one after another; only the last has room left."""
        packer, done = Packer(size, 1), []
        for row in rest.sort_values(["sequence_id", "offset"]).itertuples():
            done += packer.add(row.doc_id, np.frombuffer(row.ids, "<u4"), row.start, row.doc_tokens)
        done += [pieces for _, pieces in packer.open]
        rows = pd.DataFrame(_rows([((1 << 62) + (int(key[0]) << 33) + k, x) for k, x in enumerate(done)]))
        return rows.astype({"doc_id": "Int64"})

    packed = stored(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, f"{SCHEMA}, unfinished boolean"), "packed")
    group = F.floor(F.shiftright("sequence_id", 33) / MERGED)
    merged = packed.where("unfinished").drop("unfinished").groupBy(group.alias("group")).applyInPandas(merge, SCHEMA)
    return packed.where("NOT unfinished").drop("unfinished").unionByName(merged)
