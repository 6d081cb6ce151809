"""SentencePiece encoding and decoding by streaming Viterbi.

A text is cut into the pieces with the highest sum of scores, as the unigram
rule of SentencePiece does; characters outside the vocabulary fall back to
byte pieces. The search moves over the text once. It keeps the scores of the
last positions only, as many as the longest piece has characters, and back
pointers up to the last position that every surviving path runs through:
ids before it are final and are committed.

Pieces mark a preceding space with U+2581, so no piece reaches from one word
into the next, and every word start is such a position. Words that recur are
therefore looked up in a bounded cache.

White space is kept as it is, so decoding gives the exact text back. NULL
texts have NULL ids; an empty text has none. Vocabularies that rewrite
characters before encoding are refused, since their texts cannot be restored.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import scan_table

MARK = "▁"
CACHED_WORDS = 200_000
# A text shorter than this many times the longest piece is searched in one window.
WINDOWS = 4
MODEL_FILE = "piece_bpe_32k.model"


class Codec:
    """Encoder and decoder for one SentencePiece model file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        if sp.normalize("ﬁ  x") != f"{MARK}ﬁ{MARK}{MARK}x":
            raise ValueError("the model rewrites text before encoding; only identity normalisation can be undone")
        ids = range(sp.get_piece_size())
        usable = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.pieces = {sp.id_to_piece(i): (i, sp.get_score(i)) for i in usable}
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        self.unknown_score = min(score for _, score in self.pieces.values()) - 10
        self.longest = max(map(len, self.pieces))
        self.text_of = [b""] * len(ids)
        for piece, (i, _) in self.pieces.items():
            self.text_of[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.text_of[i] = bytes([value])
        # Every beginning of a piece; those that are no piece themselves never win.
        self.starts = {p[:k]: (-1, -inf) for p in self.pieces for k in range(1, len(p))} | self.pieces
        self.run = lru_cache(CACHED_WORDS)(self._run)
        if any(MARK in p.lstrip(MARK) for p in self.pieces):
            raise ValueError("a piece of this model reaches over a space")

    def _fallback(self, char: str) -> list[int]:
        return [self.bytes.get(b, self.unknown) for b in char.encode("utf-8", "replace")]

    def _steps(self, text: str, start: int) -> Iterator[tuple[int, int, float]]:
        """(end, id, score) of each piece at ``start``; id -1 stands for the bytes of one character."""
        for end in range(start + 1, min(start + self.longest, len(text)) + 1):
            found = self.starts.get(text[start:end])
            if found is None:
                break
            if found[0] >= 0:
                yield end, *found
        if text[start] not in self.pieces:
            yield start + 1, -1, self.unknown_score

    def _run(self, text: str) -> bytes:
        """Ids, as 32-bit integers, of a text that starts where all paths meet."""
        if len(text) > WINDOWS * self.longest:
            return self._stream(text)
        starts, pieces, n = self.starts, self.pieces, len(text)
        best, back, by = [0.0] + [-inf] * n, [0] * (n + 1), [-1] * (n + 1)
        for start in range(n):
            here = best[start]
            for end in range(start + 1, n + 1):
                found = starts.get(text[start:end])
                if found is None:
                    break
                if here + found[1] > best[end]:
                    best[end], back[end], by[end] = here + found[1], start, found[0]
            if text[start] not in pieces and here + self.unknown_score > best[start + 1]:
                best[start + 1], back[start + 1], by[start + 1] = here + self.unknown_score, start, -1
        return self._path(text, n, 0, back, by)

    def _path(self, text: str, end: int, begin: int, back: Mapping | list, by: Mapping | list) -> bytes:
        """Ids of the best path between two positions."""
        ids: list[int] = []
        while end > begin:
            start = back[end]
            ids.extend(reversed(self._fallback(text[start])) if by[end] < 0 else (by[end],))
            end = start
        return array("i", reversed(ids)).tobytes()

    def _stream(self, text: str) -> bytes:
        """The same for a text without a word start for long."""
        scores, back, by = {0: 0.0}, {}, {}
        done, check, out = 0, WINDOWS * self.longest, []
        for start in range(len(text)):
            here = scores.pop(start)  # later positions, at most as many as the longest piece, stay
            for end, piece, score in self._steps(text, start):
                if here + score > scores.get(end, -inf):
                    scores[end], back[end], by[end] = here + score, start, piece
            if len(back) < check:
                continue
            paths = set(scores)
            while len(paths) > 1:  # follow the surviving paths back until they meet
                latest = max(paths)
                paths.remove(latest)
                paths.add(back[latest])
            meet = paths.pop()
            if meet > done:
                out.append(self._path(text, meet, done, back, by))
                back, by = ({at: x for at, x in steps.items() if at > meet} for steps in (back, by))
                done = meet
            check = max(WINDOWS * self.longest, 2 * len(back))
        return b"".join([*out, self._path(text, len(text), done, back, by)])

    def encode(self, text: str) -> np.ndarray:
        out: list[bytes] = []
        for k, part in enumerate(text.split(MARK) if text else ()):
            if k:  # the mark itself, as text, is not a space
                out.append(array("i", self._fallback(MARK)).tobytes())
            out.extend(map(self.run, RUN.findall(("" if k else MARK) + part.replace(" ", MARK))))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.text_of.__getitem__, np.asarray(ids).tolist()))[1:].decode("utf-8", "replace")


# White space and the word behind it. No piece crosses the end of such a run.
RUN = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


@lru_cache(1)
def _codec(model: bytes) -> Codec:
    """One codec per Python worker, shared by the tasks it runs."""
    return Codec(model)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The model file's bytes, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _added(docs: DataFrame, model: bytes, source: str, fields: str, compute: Callable) -> DataFrame:
    """``docs`` with the columns that ``compute(codec, values)`` returns for each batch of ``source``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f.split()[0] for f in fields.split(", ")]
    kept = docs.drop(*[n for n in names if n != source])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields), fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= dict(zip(names, compute(codec, columns[source]), strict=True))
            yield pa.RecordBatch.from_pydict(columns)

    return kept.mapInArrow(run, schema)


def _encoded(codec: Codec, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    ids, ends, restored = [], [0], []
    for text in texts.to_pylist():
        own = codec.encode(text or "")
        restored.append(None if text is None else codec.decode(own) == text)
        ids.append(own)
        ends.append(ends[-1] + len(own))
    offsets = pa.array([None if r is None else e for e, r in zip(ends, [*restored, True], strict=True)], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))), pa.array(restored, pa.bool_())


def encode_documents(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``ids``, the text's piece ids, and ``restored``, whether decoding
    them gave the exact text back. Existing columns of these names are replaced."""
    return _added(docs, model, text, "ids array<int>, restored boolean", _encoded)


def decode_documents(docs: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for; NULL for NULL ids."""

    def texts(codec: Codec, values: pa.Array) -> tuple[pa.Array]:
        return (pa.array([None if v is None else codec.decode(v) for v in values.to_pylist()], pa.string()),)

    return _added(docs, model, ids, "decoded string", texts)


def encode_stage(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Documents as piece ids, without their text."""
    encoded = encode_documents(docs.select("doc_id", "text"), read_model(folder))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "restored", "ids")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the whole text of every document."""
    return encode_stage(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]))
