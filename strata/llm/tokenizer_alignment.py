"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges. Two tokens are linked when their
ranges overlap, and places where both end a token cut the text into groups,
the smallest stretches that either can express. Counting over a corpus in
how many documents two ids are linked tells which ids stand for each other.

The texts of a chunk lie end to end and are divided into stretches of about
equal length. One state vector holds a pointer into each tokenizer's tokens
for every stretch. A step links the tokens under the pointers, notes where
both end, and moves on whichever ends first, in all stretches at once;
finished stretches leave the vector. So a step costs the same few array operations however
many documents there are, and one very long text delays nothing.

Links are stored once, as positions in the chunk's own list of id pairs.
Only these lists are matched with the corpus-wide counts, which then return to
their chunk. A task holds the links of one chunk, ``CHUNK_BYTES`` of text or one longer text,
and the tokens of a part of it at a time, since they take many times the memory of their text.

A NULL or empty text has no tokens, nor has one that either tokenizer does not
give back byte for byte. Rows are treated one by one, whatever their ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.sinks import stage_table
from strata.sources.tables import scan_table

CHUNK_BYTES = 4 << 20
PART_CHARS = 1 << 19
STRETCH_BYTES = 1024
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies split texts before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes that byte-level vocabularies write as the character of the same number.
PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# White space of this length overflows the faster of the two byte-level encoders.
LONG_SPACE = re.compile(r"\s{1000}")


class Tokens(NamedTuple):
    """A tokenizer: ids of many texts, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


def byte_level_tokens(file: bytes) -> Tokens:
    """Tokenizer of a byte-level BPE file whose ids are numbered by merge
    order. Strings of special tokens inside a text are plain text."""
    import tiktoken
    import tokenizers

    model = json.loads(file)
    special = {t["id"] for t in model["added_tokens"]}
    moved = [b for b in range(256) if b not in PLAIN_BYTES]
    byte_of = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + n): b for n, b in enumerate(moved)}
    ids = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["model"]["merges"]]
    if sorted(merged, key=model["model"]["vocab"].get) != merged:
        raise ValueError("the ids of the vocabulary do not follow its merges")
    pieces = [b""] * (max(*ids.values(), *special) + 1)
    for token, i in ids.items():
        pieces[i] = token
    fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ids, special_tokens={})

    @lru_cache(maxsize=1)
    def steady() -> tokenizers.Tokenizer:
        """Read when a text needs it: few do, and it takes much memory."""
        read = tokenizers.Tokenizer.from_str(file.decode())
        read.encode_special_tokens = True
        return read

    def encode(texts: list[str]) -> list[list[int]]:
        return [steady().encode(t, add_special_tokens=False).ids if LONG_SPACE.search(t) else fast.encode_ordinary(t)
                for t in texts]

    return Tokens(encode, pieces)


def piece_tokens(file: bytes) -> Tokens:
    """Tokenizer of a SentencePiece file. It puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=file)
    names = model.id_to_piece(list(range(model.get_piece_size())))
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return Tokens(lambda texts: model.encode(texts, num_threads=1), pieces)


@lru_cache(maxsize=1)
def _tokenizers(byte_level: bytes, piece: bytes) -> tuple[Tokens, Tokens]:
    return byte_level_tokens(byte_level), piece_tokens(piece)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens of two cuttings of the same bytes, and which tokens of
    the first end where one of the second does. ``starts`` are the byte
    offsets at which stretches begin, the first being 0."""
    cut = np.zeros(len(a_ends), bool)
    i, j = np.searchsorted(a_ends, starts, "right"), np.searchsorted(b_ends, starts, "right")
    stop = np.append(i[1:] + j[1:], len(a_ends) + len(b_ends))
    links = [(i[:0], j[:0])]
    while len(i):
        going = i + j < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
        links.append((i, j))
        a, b = a_ends[i], b_ends[j]
        cut[i[a == b]] = True
        i, j = i + (a <= b), j + (b <= a)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links]), cut


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.concatenate([np.zeros(0, np.int64), *[np.array(x, np.int64) for x in lists]]), sizes


def _positions(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """First and last of neighbours whose ``sizes`` come to about ``limit`` together."""
    at = np.flatnonzero(np.diff((np.cumsum(sizes) - 1) // limit, prepend=0)) if len(sizes) else []
    edges = np.unique([0, *at, len(sizes)])
    return zip(edges[:-1], edges[1:], strict=True)


def _align_part(texts: list[str | None], first: Tokens, second: Tokens) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Per text: numbers of tokens, groups and links as rows of an array, and the
    groups written down; then the id pairs of all links."""
    spaced = [f" {t}" if t else "" for t in texts]
    a_lists = first.encode(spaced)
    b_lists = second.encode([t or "" for t in texts])
    for n, text in enumerate(spaced):
        whole = text.encode()
        if any(b"".join(map(t.pieces.__getitem__, ids[n])) != whole for t, ids in ((first, a_lists), (second, b_lists))):
            a_lists[n], b_lists[n], spaced[n] = [], [], ""
    (a, n_a), (b, n_b) = _flat(a_lists), _flat(b_lists)
    del a_lists, b_lists
    a_ends, b_ends = (np.cumsum(np.fromiter(map(len, t.pieces), np.int64)[ids]) for t, ids in ((first, a), (second, b)))
    total = int(a_ends[-1]) if len(a) else 0
    bounds = np.append(0, a_ends)[_positions(n_a)][:-1]
    starts = np.union1d(bounds[bounds < total], np.arange(0, total, STRETCH_BYTES))
    i, j, cut = lockstep(a_ends, b_ends, starts)

    ends_a = np.flatnonzero(cut)
    ends_b = np.searchsorted(b_ends, a_ends[ends_a])
    group = np.cumsum(cut) - cut
    pair = np.empty(len(i), np.int64)
    pair[i + j - group[i]] = a[i] * len(second.pieces) + b[j]
    n_groups = np.diff(np.append(0, np.cumsum(cut))[_positions(n_a)])

    # Every token's place when the groups are written down, and the sign after it.
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + np.append(0, ends_b + 1)[group]] = 2 * a + cut
    last_b = np.zeros(len(b), np.int64)
    last_b[ends_b] = 1
    written[np.arange(len(b)) + (ends_a + 1)[np.cumsum(last_b) - last_b]] = 2 * (b + len(first.pieces)) + last_b
    signs = _signs(len(first.pieces), len(second.pieces))
    at = _positions(n_a + n_b)
    groups = ["".join(map(signs.__getitem__, written[lo:hi].tolist()))[:-1] for lo, hi in zip(at[:-1], at[1:], strict=True)]
    return np.stack([n_a, n_b, n_groups, n_a + n_b - n_groups]), groups, pair


def align_texts(texts: list[str | None], first: Tokens, second: Tokens) -> dict[str, pa.Array]:
    """Per text: numbers of tokens, groups and links, the groups written as
    ``a1,a2|b1;a3|b2``, and its links as positions in ``pairs``. The first row carries
    ``pairs`` of the whole chunk (first id times the size of the second vocabulary,
    plus second id) and ``holders``, the number of texts that hold each."""
    parts = list(_slices(np.array([len(t or "") for t in texts], np.int64), PART_CHARS))
    found = [_align_part(texts[lo:hi], first, second) for lo, hi in parts]
    counts = np.concatenate([np.zeros((4, 0), np.int64), *[c for c, _, _ in found]], axis=1)
    groups = pa.chunked_array([g for _, g, _ in found], pa.string()).combine_chunks()
    codes, pairs = pd.factorize(np.concatenate([np.zeros(0, np.int64), *[p for _, _, p in found]]))
    del found
    links, holders = _positions(counts[3]), np.zeros(len(pairs), np.int64)
    for lo, hi in parts:
        text = np.repeat(np.arange(hi - lo), counts[3, lo:hi])
        held = pd.unique(text * max(1, len(pairs)) + codes[links[lo]:links[hi]])
        holders += np.bincount(held % max(1, len(pairs)), minlength=len(pairs))

    def once(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.array([values, *[None] * (len(texts) - 1)], pa.list_(kind))

    return dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, counts), strict=True)) | {
        "groups": groups,
        "links": pa.ListArray.from_arrays(pa.array(links, pa.int32()), pa.array(codes, pa.int32())),
        "pairs": once(pairs, pa.int64()), "holders": once(holders, pa.int64()),
    }


@lru_cache(maxsize=1)
def _signs(n_first: int, n_second: int) -> list[str]:
    return [f"{i}{s}" for i in range(n_first) for s in ",|"] + [f"{i}{s}" for i in range(n_second) for s in ",;"]


ALIGNED = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<int>, pairs array<long>, holders array<long>")


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``CHUNK_BYTES`` of text each."""
    sizes = pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
    for lo, hi in _slices(sizes.astype(np.int64), CHUNK_BYTES):
        yield batch.slice(lo, hi - lo)


def align_documents(docs: DataFrame, byte_level: bytes, piece: bytes) -> DataFrame:
    """Align the ``text`` of every row of ``docs`` between a byte-level file's
    tokens and a SentencePiece file's, given as their bytes. Other columns
    than ``doc_id`` and ``text`` are left out. See ``align_texts`` for the result's
    columns; ``chunk`` names the rows that were aligned together."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, piece))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizers(*shared.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _chunks(batch):
                aligned = align_texts(part.column("text").to_pylist(), first, second)
                ids = {"chunk": pa.array(np.full(part.num_rows, chunk)), "doc_id": part.column("doc_id")}
                yield pa.RecordBatch.from_pydict(ids | aligned)
                chunk += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """``pair``, ``held`` (how many documents link it) and ``best``, whether no
    other partner of its first id is held by more. ``second_size`` is the size of the second vocabulary."""
    chunks = aligned.where("pairs is not null").select(F.inline(F.arrays_zip("pairs", "holders")))
    counts = chunks.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("held"))
    first_id = F.floor(F.col("pair") / second_size)
    # One row per id of the first vocabulary at most.
    most = counts.groupBy(first_id.alias("first_id")).agg(F.max("held").alias("most"))
    return counts.join(F.broadcast(most), first_id == F.col("first_id")).select(
        "pair", "held", (F.col("held") == F.col("most")).alias("best"))


SCORED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long")


def score_documents(aligned: DataFrame, counts: DataFrame, keep: str = "") -> DataFrame:
    """Per row of ``aligned`` its counts, ``n_best`` (links whose pair is the
    best of its first id) and ``count_sum`` (the documents that hold each link's pair,
    summed over links). ``keep`` names one more text column to carry along. ``aligned`` must be stored, so that both passes see the same chunks."""
    kept = [f.split()[0] for f in SCORED.split(", ")[:5]] + [c for c in [keep] if c]
    pairs = aligned.where("pairs is not null").select("chunk", F.posexplode("pairs").alias("code", "pair"))
    known = pairs.join(counts, "pair").select(F.col("chunk").alias("home"), "code", "held", "best")

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        code = found["code"].to_numpy()
        held, best = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
        held[code], best[code] = found["held"].to_numpy(), found["best"].to_numpy()
        links = rows["links"].combine_chunks().flatten().to_numpy()
        ends = _positions(rows["n_links"].to_numpy())

        def summed(values: np.ndarray) -> pa.Array:
            running = _positions(values[links])
            return pa.array(running[ends[1:]] - running[ends[:-1]])

        return rows.select(kept).append_column("n_best", summed(best)).append_column("count_sum", summed(held))

    schema = ", ".join([*SCORED.split(", ")[:5], *[f"{c} string" for c in kept[5:]], *SCORED.split(", ")[5:]])
    rows = aligned.select("chunk", *kept, "links").groupBy("chunk")
    return rows.cogroup(known.groupBy("home")).applyInArrow(score, schema)


def read_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Alignment of every document between the two vocabularies, with a digest of its groups."""
    byte_level, piece = read_file(BYTE_LEVEL_FILE, folder), read_file(PIECE_FILE, folder)
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stage_table(align_documents(docs, byte_level, piece).withColumn("groups_sha256", digest).drop("groups"), "aligned")
    counts = pair_counts(aligned, len(piece_tokens(piece).pieces))
    return score_documents(aligned, counts, keep="groups_sha256")
