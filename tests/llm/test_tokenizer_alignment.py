"""Tokenizer alignment against a plain search over all token pairs. All texts are made up for the tests."""

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest

from strata.llm import tokenizer_alignment as alignment

ODD = [None, "", " ", "a", "a▁b", "<s>hi</s> <|endoftext|> <0x41>", "Été à Nîmes, 日本語 \U0001f600!", "tab\tand\r\n\n lines ",
       " " * 3000 + "x", "y" * 3000, "\x00\x07", "it's 12345 o'clock"]


@pytest.fixture(scope="module")
def files():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return alignment.read_file(alignment.BYTE_LEVEL_FILE), alignment.read_file(alignment.PIECE_FILE)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    parts = ["the", "tion", "über", "çoi", " ", " ", "\n", ".", "12", "Wort", "日本", "x"]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 300))) for _ in range(60)] + ["the end"] * 3


def _ranges(ids, pieces):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(pieces[i])))
        at += len(pieces[i])
    return out


def _plain(text, first, second):
    """Groups and linked id pairs by comparing all tokens with all others."""
    if not text:
        return 0, 0, "", []
    a, b = first.encode([f" {text}"])[0], second.encode([text])[0]
    if any(b"".join(t.pieces[i] for i in ids) != f" {text}".encode() for t, ids in ((first, a), (second, b))):
        return 0, 0, "", []
    ra, rb = _ranges(a, first.pieces), _ranges(b, second.pieces)
    links = [(i, j) for i, (s, e) in zip(a, ra, strict=True) for j, (u, v) in zip(b, rb, strict=True) if max(s, u) < min(e, v)]
    groups, start = [], 0
    for cut in sorted({e for _, e in ra} & {e for _, e in rb}):
        sides = [",".join(str(i) for i, (s, e) in zip(ids, r, strict=True) if s >= start and e <= cut) for ids, r in ((a, ra), (b, rb))]
        groups.append("|".join(sides))
        start = cut
    return len(a), len(b), ";".join(groups), links


def test_documents_equal_a_plain_search(spark, files, texts):
    first, second = alignment.byte_level_tokens(files[0]), alignment.piece_tokens(files[1])
    plain = [_plain(t, first, second) for t in texts]
    held = Counter(p for _, _, _, links in plain for p in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = {
        i: (n_a, n_b, len(groups.split(";")) if groups else 0, len(links), groups,
            sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links))
        for i, (n_a, n_b, groups, links) in enumerate(plain)
    }
    docs = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(texts)], "text string, doc_id int, groups string")
    aligned = alignment.align_documents(docs.repartition(3), *files).cache()
    counts = alignment.pair_counts(aligned, len(second.pieces))
    got = {r[0]: tuple(r[1:]) for r in alignment.score_documents(aligned, counts, keep="groups").collect()}
    assert got == want
    assert sum(n for *_, n in want.values()) and not want[4][0]


def test_a_chunk_ends_between_documents(files, texts, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(alignment, "CHUNK_BYTES", 700)
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    parts = list(alignment._chunks(batch))
    assert len(parts) > 10 and sum((p.column("text").to_pylist() for p in parts), []) == texts


def test_memory_does_not_grow_with_the_tokens_of_a_chunk(files, monkeypatch):
    tokenizers = alignment._tokenizers(*files)
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the", "ending", "Wort", "12", "über"]) for _ in range(4000)) for _ in range(30)]
    alignment.align_texts(texts[:1], *tokenizers)
    found, peaks = [], []
    for size in (1 << 30, 20_000):
        monkeypatch.setattr(alignment, "PART_CHARS", size, raising=False)
        tracemalloc.start()
        found.append({k: v.to_pylist() for k, v in alignment.align_texts(texts, *tokenizers).items()})
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert found[0] == found[1]
    assert peaks[1] < 0.6 * peaks[0]


def test_both_byte_level_encoders_agree(files):
    import tokenizers

    steady = tokenizers.Tokenizer.from_str(files[0].decode())
    steady.encode_special_tokens = True
    rng = random.Random(8)
    signs = [*map(chr, range(1, 128)), " ", " ", "\n", "'", " ", "\u0085", " ", "é", "語", "٣", "½", "\U0001f600"]
    for text in ["".join(rng.choice(signs) for _ in range(30)) for _ in range(2000)]:
        assert alignment._tokenizers(*files)[0].encode([text])[0] == steady.encode(text).ids


def test_no_documents(spark, files):
    aligned = alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.score_documents(aligned, alignment.pair_counts(aligned, 32000)).count() == 0
