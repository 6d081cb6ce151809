"""Corpus operators against brute force on small rows, odd ones included:
NULL and empty texts, copies, ties, long texts and clashing column names.
All texts are made up for the tests."""

import random
import re
import string
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (
    components,
    fingerprints,
    jaccard_join,
    line_dedup,
    mixing,
    quality,
    sentencepiece_codec,
    sharding,
    suffix_dedup,
    url_filters,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    passage = _text(rng, 60, 10**6)
    texts = [None, "", "   ", "one two", "One  TWO", "ééé", "a" * 49, "b" * 5000]
    for _ in range(40):
        base = _text(rng, rng.randrange(30, 120), 10**6).split()
        texts.append(" ".join(base))
        for _ in range(rng.randrange(3)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [_text(rng, 30, 10**6) + " " + passage + " " + _text(rng, 30, 10**6) for _ in range(5)]
    return {i * 3: t for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def docs(spark, corpus):
    rows = [(i, t, "s%d" % (i % 4) if i % 5 else None, len(t or "")) for i, t in corpus.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")


def _shingles(text, width):
    w = WORD.findall(text or "")
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    assert {r.id: r.component for r in components.components(links).collect()} == {i: 0 for i in range(1, 31)} | {51: 50}


def test_linked_documents_match_brute_force(docs, corpus):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    sets = {i: _shingles((t or "").translate(lower), 4) for i, t in corpus.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_the_pipeline_drops_copies_that_share_four_fifths(spark):
    rng = random.Random(7)
    text = _text(rng, 200, 10**6).split()
    near, far = (" ".join(text[:n] + _text(rng, 200 - n, 10**6).split()) for n in (180, 170))
    assert 0.8 < len(_shingles(near, 5) & _shingles(" ".join(text), 5)) / len(_shingles(near, 5) | _shingles(" ".join(text), 5)) < 0.85
    docs = spark.createDataFrame([(1, " ".join(text)), (2, near), (3, far)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}


def test_large_groups_are_compared_tile_by_tile(docs, monkeypatch):
    whole = sorted(jaccard_join.link_documents(docs).collect())
    monkeypatch.setattr(jaccard_join.in_tiles, "__defaults__", (1,))
    assert sorted(jaccard_join.link_documents(docs).collect()) == whole


def test_repeated_bytes_match_brute_force(docs, corpus):
    seen, want = set(), {}
    for i, text in sorted(corpus.items()):
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, s in enumerate(own):
            if s in seen:
                gone[k:k + 50] = b"x" * 50
        seen.update(own)
        want[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g), len(re.findall(b"x+", gone))
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in suffix_dedup.cut_repeats(docs).collect()}
    assert got == want


def test_only_strings_of_several_documents_are_compared(spark):
    rng = random.Random(8)
    phrase = _text(rng, 5, 10**6)
    own = " ".join(_text(rng, 9, 10**6) + " " + phrase for _ in range(20))
    rows = [(1, own), (2, _text(rng, 200, 10**6))]
    assert not suffix_dedup.suspects(spark.createDataFrame(rows, "doc_id long, text string")).count()
    rows.append((3, _text(rng, 9, 10**6) + " " + phrase + " " + _text(rng, 9, 10**6)))
    found = suffix_dedup.suspects(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1, 3} and not any(r.whole for r in found)


def test_sketches_are_exact_on_small_sets_and_merge(spark):
    rng = random.Random(1)
    a, b = _text(rng, 80), _text(rng, 80)
    rows = spark.createDataFrame([(a, a + " " + b), ("", None), ("x y", "x y")], "a string, b string")
    left, right = (fingerprints.sketch(F.col(c)) for c in ("a", "b"))
    got = rows.select(fingerprints.resemblance(left, right), fingerprints.containment(left, right),
                      fingerprints.distinct_shingles(right)).collect()
    x, y = _shingles(a, 5), _shingles(a + " " + b, 5)
    assert got[0] == (pytest.approx(len(x & y) / len(x | y)), 1.0, len(y)) and got[1] == (1.0, 1.0, 0) and got[2] == (1.0, 1.0, 1)
    parts = rows.select(F.lit("k").alias("k"), left.alias("s")).union(rows.select(F.lit("k"), right))
    merged = fingerprints.merge_groups(parts, ["k"], "s").first().s
    assert len(merged) == len(y) + 1 and merged == sorted(merged)


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(3000).select("id", F.lit("old").alias("shard"))
    before = {r.id: (r.shard, r.slot) for r in sharding.assign_shards(rows, "id", [1, 2, 1]).collect()}
    after = {r.id: r.shard for r in sharding.assign_shards(rows, "id", [1, 2, 1, 1]).collect()}
    assert all(after[i] in (3, s) for i, (s, _) in before.items())
    slots = defaultdict(list)
    for s, slot in before.values():
        slots[s].append(slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert abs(len(slots[1]) - 1500) < 150


def test_url_rules(spark):
    urls = ["http://A.Net/x", "https://www.example.net/en/1?q", "http://example.net/english", "//no", None,
            "http://net", "http://m.example.com/de/#a", "http://x.org/fr/", "http://x.org/fr"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(
        pages, "url", url_filters.rule_table(spark, url_filters.EXAMPLE_RULES)).collect()}
    want = [("net/", "block"), ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"),
            (None, "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow")]
    assert [got[i] for i in range(len(got))] == want * 2


def test_later_windows_of_lines_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n b\n\nc \nd\ny"), (3, "b\nc"), (4, None), (5, ""), (6, "a\nb\nc\nd")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc", 4: None, 5: "", 6: ""}


def test_first_occurrences_of_lines_stay_whole(spark):
    rng = random.Random(9)
    texts = {i: "\n".join(rng.choice("xyz ") for _ in range(rng.randrange(14))) for i in range(60)}
    texts |= {60: "p\nq\np\nq\np", 61: "r\nr\nr\nr\nr"}
    places = defaultdict(list)
    for i, text in texts.items():
        full = [(n, line) for n, line in enumerate(text.split("\n")) if line.strip()]
        for run in zip(full, full[1:], full[2:]):
            places[tuple(line for _, line in run)].append((i, run[0][0], run[2][0]))
    first, later = set(), set()
    for found in places.values():
        for k, (i, lo, hi) in enumerate(found):
            if len(found) > 1:
                (later if k else first).update((i, n) for n in range(lo, hi + 1))
    want = {i: "\n".join(line for n, line in enumerate(t.split("\n")) if (i, n) not in later - first) for i, t in texts.items()}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()} == want
    assert want[60] == "p\nq\np" and want[61] == "r\nr\nr"


def test_texts_without_words_are_judged(spark):
    texts = [None, "", " \t\n", "word " * 3, " ".join(f"word{i}" for i in range(40))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.score is None, r.base_failed, r.kept) for r in quality.judge_quality(rows, rows.select("doc_id")).collect()}
    assert got == {0: (True, True, False), 1: (True, True, False), 2: (True, True, False), 3: (False, True, False), 4: (False, False, True)}


def test_pipeline_stages_keep_own_columns_and_drop_blank_texts(spark, tmp_path):
    rows = [(1, " ".join(f"word{i}" for i in range(40)), "own"), (2, "a\nb\nc", "own"), (3, "a\nb\nc\n\t", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").withColumn("n_chars", F.length("text"))
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert good.columns == docs.columns and [(r.doc_id, r.score) for r in good.collect()] == [(1, "own")]
    assert {r.doc_id for r in corpus_pipeline.drop_lines(spark, docs, "").collect()} == {1, 2}


def test_pipeline_refuses_unknown_words_with_known_endings(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, " ".join(f"{'good' if i < 40 else 'junk'}{rng.randrange(20)}ing" for _ in range(50))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.where("doc_id < 40").select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()} == set(range(40))


def test_long_unlinked_texts_of_one_template(spark):
    rng = random.Random(11)
    form = [f"form{i}" for i in range(1500)]
    texts = {}
    for i in range(150):
        at, size = rng.randrange(1200), rng.randrange(150, 450)
        texts[i] = " ".join(form[:at] + _text(rng, size, 10**7).split() + form[at:])
    sets = {i: _shingles(t, 4) for i, t in texts.items()}
    linked = {(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    least = dict(zip(sets, sets, strict=True))
    for _ in sets:
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.link_documents(rows).collect()} == least


def test_long_bitmaps_of_unequal_length_lose_no_link_and_part_others():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 62, 8400)
    sets = [base[:n] for n in (7900, 8150, 8191, 8192, 8400)] + [rng.integers(0, 1 << 62, 8100) for _ in range(3)]
    bitmaps = [jaccard_join._long_bitmap(s) for s in sets]
    assert len({len(b) for b in bitmaps}) == 2
    links = jaccard_join.connect(np.array([len(s) for s in sets]), jaccard_join._even_rows(bitmaps), None)
    assert {int(i) for link in links for i in link} == {0, 1, 2, 3, 4}


def test_mix_meets_its_targets(docs, corpus):
    sized = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    taken, targets = mixing.mix_pieces(sized, block_words=8)
    goals = {r.source: (r.source_size, r.target) for r in targets.collect()}
    source = {r.doc_id: (r.source, r.size) for r in sized.collect()}
    sums, per = Counter(), Counter()
    for r in taken.collect():
        sums[r.doc_id] += r.n
        per[source[r.doc_id][0]] += r.n
    assert sum(t for _, t in goals.values()) == pytest.approx(1.5 * sum(s for s, _ in goals.values()))
    assert all(t <= 2 * s and abs(per[k] - t) <= 16 for k, (s, t) in goals.items())
    assert all(n <= 2 * source[i][1] for i, n in sums.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():  # blocks left out may part the words that stay
        assert Counter(WORD.findall(r.text)) <= Counter(WORD.findall(corpus[r.doc_id])) and r.n_chars == len(r.text) > 0


def test_base_rules_match_brute_force(docs, corpus, spark):
    rng = random.Random(2)
    extra = {10**6 + k: " ".join(rng.choice("ab") for _ in range(n)) for k, n in enumerate((5, 12, 30, 90))}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(extra.items()), "doc_id long, text string"))
    for r in quality.with_base_rules(rows).collect():
        w = WORD.findall(r.text or "")
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(covered))


def test_quality_reads_whole_words_and_their_order(spark):
    texts = ["the wälking dog was barking", "was barking the wälking dog", None, "the tälking dog was barking"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select(
        "doc_id", quality.ngram_features(F.col("text"), 1 << 30).alias("f"))
    plain, turned, empty, other = (Counter(r.f) for r in rows.orderBy("doc_id").collect())
    assert sum(plain.values()) == 15 and not empty
    assert sum((plain - turned).values()) == 2  # "dog was" and the text's end
    assert sum((plain - other).values()) == 3  # the word and its two pairs; the ending is the same


def test_quality_separates_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality.judge_quality(docs, labels.where("quality = 1 and doc_id % 2 = 0"))
    held = judged.join(labels.where("doc_id % 2 = 1 or quality = 0"), "doc_id").where("not base_failed")
    right, n = held.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_pieces_equal_the_library_and_restore_the_text(spark, docs, corpus):
    from sentencepiece import SentencePieceProcessor

    model = sentencepiece_codec.read_model()
    # A trailing trainer field sets the model type to unigram.
    library = SentencePieceProcessor(model_proto=model + b"\x12\x02\x18\x01")
    codec = sentencepiece_codec.Codec(model)
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choice("theingaonrst") for _ in range(rng.randrange(1, 60)))
        assert codec._run(word) == codec._stream(word)
        scores = [sum(library.get_score(int(i)) for i in ids) for ids in (codec.encode(word), library.encode(word))]
        assert scores[0] == pytest.approx(scores[1], abs=64)
    odd = ["  two  spaces ", "tab\tand\nline", "漢字 😀 \x00", "the mark ▁ itself", "", "a" * 5000, " "]
    assert [codec.decode(codec.encode(t)) for t in odd] == odd
    encoded = sentencepiece_codec.encode_documents(docs.withColumn("ids", F.lit("old")), model)
    decoded = {r.doc_id: r.decoded for r in sentencepiece_codec.decode_documents(encoded, model).collect()}
    assert decoded == corpus


def test_hash_of_a_stretch_depends_on_its_bytes_alone():
    data = b"xxabcdefyyyabcdef"
    hashes = suffix_dedup.Hashes(data)
    a, b = hashes.of(np.array([2, 11]), np.array([8, 17]))
    assert a == b != hashes.of(np.array([3]), np.array([9]))[0]
