"""Every training-data operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import decontaminate, fingerprints, licenses, packing, quality, sharding, simhash, token_counts, token_files, warc
from shoplens.llm.tokens import Encoder, read_vocabulary
from shoplens.session import run_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def table(spark, texts, **columns):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


# Licenses


def test_phrases_equal_a_word_by_word_search(spark, odd_docs):
    texts = [
        "CC BY cc-by, cc", "GNU General\nPublic License; general public licenses", "All rights reserved. All Rights Reserved",
        "all rights all rights reserved", "cc cc by by", "General Public", None,
    ]
    docs = table(spark, texts).union(odd_docs.select("doc_id", "text"))
    got = Counter((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
                  for r in licenses.scan_licenses(docs).collect())
    want = Counter()
    for key, text in docs.collect():
        words = WORD.findall((text or "").translate(LOWER))
        hits = [(i, label) for label, phrase in licenses.PHRASES.items() for i in range(len(words))
                if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in hits]
        want[key, len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits}))] += 1
    assert got == want


def test_notice_with_changed_words_is_found_and_scattered_words_are_not(spark):
    notice = licenses.NOTICES["mit"]
    words = notice.split()
    changed = " ".join([*words[:12], "very", *words[12:20], *words[21:]])
    scattered = " filler ".join(words)
    got = [r["labels"] for r in licenses.scan_licenses(table(spark, [notice, changed, scattered])).orderBy("doc_id").collect()]
    assert got == ["mit", "mit", ""]


# Shards


def test_shard_counts_differ_by_one_and_few_rows_move(spark):
    docs = spark.range(3001).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 7).cast("int")).alias("text"))
    before, after = ({r["doc_id"]: r for r in sharding.assign_shards(docs, n).collect()} for n in (8, 9))
    counts = Counter(r["shard"] for r in before.values())
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in before.values() if r["shard"] == shard) == list(range(n))
    assert before[6]["size"] == 13 and before[6]["text_crc32"] == zlib.crc32("éééééé".encode())
    moved = sum(before[i]["shard"] != after[i]["shard"] for i in before)
    assert moved < 0.35 * len(before)  # a plain modulo would move eight ninths


def test_many_repeats_of_one_row_are_spread(spark):
    docs = spark.range(1000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("same").alias("text"))
    counts = Counter(r["shard"] for r in sharding.assign_shards(docs, 16).collect())
    assert sum(counts.values()) == 1000 and max(counts.values()) - min(counts.values()) <= 1


# Archives


def test_archives_round_trip_with_record_magic_inside_payloads(spark):
    # Payloads made up to look like records, also with headers that lead nowhere.
    trap = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0 and WARC/1."
    html = [None, "", "<p>é</p>", trap, trap + "y", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n", "<p>é</p>", "z" * 5000 + trap * 40]
    pages = spark.createDataFrame(
        [(i, f"https://example.org/{i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string"
    )
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {k: spark.conf.get(k) for k in sizes}
    folder = run_folder(spark, "archives")
    warc.write_archives(pages.coalesce(1), folder)
    try:
        for size in ("128m", "1000b"):  # whole files, then splits that cut records apart
            for key in sizes:
                spark.conf.set(key, "1b" if "open" in key else size)
            rows = {r["record_id"]: r for r in warc.read_archives(spark, folder).collect()}
            assert len(rows) == len(html)
            for i, payload in enumerate(h or "" for h in html):
                row = rows[f"<urn:page:{i}>"]
                last = max(j for j, h in enumerate(html) if (h or "") == payload)
                data = bytes(row["block"]).partition(b"\r\n\r\n")[2]
                assert row["record_type"] == ("response" if i == last else "revisit")
                assert row["refers_to"] == (None if i == last else f"<urn:page:{last}>")
                assert data == (payload.encode() if i == last else b"")
                assert row["digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


# SimHash


def test_anchors_of_similar_halves_meet():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 32, 300, dtype=np.uint64)
    for flips, radius in ((2, 2), (4, 3)):
        others = values.copy()
        for row in range(len(others)):
            for bit in rng.choice(32, flips, replace=False):
                others[row] ^= np.uint64(1 << int(bit))
        met = [defaultdict(set) for _ in range(2)]
        for found, half in zip(met, (values, others)):
            for row, anchor in zip(*simhash.anchors(half, radius)):
                found[int(row)].add(int(anchor))
        assert all(met[0][i] & met[1][i] for i in range(len(values)))


@pytest.mark.parametrize("crowded", [4096, 3])
def test_components_equal_all_pairs(spark, crowded):
    rng = random.Random(3)
    values = [0, -1]
    for _ in range(12):  # chains and clusters
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.append(value - (1 << 64) if value >> 63 else value)
    values = sorted(set(values))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r["node"]: r["root"] for r in simhash.components(simhash.links(distinct, 4, crowded)).collect()}
    assert {v: got.get(v, v) for v in values} == {v: find(v) for v in values}


def test_near_copies_share_a_component(spark):
    base = prose(1, 400)
    rows = near = {r["doc_id"]: r for r in simhash.near_duplicates(
        table(spark, [prose(2, 300), base, base.upper(), base + " end", None, "", prose(3, 5)])).collect()}
    assert [rows[i]["component_id"] for i in range(7)] == [0, 1, 1, 1, 4, 4, 6]
    assert near[4]["fingerprint"] == 0


# Tokens


def test_token_files_give_back_the_library_ids(spark, vocabulary, odd_docs):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = odd_docs.select("doc_id", "text").union(table(spark, [prose(i, 900) for i in range(20)]).selectExpr("doc_id + 100", "text"))
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(docs.repartition(5), folder, path)
    rows = token_files.read_token_files(spark, folder)
    got = Counter((r["id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows.collect())
    assert got == Counter((i, (*library.encode(t or "", add_special_tokens=False).ids, 1)) for i, t in docs.collect())
    starts = sorted((r["start"], r["n_tokens"]) for r in token_files.with_starts(rows.drop("ids"), folder).collect())
    at = 0
    for start, n in starts:
        assert start == at
        at += n


def test_capitals_and_special_tokens_get_the_library_ids(vocabulary):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made-up words with every Latin letter; a curly quote keeps a text from being lower-cased as a whole.
    texts = [form.format(chr(code)) for code in range(0xC0, 0x250) for form in ("{0}li A{0}, {0}", "\u201c {0}li A{0}, {0}")]
    for token in ("<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>"):  # made up to look like special tokens
        texts += [token, f"One{token}Two {token}", f"\u201c {token}"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(read_vocabulary(path)).encode(texts)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_code_lengths_are_limited_and_complete():
    counts = {i: 2**i for i in range(30)}
    for longest in (5, 8, 20):
        lengths = token_files.code_lengths(counts, longest)
        assert max(lengths.values()) <= longest and sum(2.0**-n for n in lengths.values()) == 1
    assert token_files.code_lengths({5: 3}) == {5: 1} and token_files.code_lengths({1: 1, 2: 9}) == {1: 1, 2: 1}


def test_counts_at_every_prefix_equal_the_library(spark, vocabulary, odd_docs):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    texts = [r["text"][:60] for r in odd_docs.where("text IS NOT NULL").collect()] + ["a   b \n\n c\t d", "we'll x'll 'rest !'re", "aaaa<|endoftext|>  b <|endof"]
    rng = random.Random(5)
    texts += ["".join(rng.choices("ab'lrev .\n\té1", k=40)) for _ in range(60)]
    counter = token_counts.PrefixCounter(token_counts.read_vocabulary(path))
    for text in texts:
        assert counter.counts(text).tolist() == [count(text[: i + 1]) for i in range(len(text))], repr(text)
    for row in token_counts.token_counts(odd_docs.where("doc_id <> 3"), path, budget=7).collect():
        text = next(r["text"] for r in odd_docs.where(F.col("doc_id") == row["doc_id"]).collect()) or ""
        assert (row["n_tokens"], row["n_bytes"]) == (count(text), len(text.encode()))
        assert count(text[: row["fit_chars"]]) <= 7


# Packing


@pytest.mark.parametrize("seed", range(6))
def test_plan_fills_sequences_without_overlap(seed):
    rng = random.Random(seed)
    capacity = 60
    counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(1, 50))}
    filled = defaultdict(list)
    seen = Counter()
    for size, first, pieces, sequence, each, offset in packing.plan_runs(dict(counts), capacity):
        assert first == seen[size]
        seen[size] += pieces
        for i in range(pieces):
            filled[sequence + i // each].append((offset + i % each * size, size))
    assert seen == counts
    for places in filled.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= capacity
    least = -(-sum(s * n for s, n in counts.items()) // capacity)
    large = sum(n for s, n in counts.items() if 2 * s > capacity)
    assert len(filled) <= 1.25 * max(least, large) + 1


def test_long_documents_are_cut_and_all_ids_are_placed(spark, vocabulary, odd_docs):
    path = vocabulary("word_bpe_49k.json")
    pieces = packing.token_pieces(odd_docs, path, capacity=512)
    rows = packing.pack(pieces, 512).collect()
    assert sum(r["length"] for r in rows) == sum(
        len(Tokenizer.from_file(path).encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in odd_docs.collect()
    )
    by_sequence = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and r["start"] == 512 * r["piece"]
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        assert sorted(places)[0][0] == 0 and sum(n for _, n in places) <= 512


# Decontamination


def test_passages_with_replaced_words_are_found_and_clean_texts_are_not(spark):
    items = [prose(100 + i, n) for i, n in enumerate((15, 30, 50, 9))]
    words = items[1].split()
    words[4], words[11], words[20] = "one", "two", "three"
    texts = [
        prose(1, 300), f"{prose(2, 50)} {items[0]} {prose(3, 50)}", f"{prose(4, 9)}, {' '.join(words).upper()}!", items[3],
        f"{prose(5, 40)} {' '.join(items[2].split()[:7])} {prose(6, 40)}", None, "", f"{items[2]} {items[0]}",
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, "short")], "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in decontaminate.find_overlaps(table(spark, texts), benchmark).collect())
    assert got == [(1, 0), (2, 1), (3, 3), (7, 0), (7, 2)]


def test_masks_hit_every_window_with_two_replaced_words():
    window = decontaminate.WINDOW
    for a in range(window):
        for b in range(a, window):
            assert any(
                all(mask[p - start] == "0" for p in (a, b) if start <= p < start + len(mask))
                for mask in decontaminate.MASKS for start in range(window - len(mask) + 1)
            )


def test_short_items_are_found_with_as_many_replaced_words_as_longer_ones(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 13)}
    texts, want = [None, "", "w1x0 and w1x0 or w1x0"], {(2, 1)}
    for n, words in items.items():
        for replaced in range(min(n, 3) + 1):
            for places in combinations(range(n), replaced):
                if n - replaced >= decontaminate.MIN_SHARE * n:
                    want.add((len(texts), n))
                changed = ["other" if i in places else word for i, word in enumerate(words)]
                texts.append(" ".join(["before", *changed, "after"]))
        if n >= 5:
            want |= {(len(texts), n), (len(texts) + 1, n)}
            texts += [" ".join(words[1:]), " ".join(words[:-1])]  # a word is missing where the text begins or ends
    benchmark = spark.createDataFrame([*((n, " ".join(w)) for n, w in items.items()), (13, None), (14, " .")], "item_id long, text string")
    docs = table(spark, texts)
    rows = decontaminate.find_overlaps(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == want and len(rows) == len(want)
    assert next((r["first_word"], r["last_word"]) for r in rows if r["doc_id"] == 2) == (0, 4)
    for n in (5, 7):  # alone, an item needs no masks of others
        alone = decontaminate.find_overlaps(docs, benchmark.where(F.col("item_id") == n)).collect()
        assert {(r["doc_id"], r["item_id"]) for r in alone} == {pair for pair in want if pair[1] == n}


# Pipeline


def test_different_texts_that_share_an_id_are_judged_one_by_one(spark, tmp_path):
    a, b, c, d = (prose(200 + i, 120) for i in range(4))
    rows = [(0, a), (1, b), (1, a), (1, c), (1, c), (None, d), (None, None), (2, c.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r["text"] or "") for r in corpus_pipeline.one_of_each(spark, docs, "").collect())
    assert kept == sorted([a, b, c, d, ""])
    spark.createDataFrame([(0, " ".join(b.split()[20:50]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = Counter(tuple(r) for r in corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect())
    assert clean == Counter(row for row in rows if row[1] != b)


# Quality


def test_held_out_accuracy(spark):
    # Good texts are prose; bad ones, made up for the test, shout, repeat or are full of signs.
    spoil = [str.upper, lambda t: " ".join([t.split()[0]] * 80), lambda t: t.replace(" ", " $$ && ")]
    texts = [spoil[i % 3](prose(i, 80)) if i % 4 == 0 else prose(i, 80) for i in range(600)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality.train(docs, labels, "quality", F.col("doc_id") < 400)
    rows = quality.score_quality(docs.where("doc_id >= 400"), model).collect()
    assert sum((r["score"] >= 0.3) == (r["doc_id"] % 4 != 0) for r in rows) >= 0.97 * len(rows)


def test_model_without_labels_scores_everything_alike(spark, odd_docs):
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    model = quality.train(odd_docs, labels, "quality")
    assert {r["score"] for r in quality.score_quality(odd_docs, model).collect()} == {0.5}


# Fingerprints


def test_equal_positions_estimate_the_weighted_similarity():
    sampler, errors = fingerprints.Sampler(512), []
    for seed in range(12):
        a = prose(seed, 60).split() * 2 + ["the"] * 20
        b = a[: 20 + 8 * seed] + prose(99, 40).split()
        x, y = Counter(a), Counter(b)
        true = sum((x & y).values()) / sum((x | y).values())
        errors.append(np.mean(sampler.signature(" ".join(a)) == sampler.signature(" ".join(b))) - true)
    assert max(map(abs, errors)) < 0.09 and abs(np.mean(errors)) < 0.03


@pytest.mark.parametrize("parts", [1, 3])
def test_edited_texts_follow_the_next_document(spark, parts):
    texts = [prose(i, i % 9) if i % 5 else None for i in range(40)]
    rows = {r["doc_id"]: r for r in fingerprints.splice_check(table(spark, texts).repartition(4), parts=parts).collect()}
    assert len(rows) == 40
    for i, text in enumerate(t or "" for t in texts):
        following = texts[(i - 1) % 40] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest(), i
        assert rows[i]["n_chars"] == len(text)
        assert (rows[i]["near_edited"] == 1) == (Counter(text.split()) == Counter(edited.split()))


# Odd and empty tables


def test_odd_and_empty_tables_give_a_row_per_document(spark, vocabulary, odd_docs, no_docs):
    word, byte = vocabulary("word_bpe_49k.json"), vocabulary("byte_bpe_50k.json")
    model = quality.fit(np.zeros((0, len(quality.STATISTICS))), np.zeros(0))
    each = {
        "licenses": licenses.scan_licenses, "shards": sharding.assign_shards, "simhash": simhash.near_duplicates,
        "counts": lambda d: token_counts.token_counts(d, byte), "scores": lambda d: quality.score_quality(d, model),
        "fingerprint": fingerprints.fingerprint, "splice": fingerprints.splice_check,
    }
    n = odd_docs.count()
    for name, operator in each.items():
        assert operator(odd_docs).count() == n, name
        assert operator(no_docs).count() == 0, name
    assert packing.pack(packing.token_pieces(no_docs, word)).count() == 0
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(no_docs, folder, word)
    assert token_files.read_token_files(spark, folder).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_overlaps(odd_docs, benchmark).count() == 0
    folder = run_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0
