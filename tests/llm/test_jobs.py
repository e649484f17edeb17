"""Jobs over a folder of tables, against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import zlib
from array import array

from tokenizers import Tokenizer

from shoplens.llm import jobs


def test_archived_pages_keep_size_digest_and_the_page_they_repeat(spark, tmp_path):
    html = {1: "<p>same</p>", 2: None, 3: "<p>same</p>", 4: "é\r\n\r\nWARC/1.0\r\n", 5: "", 6: "<p>same</p>"}
    rows = [(page, f"https://example.org/{page}", text) for page, text in html.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    expected = set()
    for page, text in html.items():
        payload = (text or "").encode()
        last = max(p for p, other in html.items() if (other or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if page == last else ("revisit", last)
        expected.add((page, len(payload), digest, *kind))
    got = jobs.page_archives(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_packed_pieces_hold_the_library_ids_and_fill_sequences_without_gaps(spark, tmp_path, vocabulary):
    texts = {1: "a few words", 2: None, 3: "long text " * 5000, 4: "", 5: "a few words", 6: "other words " * 900}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = []
    for doc, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = ids[start : start + 4096]
            expected.append((doc, piece, start, len(own), zlib.crc32(array("I", own).tobytes())))
    rows = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(r.length for r in rows) // 4096)


def test_every_fifth_document_by_checksum_is_held_out(spark):
    docs = spark.range(200).withColumnRenamed("id", "doc_id")
    held = {r.doc_id for r in docs.where(jobs.held_out()).collect()}
    assert held == {i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0}
