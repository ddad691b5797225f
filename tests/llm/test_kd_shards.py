"""Shards of near-equal bytes with gapless slots."""

import zlib
from collections import Counter, defaultdict

from heliodesk.llm.kd_shards import shard_documents


def test_every_row_gets_one_slot_in_shards_of_near_equal_bytes(docs, rows):
    docs = docs.where("length(text) < 3000 or text is null")
    rows = [r for r in rows if len(r[1] or "") < 3000]
    got = shard_documents(docs, 4).collect()
    want = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(size) == {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in got)


def test_one_text_that_fills_half_the_table_is_split(spark):
    table = spark.createDataFrame([(i, "copy" * 9 if i % 2 else f"{i:36d}") for i in range(800)], "doc_id long, text string")
    counts = Counter(r.shard for r in shard_documents(table, 8).collect())
    assert len(counts) == 8 and max(counts.values()) <= 104


def test_empty_table(no_docs):
    assert shard_documents(no_docs).collect() == []
