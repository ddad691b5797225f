"""Packed sequences against the tokenizers library, and the mix of their sources."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from heliodesk.llm import packing
from tests.llm.conftest import prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pieces(docs):
    return packing.packed(docs, VOCABULARY, 64).collect()


def ids_of(text):
    return [*Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids, packing.END]


def test_pieces_hold_every_id_once(pieces, rows):
    want = Counter((r[0], i, t) for r in rows for i, t in enumerate(ids_of(r[1])))
    got = Counter()
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        got.update((p.doc_id, p.start + i, t) for i, t in enumerate(ids))
    assert got == want


def test_sequences_are_full_and_without_gaps(pieces):
    spans = defaultdict(list)
    for p in pieces:
        spans[p.sequence_id].append((p.offset, p.offset + p.length))
    assert sorted(spans) == list(range(len(spans)))
    for number, found in spans.items():
        found.sort()
        assert found[0][0] == 0 and all(x[1] == y[0] for x, y in zip(found, found[1:]))
        assert found[-1][1] == 64 or number == len(spans) - 1


def test_sources_keep_to_their_shares_at_every_point(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_CHUNK", 70)
    rows = [(i, i, None if i % 3 else f"s{i % 5}", 20 + i * 37 % 90) for i in range(1000)]
    table = spark.createDataFrame(rows, "key long, doc_id long, source string, n long")
    placed = sorted(packing.served(table.drop("doc_id"), 256).collect(), key=lambda r: r.place)
    total, all_of, so_far, place = sum(r.n for r in placed), Counter(), Counter(), 0
    for r in placed:
        all_of[r.source] += r.n
    for r in placed:
        assert r.place == place
        place, so_far[r.source] = place + r.n, so_far[r.source] + r.n
        # A source is at most one round and one document away from its share.
        assert all(abs(so_far[s] - place * n / total) <= 256 + 110 for s, n in all_of.items())


def test_whole_sequences(spark):
    rows = [(i, prose(i, 40), "a") for i in range(9)]
    found = packing.packed(spark.createDataFrame(rows, "doc_id long, text string, source string"), VOCABULARY, 128)
    whole = {r.sequence_id: r for r in packing.sequences(found).collect()}
    stream = [i for n in range(len(whole)) for i in np.frombuffer(whole[n].ids, "<u4").tolist()]
    assert stream.count(packing.END) == 9 and len(stream) == sum(len(ids_of(r[1])) for r in rows)
    assert zlib.crc32(np.array(stream[:128], "<u4").tobytes()) == zlib.crc32(whole[0].ids)


def test_blanks_and_special_tokens_in_texts():
    encoder = packing.ByteEncoder(VOCABULARY)
    for text in [" " * 1_500_000 + "b", "a <|endoftext|> b", "\n \t\n x\x85 　é", "x" * 30_000]:
        assert [*encoder.encode(text), packing.END] == ids_of(text)


def test_empty_table(no_docs):
    assert packing.packed(no_docs, VOCABULARY).collect() == []
