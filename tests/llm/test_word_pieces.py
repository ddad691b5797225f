"""Token ids and decoded texts against the vocabulary's own library."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from heliodesk.llm.word_pieces import WordPieces, decode, encode


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents(docs, rows, path):
    library = Tokenizer.from_file(path)
    want = Counter()
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    got = decode(encode(docs, path), path).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in got) == want


@pytest.mark.parametrize("text", ["a" * 199, "ab" * 150, "thethe" * 400, "x\u00a0y\u2003z\x1cw", "e\u0301 \u0301e I\u0307", "<|endoftext|>a<|endoftext|>", "İSTANBUL ΑΣ \u212a", "it's'll''re 12345 ..!!"])
def test_odd_words(text, path):
    assert WordPieces(path).encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_empty_table(no_docs, path):
    assert decode(encode(no_docs, path), path).collect() == []
