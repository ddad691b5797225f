"""Every stage keeps its contract towards the next, and the whole run gives token ids."""

import os

from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from heliodesk.session import shared_dir


def test_stages_keep_columns_and_take_odd_rows(spark, docs, no_docs, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name, stage in STAGES[:-1]:
        got = stage(spark, docs, tables)
        assert got.columns == docs.columns, name
        assert got.count() > 0, name
        assert stage(spark, no_docs, tables).collect() == [], name


def test_stages_keep_the_values_of_columns_named_like_their_own(spark, docs, data_root):
    names = ["score", "n_bytes", "n_removed", "kept_bytes", "own", "spans", "n_shingles", "row"]
    table = docs.drop("row").selectExpr("*", *[f"-doc_id as `{name}`" for name in names])
    for name, stage in STAGES[:-1]:
        for r in stage(spark, table, os.path.join(data_root, "sf0.001")).select("doc_id", *names).collect():
            assert all(r[c] == (None if r.doc_id is None else -r.doc_id) for c in names), name


def test_run(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = run(spark, tables).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert 20 < len({r.doc_id for r in got}) <= len(texts)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = sum(library.encode(texts[r.doc_id], add_special_tokens=False).ids == r.ids for r in got)
    assert whole > len(got) / 2  # the others lost repeated passages


def test_stages_leave_only_what_their_result_reads(spark, docs, data_root):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "heliodesk", "llm")
    stages, before = dict(STAGES), set(os.listdir(folder)) if os.path.isdir(folder) else set()
    for name in ("near_duplicates", "repeated_passages"):
        got = stages[name](spark, docs, os.path.join(data_root, "sf0.001"))
        assert len(set(os.listdir(folder)) - before) == 1, name
        assert got.count() > 0, name
        before = set(os.listdir(folder))
