"""Token files against the tokenizer, on texts made up for the test."""

import os

import numpy as np
from tokenizers import Tokenizer

from tripgrid.llm import token_files
from tripgrid.llm.packing import read_vocabulary
from tripgrid.session import scratch_path

SCHEMA = "doc_id long, text string, row int, start int"
TEXTS = ["The river froze early.", None, "", "a  b\n c", "word " * 5000, "你好 \U0001f600", "one<|endoftext|>two", "The river froze early."]


def test_documents_come_back_in_order(spark):
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(50 - i, f"{text or ''} {i % 50}" if i > 9 else text, 1, 1) for i, text in enumerate(TEXTS * 40)] + [(None, "no id", 1, 1), (7, "again", 1, 1)]
    store = token_files.write_tokens(spark.createDataFrame(rows, SCHEMA), scratch_path(spark, "tokens"), read_vocabulary())
    found = sorted(store.documents(spark).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    arrays = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found)
    assert arrays == sorted((doc_id or 0, [*ids.encode(text or "", add_special_tokens=False).ids, 0]) for doc_id, text, *_ in rows)
    # A single document without the others.
    names = [r.name for r in store.files(spark).collect()]
    hits = [array.tolist() for name in names for array in token_files.TokenFile(store.folder, name).find(7)]
    assert sorted(hits) == sorted(array for doc_id, array in arrays if doc_id == 7) and len(hits) == 2


def test_an_empty_table_gives_no_files(spark):
    store = token_files.write_tokens(spark.createDataFrame([], SCHEMA), scratch_path(spark, "tokens"), read_vocabulary())
    assert store.files(spark).count() == 0 and store.documents(spark).collect() == []
