"""Token files: an exact round trip against the tokenizers library, and the files' layout."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from cartlens.llm.token_files import WordEncoder, read_token_files, read_tokenizer, write_token_files

# Made-up texts: white space of all kinds, a special token's own text, scripts, repeated and missing ids.
TEXTS = [None, "", " ", "one two", "  two\n \n spaces\t\tand  tabs ", "a   b　c \x1c  d!\x1c!", "it's <|endoftext|> here",
         "漢字 🙂 é́ ½²", "word, " * 5000, "x" * 20_000, "\n\n\n", "one two", "trailing  "]
ROWS = [*[(i * 7 % 13, t, "kept out", 0) for i, t in enumerate(TEXTS)], (3, "same id", "x", 1), (None, "no id", None, None), (None, None, None, None)]


def test_files_hold_what_the_library_gives(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, ids string, start int").repartition(5)
    folder = f"{tmp_path}/tokens"
    write_token_files(docs, folder, end=2)
    found = read_token_files(spark, folder).orderBy("start").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted((doc_id is not None, doc_id or 0, [*library.encode(text or "", add_special_tokens=False).ids, 2])
                      for doc_id, text, *_ in ROWS)
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in found]
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, i) for r, i in zip(found, ids, strict=True)) == expected
    assert [r["doc_id"] for r in found[:2]] == [None, None]
    assert [r["doc_id"] for r in found[2:]] == sorted(r["doc_id"] for r in found[2:])
    assert [r["n_tokens"] for r in found] == list(map(len, ids))
    assert [r["start"] for r in found] == [0, *np.cumsum(list(map(len, ids)))[:-1]]


def test_shards_can_be_mapped_into_memory(spark, tmp_path):
    folder = f"{tmp_path}/tokens"
    write_token_files(spark.createDataFrame([(i, f"document {i}") for i in range(50)], "doc_id long, text string"), folder, end=2)
    total = 0
    for shard in spark.read.parquet(f"{folder}/shards").orderBy("shard").collect():
        ids = np.memmap(f"{folder}/{shard['name']}.ids", "<u2", "r")
        offsets = np.memmap(f"{folder}/{shard['name']}.offsets", "<i8", "r")
        assert offsets[0] == 0 and offsets[-1] == len(ids) and len(offsets) == shard["documents"] + 1
        assert (ids[offsets[1:] - 1] == 2).all()
        assert shard["base"] == total
        total += len(ids)


def test_an_empty_table_gives_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/tokens", end=2)
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == 0


def test_a_word_is_encoded_once_whatever_marks_follow_it():
    # made-up words: plain ones, and those whose marks or letters belong together
    texts = ["harbour, harbour. (harbour) 12% 12, día: día. don't. &. a_b, x²? Ⅷ. é́. <|endoftext|>."]
    encoder = WordEncoder(read_tokenizer())
    ids = np.frombuffer(encoder.encode(texts, 2)[0], "<u2").tolist()
    assert ids == [*encoder.tokenizer.encode(texts[0], add_special_tokens=False).ids, 2]
    assert {" harbour", " 12", " día"} <= set(encoder)
