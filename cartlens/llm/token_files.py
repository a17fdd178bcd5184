"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds one shard per task, in ascending order of doc_id:

- ``<name>.ids``: the ids of all its documents end to end, as unsigned
  little-endian integers of 2 bytes (4 if the vocabulary has more than 65,536 ids);
- ``<name>.offsets``: one 64-bit integer per document and one more: where in the
  shard the document starts, counted in ids, and where the last one ends;
- ``<name>.keys``: the documents' 64-bit doc_ids, 0 for null;
- ``shards``: a Parquet table that names the shards, with their sizes and the
  number of ids in all shards before them (``base``), a prefix sum of the sizes.

All shards are written at once.  A shard counts only once the table names it:
files of a task that was lost or run twice are never read.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import saved, text_batches, with_python

#: Words whose ids a Python worker remembers.
REMEMBERED = 500_000
#: Bytes of ids that a reading task holds at once, unless one document has more.
READ_BYTES = 4_000_000

# The characters with the Unicode property White_Space.  No token of a byte-level
# vocabulary reaches from another character into one of them.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_words = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+").findall
# Latin letters, or digits, are never split before they are merged to tokens, and always split from marks after them.
_LETTERS, _MARKS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f", '!"%&),.:;?'
_simple = re.compile(f"( ?(?:[{_LETTERS}]+|[0-9]+))([{_MARKS}]*)").fullmatch


class WordEncoder(dict[str, bytes]):
    """The ids of words as flat integers, found by the tokenizers library when a word is first asked for.

    If the model splits texts as GPT-2 does, simple words go straight to its
    merges, apart from the marks after them.
    """

    def __init__(self, model: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        parts = json.loads(model)
        split, added = parts["pre_tokenizer"] or {}, [t["content"] for t in parts["added_tokens"]]
        self.splits = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                       and not split["add_prefix_space"] and not parts["normalizer"]
                       and not any(_simple(t) or set(_MARKS) & set(t) for t in added))
        if self.splits:
            self.merges = self.tokenizer.model
            # how the model writes the bytes of each character of a simple word
            self.written = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
                            for c in map(chr, range(0x250)) if c == " " or _simple(c)}

    def pack(self, ids: list[int]) -> bytes:
        """Ids as flat integers."""
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        if not self.splits or not (found := _simple(word)):
            ids = self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif found[2]:
            ids = self[found[1]] + self[found[2]]
        else:
            ids = self.pack([t.id for t in self.merges.tokenize(word.translate(self.written))])
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """The ids of each text followed by ``end``, as flat integers."""
        last = self.pack([end])
        return [b"".join(map(self.__getitem__, _words(text or ""))) + last for text in texts]


@lru_cache(maxsize=2)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of a model, built once per Python worker."""
    return WordEncoder(model)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, folder: str, end: int, tokenizer_path: str | None = None) -> None:
    """Encode the texts of ``docs`` (long ``doc_id``, ``text``) and write them to ``folder``.

    ``folder`` must be new and in reach of all executors.  Each document ends
    with the id ``end``; a null or empty text has only that one.  Rows that
    share a doc_id follow one another in the order of the table, those without
    one come first.  An empty table gives no shards.  Other columns aren't read.
    """
    model = read_tokenizer(tokenizer_path)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    ordered = (text_batches(docs)
               .select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.monotonically_increasing_id().alias("place"))
               .repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place")
               .select("doc_id", "text", F.spark_partition_id().alias("shard")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        encoder, name = word_encoder(model), uuid.uuid4().hex
        shard, files, rows, nulls, at = None, [], 0, 0, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if shard is None:
                shard = batch.column("shard")[0].as_py()
                files = [store.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "keys")]
                files[1].write(np.array(0, "<i8").tobytes())
            keys, ids = batch.column("doc_id"), encoder.encode(batch.column("text").to_pylist(), end)
            ends = at + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // encoder.width
            files[0].write(b"".join(ids))
            files[1].write(ends.astype("<i8").tobytes())
            files[2].write(keys.fill_null(0).to_numpy().astype("<i8").tobytes())
            rows, nulls, at = rows + len(keys), nulls + keys.null_count, int(ends[-1])
        for file in files:
            file.close()
        if shard is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([name]), *[pa.array([n]) for n in (rows, nulls, at)],
                 pa.array([encoder.width], pa.int32())], ["shard", "name", "documents", "nulls", "size", "width"])

    shards = saved(ordered.mapInArrow(
        write, "shard int, name string, documents long, nulls long, size long, width int"))
    # one row per shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0))).write.parquet(f"{folder}/shards")


def _open_flat(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory, or read whole from a store without files."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder of token files.

    Returns ``doc_id``, ``start`` (number of ids before the document, over all
    shards), ``n_tokens`` and ``ids`` (unsigned little-endian 32-bit integers
    end to end).
    """
    shards = spark.read.parquet(f"{folder}/shards")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, keys = (_open_flat(store, f"{path}/{row['name']}.{kind}", form) for kind, form in
                                  (("ids", f"<u{row['width']}"), ("offsets", "<i8"), ("keys", "<i8")))
            first = 0
            while first < len(keys):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_BYTES // 4, "right")) - 1)
                data = ids[offsets[first]:offsets[last]].astype("<u4").tobytes()
                ends = ((offsets[first:last + 1] - offsets[first]) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[first:last], pa.int64(), mask=np.arange(first, last) < row["nulls"]),
                    pa.array(row["base"] + offsets[first:last], pa.int64()), pa.array(np.diff(offsets[first:last + 1]), pa.int64()),
                    pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(data)]),
                ], ["doc_id", "start", "n_tokens", "ids"])
                first = last

    with_python(shards)
    return (shards.repartition(max(1, shards.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
