"""Token files for training: flat unsigned integers with 64-bit document offsets.

Documents are sorted by ``doc_id`` over range partitions. Every task encodes its share and
writes three flat little-endian files: ``<shard>.tokens`` (16-bit if the vocabulary fits,
else 32-bit), ``<shard>.offsets`` (start of each document in the shard, and the end) and
``<shard>.documents`` (the ids). ``index.json`` lists the shards in order with their base,
the number of ids in all shards before them, from prefix sums of the shard sizes.

A task that is repeated writes new files under new names; the index names only those of
attempts that succeeded, so a lost executor leaves at most files that nothing reads.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import read_table
from .files import file_system, mapped_array, new_folder
from .textarrays import text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id in the files
CACHED_PIECES = 1_000_000  # about 200 MB
BREAK = "\0"
ENDINGS = (".", ",")
# White space other than a lone space or line break between two words; RE2's own \s knows only ASCII.
IRREGULAR = (
    "[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
    r"|[ \n]{2}|\A[ \n]|[ \n]\z"
)


class TextEncoder:
    """Encodes texts to little-endian ids with a byte-level BPE tokenizer.

    Such a tokenizer never merges over the border before a lone space or line break, so a
    text can be encoded piece by piece, and pieces that recur are encoded once. Texts with
    other white space, runs of it, or special tokens are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = "<u2" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(definition)
        before = parts["pre_tokenizer"] or {}
        self.by_piece = parts["normalizer"] is None and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
        self.by_piece = self.by_piece and before.get("use_regex", True)
        line_break = self._ids("\n")
        self.line_break = line_break[0]
        self.by_piece = self.by_piece and len(line_break) == 1
        self.endings = {x: self._ids(x).tobytes() for x in ENDINGS}
        self.known = {"": b"", "\n": line_break.tobytes()}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _in_pieces(self, texts: pa.Array, plain: list[str]) -> list[bool]:
        if not self.by_piece:
            return [False] * len(plain)
        irregular = pc.match_substring_regex(texts, IRREGULAR).to_pylist()
        return [not (i or BREAK in t or any(x in t for x in self.special)) for i, t in zip(irregular, plain, strict=True)]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces; new ones are encoded together, a line break between each two.

        A full stop or comma after a letter is a token of its own, so words are known without it.
        """
        stems = [p[:-1] if p[-1:] in ENDINGS and p[-2:-1].isalpha() else p for p in pieces]
        found = list(map(self.known.get, stems))
        new = list({s for s, ids in zip(stems, found) if ids is None})
        if new:
            ids = self._ids("\n".join(new))
            width, raw = ids.itemsize, ids.tobytes()
            ends = [*(np.flatnonzero(ids == self.line_break) * width).tolist(), len(raw)]
            added = {s: raw[a:b] for s, a, b in zip(new, [0, *(x + width for x in ends)], ends)}
            if len(self.known) < CACHED_PIECES:  # words seen first are mostly the frequent ones
                self.known.update(added)
            found = [added[s] if ids is None else ids for s, ids in zip(stems, found)]
        return [ids if s is p else ids + self.endings[p[-1]] for p, s, ids in zip(pieces, stems, found)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; none of them may be null."""
        plain = texts.to_pylist()
        in_pieces = self._in_pieces(texts, plain)
        marked = pc.replace_substring(texts.filter(pa.array(in_pieces, pa.bool_())), " ", BREAK + " ")
        lists = pc.split_pattern(pc.replace_substring(marked, "\n", BREAK + "\n" + BREAK), BREAK)
        coded = lists.flatten().dictionary_encode()
        found = self._look_up(coded.dictionary.to_pylist())
        width = np.dtype(self.kind).itemsize
        sizes = np.array([len(x) for x in found], np.int64) // width
        begins = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        place = np.repeat(begins[codes] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        ids = np.frombuffer(b"".join(found), self.kind)[place].tobytes()
        borders = np.concatenate([[0], ends])[np.cumsum([0, *pc.list_value_length(lists).to_pylist()])] * width
        pieced = (ids[a:b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True))
        return [next(pieced) if p else self._ids(t).tobytes() for t, p in zip(plain, in_pieces, strict=True)]


_encoders: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """The worker's encoder of this tokenizer, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> list[dict]:
    """Encode ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order into files in ``folder``.

    ``end_id`` follows every document. A null text is empty and gives the end id alone; rows
    that share a ``doc_id`` are ordered by text, null ids come first. Other columns are
    ignored. Returns the index: one entry for each shard with ``name``, ``documents``,
    ``tokens`` and ``base``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        system, path = file_system(folder)
        end = np.array([end_id], encoder.kind).tobytes()
        name, counts, ids = uuid.uuid4().hex, [np.zeros(1, np.int64)], []
        with system.open_output_stream(f"{path}/{name}.tokens") as stream:
            for batch in batches:
                for part in text_slices(batch, "text", 8_000_000):
                    encoded = encoder.encode(pc.fill_null(part.column("text"), ""))
                    for x in encoded:
                        stream.write(x + end)
                    counts.append(np.array([len(x) for x in encoded], np.int64) // len(end) + 1)
                    ids.append(part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
        if not ids:
            return
        offsets, ids = np.cumsum(np.concatenate(counts)), np.concatenate(ids)
        for kind, values in (("offsets", offsets), ("documents", ids)):
            with system.open_output_stream(f"{path}/{name}.{kind}") as stream:
                stream.write(values.astype("<i8").tobytes())
        row = {"name": name, "kind": encoder.kind, "first": ids[0], "documents": len(ids), "tokens": offsets[-1]}
        yield pa.RecordBatch.from_pylist([row])

    rows = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "name string, kind string, first bigint, documents bigint, tokens bigint")
        .collect()  # one row for each task
    )
    index, base = [], 0
    for row in sorted(rows, key=lambda r: r["first"]):
        index.append({"name": row["name"], "kind": row["kind"], "documents": row["documents"], "tokens": row["tokens"], "base": base})
        base += row["tokens"]
    system, path = file_system(folder)
    with system.open_output_stream(f"{path}/index.json") as stream:
        stream.write(json.dumps(index).encode())
    return index


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document in the files of ``folder``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the end id and
    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    system, path = file_system(folder)
    with system.open_input_stream(f"{path}/index.json") as stream:
        index = json.loads(stream.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                tokens, offsets, ids = (
                    mapped_array(f"{folder}/{shard['name']}.{part}", kind)
                    for part, kind in (("tokens", shard["kind"]), ("offsets", "<i8"), ("documents", "<i8"))
                )
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.asarray(ids), pa.int64(), mask=np.asarray(ids == NO_ID)),
                        pa.array(offsets[:-1] + shard["base"], pa.int64()),
                        pa.array(np.diff(offsets), pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = spark.createDataFrame([(x["name"], x["kind"], x["base"]) for x in index], "name string, kind string, base bigint")
    return shards.repartition(max(1, len(index))).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and describe each document as read back.

    ``tokenizer_file`` defaults to the 50k byte-level BPE in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = new_folder(spark, "tokens")
    write_token_files(read_table(spark, base, "documents"), folder, tokenizer_file)
    return read_token_files(spark, folder)
