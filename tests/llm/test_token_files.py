"""Token files against the tokenizer's own encoding of each whole text."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyframe.llm.files import file_system, new_folder
from tallyframe.llm.token_files import TOKENIZER_FILE, TextEncoder, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TEXTS = [
    "One line, it's 12 words.\nAnother", None, "", " ", "a  b", "tab\tand\x1cunit", "trail \n", "\nlead", "x\n\ny", "don't 'll re",
    "<|endoftext|> in a text", "nul\0byte", "été 漢字 漢字  z", "word " * 3000 + "end", "a\r\nb", "!!! ... ?", " ' s", "n 's 't\n's",
    "Prices\n\n\tApples\tPears", "Title\n\n\nName\tPhone\tFax", "a  b\xa0c", " a\u3000b", "a\tb ",
]


def test_same_ids_as_whole_texts():
    with open(PATH, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    plain = Tokenizer.from_file(PATH)
    texts = [t or "" for t in TEXTS]
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # the second time from known pieces
        assert [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode(pa.array(texts))] == want


def test_files_read_back(spark):
    plain = Tokenizer.from_file(PATH)
    rows = [(i * 7 % 97, t, "extra") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "extra"), (3, "same id", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    folder = new_folder(spark, "tokens")
    index = write_token_files(docs, folder, PATH)
    start, want = 0, []
    for i, text, _ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, read_token_files(spark, folder).collect()), key=lambda r: r[1])
    assert got == want
    assert sum(x["tokens"] for x in index) == start
    system, path = file_system(f"{folder}/{index[0]['name']}.tokens")
    assert system.get_file_info(path).size == 2 * index[0]["tokens"]


def test_empty_table(spark):
    folder = new_folder(spark, "tokens")
    assert write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, PATH) == []
    assert read_token_files(spark, folder).count() == 0
