"""Archives against the pages they were written from."""

import base64
import hashlib
import io

import zstandard

from tallyframe.llm.files import file_system, new_folder
from tallyframe.llm.web_archive import SeekableWriter, parse_record, read_archives, write_archives


def expected(rows, least=0):
    last = {}
    for page_id, html in rows:
        if page_id is not None:
            last[html or ""] = max(page_id, last.get(html or "", page_id))
    for page_id, html in rows:
        data = (html or "").encode()
        other = page_id is not None and page_id != last[html or ""] and len(data) >= least
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        yield page_id, len(data), digest, "revisit" if other else "response", last[html or ""] if other else None


def test_round_trip(spark):
    long = "<p>très long</p>\r\n\r\nWARC/1.1\r\n" * 20_000
    rows = [(9, "a"), (4, "a"), (5, ""), (6, None), (7, long), (8, long), (1, "é\0"), (1, "other"), (None, "a"), (12, "a"), (12, "a")]
    pages = spark.createDataFrame([(i, h, f"http://x/{i}?a b\r\nX: y", "z") for i, h in rows], "page_id long, html string, url string, digest string")
    for least in (0, 5):
        folder = new_folder(spark, "warc")
        got = read_archives(spark, folder, write_archives(pages, folder, least_bytes=least)).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows, least)))


def test_archive_is_plain_zstandard_of_records(spark):
    pages = spark.createDataFrame([(i, None, f"page {i} " * 9000) for i in range(9)], "page_id long, url string, html string")
    folder = new_folder(spark, "warc")
    found = 0
    for name in write_archives(pages, folder):
        system, path = file_system(f"{folder}/{name}")
        with system.open_input_file(path) as file:
            data = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
        for record in data.split(b"WARC/1.1\r\n")[1:]:
            found += parse_record(b"WARC/1.1\r\n" + record)[0]["warc-type"] == "response"
    assert found == 9


def test_frames_stay_small():
    writer = SeekableWriter(io.BytesIO(), frame_bytes=100)
    assert [writer.add(b"x" * n) for n in (40, 60, 1, 500, 1)] == [(0, 0), (0, 40), (1, 0), (2, 0), (3, 0)]


def test_empty_table(spark):
    folder = new_folder(spark, "warc")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(spark, folder, write_archives(pages, folder)).count() == 0
