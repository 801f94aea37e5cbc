"""Records of large CSV files, read by several tasks per file.

A line break inside quotes does not end a record, so a task that starts in the middle of a file must
know whether it starts inside quotes. One pass over the lines finds that for every split of the files,
a second one puts the lines together to records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark import RDD
from pyspark.sql import SparkSession

_OPEN_FIELD = r'"(?:[^"]++|"")*+\Z'
_CLOSED_FIELDS = r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+'
_OPENS = re.compile(_CLOSED_FIELDS + _OPEN_FIELD)
_STAYS_OPEN = re.compile(r'(?:[^"]++|"")*+(?:\Z|"[^,]*+,' + _CLOSED_FIELDS + _OPEN_FIELD + ")")


def ends_in_quotes(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, if one is (not) open before it."""
    if '"' not in line:
        return inside
    return (_STAYS_OPEN if inside else _OPENS).match(line) is not None


def _line_end(first_line: str) -> str:
    """How lines end in a file with this text before its first line feed."""
    header, _, rest = first_line.partition("\r")
    if rest and not ends_in_quotes(header, False):
        return "\r"
    return "\r\n" if first_line.endswith("\r") else "\n"


def _split_ends(index: int, lines: Iterator[tuple[int, str]]) -> Iterator[tuple[int, str | None, bool, bool]]:
    """The line end of the file that the split begins, if any, and whether a field is open at its end, if none or one was at its start."""
    line_end = None
    from_outside, from_inside = False, True
    for offset, line in lines:
        if offset == 0:
            line_end = _line_end(line)
        same = from_outside == from_inside
        from_outside = ends_in_quotes(line, from_outside)
        from_inside = from_outside if same else ends_in_quotes(line, from_inside)
    yield index, line_end, from_outside, from_inside


def _rest_of_record(lines: Iterator[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
    """The first lines of a split that starts inside quotes, up to the end of the record, and whether it ends here."""
    rest = []
    for _, line in lines:
        rest.append(line)
        if not ends_in_quotes(line, True):
            yield rest, True
            return
    yield rest, False


def csv_records(spark: SparkSession, path: str, split_bytes: int) -> RDD | None:
    """Every record of the CSV files at ``path`` as one string, in file order, without the header records.

    None if a file has lines that end with a carriage return alone.
    """
    lines = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n", "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes)},
    )
    ends = lines.mapPartitionsWithIndex(_split_ends).collect()
    if any(line_end == "\r" for _, line_end, _, _ in ends):
        return None
    starts, crlf_splits, inside, crlf = {}, set(), False, False
    for index, line_end, from_outside, from_inside in ends:
        if line_end:
            inside, crlf = False, line_end == "\r\n"
        starts[index] = inside
        if crlf:
            crlf_splits.add(index)
        inside = from_inside if inside else from_outside
    cut = [index for index, inside in starts.items() if inside]
    rests = dict(zip(cut, spark.sparkContext.runJob(lines, _rest_of_record, cut))) if cut else {}

    # What the last record of a split lacks lies at the start of the next split, or of several.
    missing: dict[int, list[str]] = {}
    for index in reversed(cut):
        rest, complete = rests[index]
        missing[index - 1] = rest if complete else rest + missing.pop(index, [])

    def records(index: int, lines: Iterator[tuple[int, str]]) -> Iterator[str]:
        inside = skipping = starts[index]
        header, held = False, []

        def finished(parts: list[str]) -> str:
            record = "\n".join(parts)
            # Spark reads every CRLF of a file with such line ends as a plain line break, also within quotes.
            return record.replace("\r\n", "\n").removesuffix("\r") if index in crlf_splits else record

        for offset, line in lines:
            header = header or offset == 0
            inside = ends_in_quotes(line, inside)
            if skipping:
                skipping = inside
                continue
            held.append(line)
            if inside:
                continue
            record, held = finished(held), []
            if record and not header:
                yield record if record.strip() else f'"{record}"'  # Spark drops unquoted blank records
            header = header and not record
        if held and not header:
            yield finished(held + missing.get(index, []))

    return lines.mapPartitionsWithIndex(records)
