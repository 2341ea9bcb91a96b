"""Files of all encodings against Python's own decoding, cut into very small splits."""

from __future__ import annotations

import os
import random

import pytest

from vaultline.sources.text_files import read_text_files

MARKS = {"utf-8": b"\xef\xbb\xbf", "utf-16le": b"\xff\xfe", "utf-16be": b"\xfe\xff"}


def plain_lines(data: bytes) -> tuple[str, list[str] | None]:
    """The encoding and lines of a file, or no lines if its bytes do not fit its mark."""
    for encoding, mark in MARKS.items():
        if data.startswith(mark):
            try:
                text = data[len(mark):].decode(encoding)
            except UnicodeDecodeError:
                return encoding, None
            break
    else:
        try:
            encoding, text = "utf-8", data.decode()
        except UnicodeDecodeError:
            encoding, text = "cp1252", "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in data)
    lines = text.split("\n")
    return encoding, lines if lines[-1] else lines[:-1]


def made_up_files() -> dict[str, bytes]:
    r = random.Random(6)
    # Characters whose UTF-16 halves look like line ends, and some beyond the first plane.
    alphabet = "ab|é \rਊ਀ਅĊଊ一\u000b\U0001f600\U00010a0a€"
    files = {}
    for encoding, mark in MARKS.items():
        for k in range(6):
            text = "".join(r.choice(alphabet) if r.random() < 0.9 else "\n" for _ in range([3, 40, 200, 400, 600, 1_500][k]))
            files[f"{encoding}_{k}"] = mark + (text + "\n" * (k % 3)).encode(encoding)
        files[f"{encoding}_only_mark"] = mark
        files[f"{encoding}_only_ends"] = mark + "\n\n\n".encode(encoding)
        files[f"{encoding}_wrong"] = mark + "first\nsecond".encode(encoding) + b"\xff\n\n\xd8"
    files["lone_surrogate"] = b"\xff\xfe" + "a\n".encode("utf-16le") + b"\x00\xd8b\x00\n\x00"
    files |= {"plain": "one\ntwo é\r\n\nfour".encode(), "western": "café €\nx\x81\n".encode("latin-1", errors="replace") + b"\x80\x81\n",
              "empty": b"", "one_end": b"\n", "ascii": b"a,b\nc,d\n" * 100}
    return files


@pytest.mark.parametrize("split", [301, 1 << 27])
def test_lines_of_all_encodings(spark, scratch, split):
    files = made_up_files()
    for name, data in files.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", 10)
    try:
        got = read_text_files(spark, scratch)
        lines, report = got.lines.collect(), {r.file_name: tuple(r)[1:] for r in got.files.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = {name: plain_lines(data) for name, data in files.items() if data}
    assert report == {name: (encoding, len(x or ()), "bad_encoding" if x is None else "ok") for name, (encoding, x) in want.items()}
    assert sorted(map(tuple, lines)) == sorted((n, k, e, t) for n, (e, x) in want.items() for k, t in enumerate(x or (), 1))
