"""Archive unpacking and loading on zip files built here (all content made up for the test)."""

import io
import os
import zipfile
from datetime import datetime

import pytest
from ratewise.operators.ingest import ingest_archives
from ratewise.sources import archives as archives_source
from ratewise.sources.archives import archive_lines, unpack_archives, unreadable_archives
from ratewise.sources.tables import ARCHIVE_SCHEMA

RATINGS = "1::10::4.0::100\n2::10::3.5::101\nx::10::4::102\n3::20::five::103\n\n4::30::2::104\n"
MOVIES = "10::First (1999)::Drama\n20::Second: a, b (2001)::Comedy|Drama\n10::First, again (1999)::Drama\n"


def _zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


@pytest.fixture
def archives(spark):
    good = _zip({"export/ratings.dat": RATINGS, "export/movies.dat": MOVIES})
    no_catalogue = _zip({"export/ratings.dat": "5::10::1.0::200\n"})
    truncated = good[: len(good) // 2]
    when = datetime(2024, 1, 1)
    rows = [
        (1, "a.zip", when, bytearray(good)),
        (2, "b.zip", when, bytearray(no_catalogue)),
        (3, "c.zip", when, bytearray(truncated)),
    ]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_lines_of_every_member(archives):
    lines = archive_lines(unpack_archives(archives))
    got = sorted((r["archive_id"], r["member"], r["line_no"], r["line"]) for r in lines.collect())
    expected = []
    for i, text in enumerate(RATINGS.split("\n")[:-1], 1):
        expected.append((1, "export/ratings.dat", i, text))
    for i, text in enumerate(MOVIES.split("\n")[:-1], 1):
        expected.append((1, "export/movies.dat", i, text))
    expected.append((2, "export/ratings.dat", 1, "5::10::1.0::200"))
    assert got == sorted(expected)


def test_members_longer_than_a_piece(monkeypatch):
    """Lines keep their numbers and text across pieces: other line breaks, broken UTF-8, no last LF."""
    monkeypatch.setattr(archives_source, "_BATCH_BYTES", 64)
    data = b"".join(b"%d\r\x0b\xc3\xa9 \xe2\x82\n\n" % i for i in range(500)) + b"x" * 1000 + b"\nend"  # made up
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("long.dat", data)
        archive.writestr("empty.dat", b"")
        archive.writestr("blank.dat", b"\n")
    frames = list(archives_source._unpack_one(7, "a.zip", buffer.getvalue()))
    rows = [row for frame in frames for row in zip(frame["member"], frame["line_no"], frame["line"])]
    expected = [("long.dat", i, line) for i, line in enumerate(data.decode("utf-8", "replace").split("\n"), 1)]
    assert rows == [*expected, ("blank.dat", 1, "")]
    assert max(map(len, frames)) < 20


def test_truncated_archive_is_listed(archives):
    bad = unreadable_archives(unpack_archives(archives)).collect()
    assert [(r["archive_id"], r["path"]) for r in bad] == [(3, "c.zip")]


def test_load_joins_titles_of_the_same_archive(archives):
    rows = ingest_archives(unpack_archives(archives)).collect()
    got = sorted((r["archive_id"], r["line_no"], r["user_id"], r["item_id"], r["rating"], r["title"]) for r in rows)
    assert got == [
        (1, 1, 1, 10, 4.0, "First, again (1999)"),
        (1, 2, 2, 10, 3.5, "First, again (1999)"),
        (1, 6, 4, 30, 2.0, None),
        (2, 1, 5, 10, 1.0, None),
    ]


def test_damaged_and_encrypted_archives_are_listed(spark):
    """Every archive either loads whole or is listed; none stops the load."""
    good = _zip({"export/ratings.dat": RATINGS, "export/movies.dat": MOVIES})
    # Made up: copies with one byte flipped each, and one marked as encrypted.
    damaged = [good[:i] + bytes([good[i] ^ 0xFF]) + good[i + 1 :] for i in range(0, len(good), 7)]
    flags = good.index(b"PK\x01\x02") + 8
    damaged.append(good[:6] + b"\x01" + good[7:flags] + b"\x01" + good[flags + 1 :])
    rows = [(i, f"{i}.zip", datetime(2024, 1, 1), bytearray(data)) for i, data in enumerate([good, *damaged])]
    unpacked = unpack_archives(spark.createDataFrame(rows, ARCHIVE_SCHEMA)).select("archive_id", "error").collect()
    listed = {r["archive_id"] for r in unpacked if r["error"]}
    loaded = {r["archive_id"] for r in unpacked if not r["error"]}
    assert 0 in loaded and len(damaged) in listed and len(listed) > 10 and not listed & loaded
