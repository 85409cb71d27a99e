"""CSV records found by many tasks, against a reader that sees the whole file; notes are made up."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import types as T

from riskloom.sources import quoted_csv
from riskloom.sources.quoted_csv import numbered_records, read_quoted_csv

NOTES = ["", "plain", "a,b", 'he said "no"', "two\nlines", '"', '""\n""', "\n\n\n", " spaces ", "é\n" * 300, 'a"\n"b', "x" * 4000, ",\n,", "\r\nwindows"]


def write(path, rows, header, line_end="\n"):
    text = io.StringIO()
    writer = csv.writer(text, lineterminator=line_end)
    writer.writerow(header)
    writer.writerows(rows)
    path.write_bytes(text.getvalue().encode())


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Files are read in splits of 1,000 bytes and pieces of three lines."""
    monkeypatch.setattr(quoted_csv, "PIECE_LINES", 3)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in kept:
        spark.conf.set(key, "1000")
    yield
    for key, value in kept.items():
        spark.conf.set(key, value)


def rows_of(df):
    return sorted(tuple(v or "" for v in r) for r in df.collect())


@pytest.mark.parametrize("broadcast", [100_000, 0])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_of_a_split_file(spark, tmp_path, monkeypatch, small_splits, line_end, broadcast):
    monkeypatch.setattr(quoted_csv, "BROADCAST_PIECES", broadcast)
    rng = random.Random(4)
    rows = [(str(i), rng.choice(NOTES), rng.choice(NOTES)) for i in range(600)]
    write(tmp_path / "export.csv", rows, ["id", "note", "more"], line_end)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    found = read_quoted_csv(spark, str(tmp_path), ["id", "note", "more"])
    assert rows_of(found) == sorted(rows)
    assert rows_of(read_quoted_csv(spark, str(tmp_path), ["more"])) == sorted((r[2],) for r in rows)


def test_files_with_other_column_orders(spark, tmp_path, small_splits):
    write(tmp_path / "a.csv", [("1", "x\ny"), ("2", "")], ["id", "note"])
    write(tmp_path / "b.csv", [("z,\n", "3")], ["note", "id"])
    write(tmp_path / "c.csv", [], ["id", "note"])
    assert rows_of(read_quoted_csv(spark, str(tmp_path), ["id", "note"])) == [("1", "x\ny"), ("2", ""), ("3", "z,\n")]
    with pytest.raises(ValueError, match="no column"):
        read_quoted_csv(spark, str(tmp_path), ["id", "missing"])


def test_no_last_line_break_and_empty_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"a\nb"\n\n2,"c"')
    (tmp_path / "b.csv").write_text("")
    assert rows_of(read_quoted_csv(spark, str(tmp_path), ["id", "note"])) == [("1", "a\nb"), ("2", "c")]
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "b.csv").write_text("")
    assert read_quoted_csv(spark, str(tmp_path / "none"), ["id"]).collect() == []


def test_a_file_in_parts_is_read_like_the_whole(spark, tmp_path, small_splits):
    rng = random.Random(6)
    rows = [(str(i), rng.choice(NOTES), rng.choice(NOTES)) for i in range(300)]
    (tmp_path / "whole").mkdir()
    (tmp_path / "parts").mkdir()
    write(tmp_path / "whole" / "export.csv", rows, ["id", "note", "more"])
    lines = (tmp_path / "whole" / "export.csv").read_bytes().split(b"\n")[:-1]
    for i in range(9):  # also between the lines of one record
        part = lines[len(lines) * i // 9:len(lines) * (i + 1) // 9]
        (tmp_path / "parts" / f"part-{i}.csv").write_bytes(b"".join(x + b"\n" for x in part))
    whole, parts = (sorted((r.line, r.value, r.n_fields) for r in numbered_records(
        spark, str(tmp_path / name), 1, in_parts=name == "parts").collect()) for name in ("whole", "parts"))
    assert parts == whole and len(whole) == 300
