"""Document lengths found in token files, against the documents written to them."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import token_scan


@pytest.mark.parametrize("width", [2, 4])
def test_lengths_of_written_documents(spark, tmp_path, monkeypatch, width):
    monkeypatch.setattr(token_scan, "BLOCK_BYTES", 64)
    rng = random.Random(width)
    expected = set()
    for name, end in (("a", [9]), ("b", []), ("c", [9])):
        tokens, lengths = [], [rng.choice([0, 0, 1, 5, 31, 32, 33, 400]) for _ in range(60)] + [3]
        for i, n in enumerate(lengths):
            expected.add((name, i, len(tokens), n))
            tokens += rng.choices([1, 2, 300, 2304, 65535], k=n) + ([rng.choice([9, 11])] if i < 60 else end)
        np.array(tokens, f"<u{width}").tofile(tmp_path / name)
    (tmp_path / "empty").write_bytes(b"")
    found = token_scan.count_document_tokens(spark, str(tmp_path), [9, 11], width).collect()
    assert {(r.path.rsplit("/", 1)[1], *r[1:]) for r in found} == expected
    assert len(found) == len(expected)


def test_files_without_documents(spark, tmp_path):
    (tmp_path / "one").write_bytes(b"\x01")
    assert token_scan.count_document_tokens(spark, str(tmp_path), [9]).count() == 0
    with pytest.raises(ValueError):
        token_scan.count_document_tokens(spark, str(tmp_path), [9], 3)


def test_block_of_a_file_over_two_gigabytes(tmp_path):
    at, file = 3 << 30, tmp_path / "a 100% ü"
    with file.open("wb") as out:  # takes no space up to the last tokens
        out.seek(at)
        out.write(np.array([1, 9, 1, 1], "<u2").tobytes())
    block = pa.RecordBatch.from_pylist([{"path": f"file:{file}", "length": at + 8, "at": at}])
    found = [r for batch in token_scan._find([9], 2, 1 << 20)(iter([block])) for r in batch.to_pylist()]
    assert [r["ends"] for r in found] == [[at // 2 + 1, at // 2 + 4]]
