"""Licence texts in a corpus, found by a digest of their canonical form.

Texts that say the same licence differ in case, punctuation, layout, spelling and in who holds the
copyright. The canonical form drops these differences; what is left is hashed and joined with the
digests of known licences. Whole texts are compared: a document as a whole, and each of its lines
as a notice of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.common import as_bytes, binary_values, read_corpus_table

# Spellings that licences use for one another, by the one kept.
_SAME = {
    b"licence": b"license", b"licences": b"licenses", b"licenced": b"licensed", b"sublicence": b"sublicense",
    b"acknowledgement": b"acknowledgment", b"analogue": b"analog", b"authorisation": b"authorization",
    b"authorised": b"authorized", b"behaviour": b"behavior", b"cancelled": b"canceled", b"favour": b"favor",
    b"fulfil": b"fulfill", b"fulfilment": b"fulfillment", b"judgement": b"judgment", b"labelled": b"labeled",
    b"modelling": b"modeling", b"organisation": b"organization", b"organisations": b"organizations",
    b"percent": b"%", b"programme": b"program", b"realise": b"realize", b"recognise": b"recognize",
    b"utilisation": b"utilization", b"whilst": b"while", b"https": b"http", b"holders": b"holder",
    b"owner": b"holder", b"owners": b"holder", b"version": b"v",
}
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 or b == 37 else 32
              for b in range(256))

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""]

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Where a licence's terms end and advice on applying it begins, which copies often leave out.
_TERMS_END = re.compile("END OF TERMS AND CONDITIONS|^ADDENDUM: How to use", re.M)


def whole_licences() -> Iterator[tuple[str, str]]:
    """The full texts in ``licence_texts``, also without what follows their terms, and the BSD licences.

    A full text does not say whether later versions are allowed, so it counts as that version only.
    """
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        yield licence, text
        if end := _TERMS_END.search(text):
            yield licence, text[:end.start()]
            if end[0].startswith("END"):
                yield licence, text[:end.end()]
    for n, title, reserved, numbered in product((2, 3), (True, False), (True, False), (True, False)):
        terms = "\n\n".join(f"{i}. {t}" if numbered else f"* {t}" for i, t in enumerate(_BSD_TERMS[:n], 1))
        yield f"BSD-{n}-Clause", (f"BSD {n}-Clause License\n\n" * title + "All rights reserved.\n\n" * reserved
                                  + _BSD.format(terms))


# Known texts by their SPDX identifier (LicenseRef- for notices without one).
KNOWN = [
    ("MIT", _MIT), ("MIT", "MIT License\n\n" + _MIT), ("MIT", "The MIT License (MIT)\n\n" + _MIT),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC), ("ISC", "ISC License\n\n" + _ISC), ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"), ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC0-1.0", "Licensed under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    *whole_licences(),
]


def _names_holder(line: bytes, words: list[bytes]) -> bool:
    """Whether a line says who holds the copyright, and is not a wrapped line on copyright."""
    if words[0] == b"c":
        return line.lstrip()[:3].lower() == b"(c)"
    return words[0] == b"copyright" and (words[1:2] in ([b"c"], [b"copyright"])
                                         or any(len(w) == 4 and w.isdigit() for w in words))


def canonical_lines(text: bytes) -> Iterator[bytes]:
    """The lines in canonical form, without blank lines and lines that name a copyright holder."""
    for line in text.replace("©".encode(), b"(c)").splitlines():
        words = line.translate(_FOLD).split()
        if words and not _names_holder(line, words):
            yield b" ".join([_SAME.get(w, w) for w in words])


def _digest(canonical: bytes) -> bytes:
    return hashlib.blake2b(canonical, digest_size=16).digest()


@F.arrow_udf(T.StructType().add("whole", "binary").add("lines", T.ArrayType(T.BinaryType())))
def _digests(texts: pa.Array) -> pa.Array:
    rows = []
    for text in binary_values(texts):
        lines = list(canonical_lines(text))
        rows.append({"whole": _digest(b" ".join(lines)) if lines else None,
                     "lines": list({_digest(line) for line in lines})})
    return pa.array(rows, pa.struct([("whole", pa.binary()), ("lines", pa.list_(pa.binary()))]))


def known_licences(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """(``licence``, ``text``) of the known licences; pass others to extend or replace them."""
    return spark.createDataFrame(KNOWN if known is None else known, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Which known licences (``licence``, ``text``) the documents (``doc_id``, ``text``) are or state.

    Returns one row for each distinct ``doc_id``: ``licence``, whose text the document is as a whole
    (the first by name, if several have that text; else null), and ``notices``, the sorted licences
    stated by a line of it. Null and blank texts have neither, and blank known texts match nothing.
    """
    digests = known.select("licence", _digests(as_bytes(F.col("text")))["whole"].alias("digest")).where(
        "digest IS NOT NULL").groupBy("digest").agg(F.min("licence").alias("licence"))
    found = docs.select("doc_id", _digests(as_bytes(F.col("text"))).alias("d"))
    parts = found.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("d.whole").alias("digest"))),
        F.transform("d.lines", lambda x: F.struct(F.lit(False).alias("whole"), x.alias("digest"))))).alias("p"))
    # Only the first part of a document without a match is kept, to keep its row.
    matched = parts.select("doc_id", "p.*").join(digests, "digest", "left").where("whole OR licence IS NOT NULL")
    return matched.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and those that its lines state."""
    return find_licences(read_corpus_table(spark, data_dir, "documents"), known_licences(spark))
