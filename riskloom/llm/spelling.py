"""Spelling variants: words that differ by one letter, and the frequent form each stands for.

Words are written into two tries, one forward and one from their last letter, and the nodes of both are
numbered. Leaving out a letter of a word leaves a prefix and a suffix, a pair of two node numbers. Two
words are one letter apart exactly if they meet in such a pair: both by leaving out a letter (one
replaced), or one by leaving out a letter and the other by being cut at that place (one inserted).
A pair holds at most one word for each letter of the alphabet, so no group of words grows large.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.common import as_bytes, cut_lineage

MIN_LETTERS = 7
MIN_OCCURRENCES = 2
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 10

_COUNTED_WORDS = 100_000  # in a task's memory before they are passed on
_PATHS = pa.list_(pa.int64())


def _count(min_letters: int):
    letters = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                               pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:  # one by one, as a list would double the batch
                counts.update(letters.findall(text.as_py().lower().decode()))  # bytes: only A-Z change
                if len(counts) >= _COUNTED_WORDS:
                    yield found()
                    counts.clear()
        yield found()

    return run


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """Words of the documents (``text``) and how often they occur, as ``word`` and ``n``.

    A word is a whole run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    Null texts have no words; repeated rows count again.
    """
    texts = docs.select(as_bytes(F.col("text")).alias("text"))
    counts = texts.mapInArrow(_count(min_letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences)


def _node_paths(words: Iterable[str], letters: int, last: str, path: list[int]) -> Iterator[tuple[int, str, list[int]]]:
    """Number the trie nodes along each of the sorted words.

    A node's number is the place of its letter when all words are written one after another: that of the
    first word that passes through the node. Starts after ``letters`` letters, with the path of the word
    before; gives the letters so far, the word and its path each time.
    """
    path = list(path)
    for word in words:
        shared = len(commonprefix((last, word)))
        path[shared:] = range(letters + shared + 1, letters + len(word) + 1)
        letters, last = letters + len(word), word
        yield letters, word, path


def number_trie_nodes(words: DataFrame, column: str, nodes: str) -> DataFrame:
    """Add ``nodes``: the numbers of the trie nodes along the different words of ``column``.

    The list starts with the root, 0; its last number stands for the word and grows in code-point order.
    Each task numbers a range of the sorted words. All it needs of the ranges before is how many letters
    they have and the path of their last word, so that is all the driver sees of each.
    """
    ranges = cut_lineage(words.repartitionByRange(column).sortWithinPartitions(column))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = None
        for end in _node_paths((w for b in batches for w in b[column].to_pylist()), 0, "", []):
            pass
        if end:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (TaskContext.get().partitionId(), *end)],
                                             names=["range", "letters", "word", "path"])

    starts, letters, last, path = {}, 0, "", []
    for end in sorted(ranges.select(column).mapInArrow(
            ends, "range long, letters long, word string, path array<long>").collect()):
        starts[end["range"]] = letters, last, path
        shared = len(commonprefix((last, end["word"])))
        path = path[:shared] + [letters + node for node in end["path"][shared:]]
        letters, last = letters + end["letters"], end["word"]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = starts.get(TaskContext.get().partitionId(), (0, "", []))
        for batch in batches:
            paths = []
            for *start, path in _node_paths(batch[column].to_pylist(), *start):
                paths.append([0, *path])
            if paths:
                start = [*start, path]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, _PATHS)],
                                                 names=[*batch.schema.names, nodes])

    return ranges.mapInArrow(
        numbered, T.StructType([*ranges.schema, T.StructField(nodes, T.ArrayType(T.LongType()))]))


def near_words(words: DataFrame) -> DataFrame:
    """For each of the different words (``word``, ``n``): its number, near words and the best of them.

    Near words differ by exactly one inserted, deleted or replaced code point. Returns ``word``, ``n``,
    ``id``, ``n_near`` and ``best`` (``n`` and negative id of the most frequent near word, the first in
    code-point order among equals; null if there is none).
    """
    forward = number_trie_nodes(words.select("word", "n", F.reverse("word").alias("turned")), "word", "heads")
    both = cut_lineage(number_trie_nodes(forward, "turned", "tails").select(
        "word", "n", F.element_at("heads", -1).alias("id"), "heads", F.reverse("tails").alias("tails")))

    letters = F.split("word", "")
    # At place i, heads[i] is what comes before and tails[i] what follows.
    cut = F.transform("heads", lambda head, i: F.struct(
        head.alias("head"), F.get("tails", i).alias("tail"), F.lit(True).alias("shorter"), F.lit(False).alias("joins")))
    # Leaving out any letter of "ee" gives the same word, so only the first one joins a shorter word.
    skipped = F.transform(F.slice("tails", F.lit(2), F.size("tails") - 1), lambda tail, i: F.struct(
        F.get("heads", i).alias("head"), tail.alias("tail"), F.lit(False).alias("shorter"),
        ((i == 0) | (F.get(letters, i) != F.get(letters, i - 1))).alias("joins")))
    pairs = both.select("n", (-F.col("id")).alias("rank"), F.explode(F.concat(cut, skipped)).alias("at"))
    met = pairs.groupBy("at.head", "at.tail").agg(
        F.collect_list(F.struct("n", "rank", "at.shorter", "at.joins")).alias("words")).where(F.size("words") > 1)

    def near(one, other):
        return (one["rank"] != other["rank"]) & F.when(one["shorter"], other["joins"]).when(
            other["shorter"], one["joins"]).otherwise(True)

    links = met.select("words", F.explode("words").alias("one")).select(
        F.col("one.rank"), F.filter("words", lambda other: near(F.col("one"), other)).alias("near"))
    best = links.where(F.size("near") > 0).select("rank", F.size("near").alias("n"), F.array_max("near").alias("top")).groupBy(
        (-F.col("rank")).alias("id")).agg(F.sum("n").alias("n_near"), F.max(F.struct("top.n", "top.rank")).alias("best"))
    return both.select("word", "n", "id").join(best, "id", "left").select(
        "word", "n", "id", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best")


def group_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Assign misspelt words (``word``, ``n``) to the frequent form they stand for.

    A word's ``form`` is its near word of largest ``n`` (the first in code-point order among equals), if
    that is at least ``form_ratio`` times as frequent, else null. ``root`` follows the forms to the last;
    without a form it is the word itself. Returns ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words must differ from each other, as those of ``count_words`` do. An empty table gives an empty table.
    """
    if form_ratio < 2:
        raise ValueError("form_ratio must be 2 at least, so that forms lead to an end")
    near = cut_lineage(near_words(words).withColumn(
        "form_id", F.when(F.col("best.n") >= form_ratio * F.col("n"), -F.col("best.rank"))))
    roots = near.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id"))
    while True:  # each turn doubles the steps taken; a form is ten times as frequent, so few are needed
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        if roots.join(further, "root_id").isEmpty():
            break
        roots = cut_lineage(roots.join(further, "root_id", "left").select(
            "id", F.coalesce("next_id", "root_id").alias("root_id")))
    forms = near.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    ends = near.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    return near.join(forms, "form_id", "left").join(roots.join(ends, "root_id"), "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
