"""URL filtering by rules and, where none fits, by two character language models.

Rules name a host and a path prefix and settle the URLs below them. The settled URLs teach two
smoothed Markov models of URL characters, one for accepted and one for rejected URLs. Each blends
contexts of two, one and no characters by how often and how variously they were continued
(Witten-Bell). Another URL is judged by the difference of its log-likelihoods for each character,
against a threshold calibrated on settled URLs that the models have not seen.

Characters are folded to 32 symbols, so the model is a list of 32**3 numbers whatever the size of
the input. It is read as a scalar subquery; scoring URLs needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import free_name, read_corpus_table

# (host, path prefix, verdict). A rule fits its host and all subdomains.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

# Symbol 0 stands for all other characters and for what comes before the URL.
_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0.-/_"
_GRAMS = 32**3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# One in so many settled URLs is kept from the models and calibrates the threshold.
_CALIBRATION = 5


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(``rule``, ``verdict``) of the longest rule that fits, or null."""
    found = F.lit(None)
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _symbols(host: Column, path: Column) -> Column:
    """Numbers of a URL's symbols; digits count as one, so that page numbers say nothing."""
    text = F.translate(F.concat(host, path), _UPPER + "123456789", _LOWER + "0" * 9)
    return F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(_SYMBOLS), c))


def _triples(symbols: str) -> Column:
    """Each symbol with the two before it, as one number."""
    def before(i: Column, n: int) -> Column:
        return F.when(i >= n, F.get(symbols, i - n)).otherwise(0)

    return F.transform(symbols, lambda c, i: before(i, 2) * 1024 + before(i, 1) * 32 + c)


def _log_ratios(settled: DataFrame) -> DataFrame:
    """One row with a list: log-likelihood ratio of accepted to rejected for each symbol triple."""
    spark = settled.sparkSession
    counts = settled.select("accepted", F.explode("triples").alias("code")).groupBy("accepted", "code").count()
    grid = spark.range(2 * _GRAMS).select((F.col("id") % 2 == 1).alias("accepted"),
                                          F.floor(F.col("id") / 2).cast("int").alias("code"))
    n = grid.join(counts, ["accepted", "code"], "left").select(
        "accepted", "code", F.coalesce("count", F.lit(0)).alias("n"),
        F.shiftright("code", 5).alias("ab"), F.col("code").bitwiseAND(1023).alias("bc"),
        F.shiftright("code", 5).bitwiseAND(31).alias("b"), F.col("code").bitwiseAND(31).alias("c"))

    def over(*keys: str):
        return Window.partitionBy("accepted", *keys)

    known = n.select(
        "accepted", "code", "n", "b",
        F.sum("n").over(over("ab")).alias("n_ab"), F.count_if(F.col("n") > 0).over(over("ab")).alias("kinds_ab"),
        F.sum("n").over(over("bc")).alias("n_bc"), F.sum("n").over(over("b")).alias("n_b"),
        F.sum("n").over(over("c")).alias("n_c"), F.sum("n").over(over()).alias("total"))
    # Each pair stands in the grid once for each of 32 symbols before it.
    chances = known.withColumn("kinds_b", F.count_if(F.col("n_bc") > 0).over(over("b")) / 32).withColumn(
        "p0", (F.col("n_c") + 1) / (F.col("total") + 32)).withColumn(
        "p1", F.expr("(n_bc + (kinds_b + 1) * p0) / (n_b + kinds_b + 1)")).withColumn(
        "p2", F.expr("(n + (kinds_ab + 1) * p1) / (n_ab + kinds_ab + 1)"))
    ratios = chances.groupBy("code").agg(F.sum(F.when(F.col("accepted"), F.log("p2")).otherwise(-F.log("p2"))).alias("r"))
    return ratios.agg(F.transform(F.array_sort(F.collect_list(F.struct("code", "r"))), lambda x: x["r"]).alias("ratios"))


def _score(triples: str, ratios: str) -> Column:
    """Mean log-likelihood ratio for each character; null for an empty URL."""
    total = F.aggregate(triples, F.lit(0.0), lambda s, code: s + F.col(ratios)[code])
    return F.when(F.size(triples) > 0, total / F.size(triples))


def _threshold(scored: DataFrame) -> DataFrame:
    """One row: the score that best parts accepted from rejected URLs, both counted alike.

    Scores are counted in steps of 0.01. The threshold lies halfway between two steps; among
    equally good ones the nearest to zero wins.
    """
    steps = scored.groupBy(F.round("score", 2).alias("at")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    order = Window.orderBy("at")
    below, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def share(kind: str) -> Column:
        return F.coalesce(F.sum(kind).over(below), F.lit(0)) / F.greatest(F.sum(kind).over(whole), F.lit(1))

    cuts = steps.select((share("no") - share("yes")).alias("gain"),
                        ((F.col("at") + F.coalesce(F.lag("at").over(order), "at")) / 2).alias("cut"))
    return cuts.agg(F.coalesce(F.max_by("cut", F.struct("gain", -F.abs("cut"))), F.lit(0.0)).alias("threshold"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to rows with a ``url``.

    ``rule`` names the longest fitting rule and gives the verdict (allow or block); without one it
    is null and the models decide by ``score`` (higher: likelier accepted). URLs without ``://``,
    null included, have no host and path; nothing speaks against them, so they are allowed. Without
    settled URLs of both kinds the models know nothing and the threshold is zero. Columns that have
    one of the added names are replaced; all rows come back.
    """
    rule, triples, ratios = (free_name(pages.columns, c) for c in ("fitting", "triples", "ratios"))
    symbols = free_name(pages.columns, "symbols")
    parts = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))).withColumn(
        rule, fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        symbols, _symbols(F.col("host"), F.col("path"))).withColumn(triples, _triples(symbols)).drop(symbols)
    settled = parts.where(F.col(rule).isNotNull()).select(
        (F.col(f"{rule}.verdict") == "allow").alias("accepted"), F.col(triples).alias("triples"),
        (F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION)) == 0).alias("kept_back"))
    model = _log_ratios(settled.where("NOT kept_back"))
    kept_back = settled.where("kept_back").withColumn("ratios", model.scalar())
    threshold = _threshold(kept_back.select("accepted", _score("triples", "ratios").alias("score")).where("score IS NOT NULL"))
    judged = parts.withColumn(ratios, model.scalar()).withColumn("score", _score(triples, ratios))
    learned = F.when(F.col("score") < threshold.scalar(), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(F.col(f"{rule}.verdict"), learned)).withColumn(
        "rule", F.col(f"{rule}.rule")).drop(rule, triples, ratios)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by which rule, or by the models' score."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
