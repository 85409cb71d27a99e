"""Lending-policy bands, verification checks and policy-text lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import presets
from riskloom.functions import columns as C


# Characters of policy text that may travel with the query plan.
MAX_PLAN_TEXT = 1_000_000


def policy_bands(loans: DataFrame) -> DataFrame:
    """Per loan: bands for debt burden, rate, utilisation, loan size, derogatory marks and
    the score floor of its grade. A null input gives a null band."""
    rate = C.parse_percent("int_rate")
    util = C.parse_percent("revol_util")
    lti = C.loan_to_income()
    rate_flag = F.when(rate > presets.RATE_FLAGS[0][0], F.lit(presets.RATE_FLAGS[0][1])) \
        .when(rate > presets.RATE_FLAGS[1][0], F.lit(presets.RATE_FLAGS[1][1])) \
        .when(rate.isNotNull(), F.lit("none"))
    marks = F.col("pub_rec") + F.col("delinq_2yrs")
    derog = F.when(marks >= 2, F.lit("senior review")).when(marks >= 1, F.lit("document")) \
        .when(marks.isNotNull(), F.lit("none"))
    floors = F.create_map(*[x for g, f in presets.FICO_FLOORS for x in (F.lit(g), F.lit(f))])
    floor = floors[F.col("grade")]
    fico = F.col("fico_range_low")
    fico_check = (F.when(F.col("grade") == "G", F.lit("ok"))
                  .when(floor.isNotNull() & fico.isNotNull(),
                        F.when(fico < floor, F.lit("below_floor")).otherwise(F.lit("ok"))))
    return loans.select(
        "id", C.band(F.col("dti"), presets.DTI_BANDS).alias("dti_band"), rate_flag.alias("rate_flag"),
        C.band(util, presets.UTILIZATION_BANDS).alias("util_band"),
        C.band(lti, presets.LTI_BANDS).alias("lti_band"), derog.alias("derog_action"),
        fico_check.alias("fico_check"))


def verification_check(loans: DataFrame) -> DataFrame:
    """Required income-verification level by amount and grade, and whether the actual one is lower."""
    amt, grade = F.col("loan_amnt"), F.col("grade")
    required = (F.when((amt > 25000) | grade.isin("E", "F", "G"), F.lit("Verified"))
                .when((amt >= 10000) | grade.isin("C", "D"), F.lit("Source Verified"))
                .when(amt.isNotNull() | grade.isNotNull(), F.lit("Not Verified")))
    levels = F.array(*[F.lit(v) for v in presets.VERIFICATION_LEVELS])
    actual = F.col("verification_status")
    a_pos, r_pos = F.array_position(levels, actual), F.array_position(levels, required)
    escalate = F.when((a_pos > 0) & (r_pos > 0), a_pos < r_pos)
    return loans.select("id", required.alias("required_level"), actual.alias("actual_level"),
                        escalate.alias("needs_escalation"))


def clean_corpus(documents: DataFrame) -> DataFrame:
    """One stripped text per policy document, with its length in characters."""
    text = C.strip("text")
    return documents.select("name", text.alias("text"), F.char_length(text).cast("int").alias("n_chars"))


def _hits(names: DataFrame, keywords: DataFrame) -> DataFrame:
    """Policies (name) whose keywords lie in the lower-cased factor names ``f``."""
    # All substrings of the short names, so that keywords are found by an equality join.
    parts = F.flatten(F.transform(F.sequence(F.lit(1), F.length("f") + 1), lambda start: F.transform(
        F.sequence(F.lit(0), F.length("f") + 1 - start), lambda n: F.substring("f", start, n))))
    return (names.select("f", F.explode(F.array_distinct(parts)).alias("keyword"))
            .join(keywords, "keyword").select("f", F.col("doc_name").alias("name")))


def _policies_of(df: DataFrame, names: Sequence[str], keywords: DataFrame, documents: DataFrame, general: str,
                 missing_text: str) -> tuple[dict[str, list[str]], dict[str, str]] | None:
    """The policies of each lower-cased name, and the section of each policy; None if the texts are long."""
    lowered = df.sparkSession.createDataFrame([(n,) for n in sorted({n.lower() for n in names})], "f string")
    matches: dict[str, list[str]] = {}
    for r in _hits(lowered, keywords).distinct().collect():
        matches.setdefault(r["f"], []).append(r["name"])
    wanted = sorted({general, *(name for found in matches.values() for name in found)})
    texts = documents.where(F.col("name").isin(wanted))
    if (texts.agg(F.sum(F.length("text"))).first()[0] or 0) > MAX_PLAN_TEXT:
        return None
    known = {r["name"]: r["text"] for r in clean_corpus(texts).select("name", "text").collect()}
    return matches, {name: f"--- {name} ---\n{missing_text if known.get(name) is None else known[name]}" for name in wanted}


def _attached(df: DataFrame, factors: Column, matches: dict[str, list[str]], sections: dict[str, str], general: str) -> DataFrame:
    of_name = F.create_map(*[x for f, found in matches.items() for x in (F.lit(f), F.array(*map(F.lit, found)))]) \
        if matches else F.create_map().cast("map<string,array<string>>")
    section = F.create_map(*[F.lit(x) for pair in sections.items() for x in pair])
    found = F.array_sort(F.array_distinct(F.flatten(F.transform(factors, lambda f: F.coalesce(
        F.try_element_at(of_name, F.lower(f)), F.array().cast("array<string>"))))))
    return df.withColumn("documents", F.when(F.size(found) > 0, found).when(factors.isNotNull(), F.array(F.lit(general)))).withColumn(
        "policy_text", F.array_join(F.transform("documents", lambda name: F.element_at(section, name)), "\n\n"))


def with_policies(df: DataFrame, factors: Column, keywords: DataFrame, documents: DataFrame,
                  general: str = presets.GENERAL_POLICY, missing_text: str = presets.MISSING_POLICY_TEXT,
                  names: Sequence[str] = ()) -> DataFrame:
    """Add ``documents`` and ``policy_text``, the policies that apply to a list of factor names.

    A document matches when one of its keywords is a substring of a lower-cased factor.
    Matches are distinct and sorted by name; with none, the general policy applies. Each
    section is ``--- name ---``, a newline and the stripped text (or a placeholder when the
    document is absent); sections are separated by a blank line. Rows whose list is null get nulls.

    With ``names``, all names that factors can have, their policies are looked up beforehand, and rows are
    neither read twice nor shuffled. Without them, or where the texts are long, policies are looked up
    once for each distinct list.
    """
    if names:
        found = _policies_of(df, names, keywords, documents, general, missing_text)
        if found:
            return _attached(df, factors, *found, general)
    df = df.withColumn("_factors", factors)
    lists = df.where(F.col("_factors").isNotNull()).select("_factors").distinct()
    words = lists.select("_factors", F.explode("_factors").alias("factor")).select("_factors", F.lower("factor").alias("f"))
    hits = _hits(words.select("f").distinct(), keywords)
    named = (lists.join(words.join(hits, "f").select("_factors", "name").distinct(), "_factors", "left")
             .select("_factors", F.coalesce("name", F.lit(general)).alias("name")))
    text = F.coalesce("text", F.lit(missing_text))
    section = F.struct("name", F.concat(F.lit("--- "), F.col("name"), F.lit(" ---\n"), text).alias("section"))
    found = (named.join(clean_corpus(documents).select("name", "text"), "name", "left")
             .groupBy("_factors").agg(F.sort_array(F.collect_list(section)).alias("_s"))
             .select("_factors", F.col("_s.name").alias("documents"),
                     F.array_join("_s.section", "\n\n").alias("policy_text")))
    return df.join(found, "_factors", "left").drop("_factors")
