"""Cleaning and feature-engineering jobs over the raw loan table.

Row-level jobs are single projections or filters (narrow, no shuffle). The null rule and
the vocabularies are two small aggregates. ``preprocess_loans`` writes the clean training
table and its feature spec to the working area, a partition for each input file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets
from riskloom.functions import columns as C
from riskloom.operators import cleaning, features
from riskloom.plans.common import build_clean_loans, clean_loans, clean_rows_by_month, table
from riskloom.plans.loan_sql import DEFAULT_SQL, RESOLVED_SQL
from riskloom.sources.tables import LOANS_SCHEMA

ALL_LOAN_COLUMNS = ", ".join(f'"{f.name}"' for f in LOANS_SCHEMA.fields)


def label_resolved_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with a final outcome, with the binary default label appended."""
    return cleaning.label_resolved(table(spark, data_dir, "loans"))


LABEL_RESOLVED_LOANS_SQL = f"SELECT *, {DEFAULT_SQL} AS is_default FROM loans WHERE {RESOLVED_SQL}"


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan columns whose null share is at most 40 percent."""
    return cleaning.drop_sparse_columns(table(spark, data_dir, "loans"))


_KEPT_AFTER_NULL_RULE = [f.name for f in LOANS_SCHEMA.fields if f.name not in ("member_id", "desc")]
DROP_SPARSE_COLUMNS_SQL = "SELECT " + ", ".join(f'"{c}"' for c in _KEPT_AFTER_NULL_RULE) + " FROM loans"


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows with no missing value once the sparse columns are gone."""
    return cleaning.drop_null_rows(cleaning.drop_sparse_columns(table(spark, data_dir, "loans")))


def _complete_sql() -> str:
    conds = []
    for f in LOANS_SCHEMA.fields:
        if f.name in ("member_id", "desc"):
            continue
        cond = f'"{f.name}" IS NOT NULL'
        if f.dataType.simpleString() == "double":
            cond += f' AND NOT isnan("{f.name}")'
        conds.append(cond)
    return DROP_SPARSE_COLUMNS_SQL + " WHERE " + " AND ".join(conds)


COMPLETE_ROWS_SQL = _complete_sql()


def drop_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans without leakage, identifier, free-text, date and location columns."""
    return cleaning.drop_redundant(table(spark, data_dir, "loans"))


DROP_REDUNDANT_COLUMNS_SQL = "SELECT " + ", ".join(
    f'"{f.name}"' for f in LOANS_SCHEMA.fields if f.name not in presets.REDUNDANT_COLUMNS) + " FROM loans"


def select_kept_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 36 listed source columns in list order, skipping absent ones."""
    return cleaning.select_present(table(spark, data_dir, "loans"), presets.KEPT_COLUMNS)


SELECT_KEPT_COLUMNS_SQL = "SELECT " + ", ".join(f'"{c}"' for c in presets.KEPT_COLUMNS) + " FROM loans"


def null_na_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loans with the CSV reader's missing-value tokens turned into nulls."""
    return cleaning.null_token_to_null(table(spark, data_dir, "loans"))


def _null_tokens_sql() -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in presets.NA_TOKENS)
    cols = []
    for f in LOANS_SCHEMA.fields:
        t = f.dataType.simpleString()
        if t == "string":
            cols.append(f'CASE WHEN "{f.name}" NOT IN ({tokens}) THEN "{f.name}" END AS "{f.name}"')
        elif t == "double":
            cols.append(f'CASE WHEN NOT isnan("{f.name}") THEN "{f.name}" END AS "{f.name}"')
        else:
            cols.append(f'"{f.name}"')
    return "SELECT " + ", ".join(cols) + " FROM loans"


NULL_NA_TOKENS_SQL = _null_tokens_sql()


def parse_percent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest rate and revolving utilisation as numbers, without rescaling."""
    return table(spark, data_dir, "loans").select(
        "id", C.parse_percent("int_rate").alias("int_rate"),
        C.parse_percent("revol_util").alias("revol_util"))


def _percent_sql(c: str) -> str:
    v = f"TRY_CAST(trim(replace(trim({c}), '%', '')) AS DOUBLE)"
    return f"CASE WHEN NOT isnan({v}) THEN {v} END"


PARSE_PERCENT_FIELDS_SQL = (f"SELECT id, {_percent_sql('int_rate')} AS int_rate, "
                            f"{_percent_sql('revol_util')} AS revol_util FROM loans")


def normalize_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan term as the bare month count (``' 36 months'`` gives ``'36'``)."""
    return table(spark, data_dir, "loans").select("id", C.normalize_term("term").alias("term"))


NORMALIZE_TERM_SQL = "SELECT id, replace(trim(term), ' months', '') AS term FROM loans"


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affordability and credit-breadth ratios for every loan record."""
    return table(spark, data_dir, "loans").select(
        "id", C.loan_to_income().alias("loan_to_income"),
        C.payment_to_income().alias("payment_to_income"),
        C.credit_breadth().alias("credit_breadth"))


RATIO_FEATURES_SQL = """
SELECT id,
       CASE WHEN annual_inc > 0 THEN loan_amnt / annual_inc END AS loan_to_income,
       CASE WHEN annual_inc > 0 THEN installment * 12 / annual_inc END AS payment_to_income,
       CASE WHEN total_acc > 0 THEN open_acc / total_acc END AS credit_breadth
FROM loans
"""


def utilization_and_derog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilisation as a clipped fraction, and a flag for any public record or delinquency."""
    df = table(spark, data_dir, "loans")
    return df.select("id", C.credit_utilization(C.parse_percent("revol_util")).alias("credit_utilization"),
                     C.has_derog().alias("has_derog"))


UTILIZATION_AND_DEROG_SQL = f"""
SELECT id,
       CASE WHEN u < 0 THEN 0.0 WHEN u > 100 THEN 100.0 ELSE u END / 100.0 AS credit_utilization,
       CAST(CASE WHEN pub_rec > 0 OR delinq_2yrs > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_derog
FROM (SELECT *, {_percent_sql('revol_util')} AS u FROM loans)
"""


def credit_age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of credit history in years at 2019-01-01 (``Mmm-yyyy`` only, else null)."""
    return table(spark, data_dir, "loans").select(
        "id", C.credit_age_years("earliest_cr_line", presets.AS_OF).alias("credit_age_years"))


CREDIT_AGE_YEARS_SQL = """
SELECT id,
       CASE WHEN regexp_full_match(earliest_cr_line, '[A-Za-z]{3}-[0-9]{4}')
                 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(substr(earliest_cr_line, 1, 3))) IS NOT NULL
            THEN date_diff('day',
                   make_date(CAST(substr(earliest_cr_line, 5, 4) AS INTEGER),
                             list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                           lower(substr(earliest_cr_line, 1, 3))), 1),
                   DATE '2019-01-01') / 365.25
       END AS credit_age_years
FROM loans
"""


def fit_one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category vocabularies and dummy columns of the five categorical fields, fitted on resolved loans."""
    return features.vocabulary_table(cleaning.filter_resolved(table(spark, data_dir, "loans")))


def _vocab_sql() -> str:
    parts = []
    for col in presets.CATEGORICAL_COLUMNS:
        expr = "replace(trim(term), ' months', '')" if col == "term" else col
        parts.append(f"SELECT DISTINCT '{col}' AS \"column\", {expr} AS value FROM loans "
                     f"WHERE {RESOLVED_SQL} AND {expr} IS NOT NULL")
    return f"""
SELECT "column", value, CAST(rank AS INTEGER) AS rank, rank > 1 AS kept,
       CASE WHEN rank > 1 THEN "column" || '_' || value END AS dummy
FROM (SELECT "column", value,
             ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") AS rank
      FROM ({' UNION ALL '.join(parts)}))
"""


FIT_ONE_HOT_VOCABULARY_SQL = _vocab_sql()


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the loan table carries each column every downstream job needs."""
    result = cleaning.require_columns(table(spark, data_dir, "loans"), presets.REQUIRED_COLUMNS, "flag")
    return spark.createDataFrame([(i + 1, c, ok) for i, (c, ok) in enumerate(result)],
                                 "position int, column string, present boolean")


def merge_loan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record for each loan id: a final status wins over one of a loan still open."""
    return cleaning.merge_records(table(spark, data_dir, "loans"), "id",
                                  F.col("loan_status").isin(*presets.OPEN_STATUSES))


def add_loan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the clean table and its spec up to date after a new export has joined the loans' files.

    Earlier exports are cleaned again only if the new one changes which columns are kept or which
    categories there are. One row for each month of issue tells what it holds and whether it was cleaned.
    """
    build_clean_loans(spark, data_dir)
    return clean_rows_by_month(spark, data_dir)


def preprocess_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loans to the all-numeric training table; writes the table and its feature spec."""
    clean, _ = build_clean_loans(spark, data_dir, presets.AS_OF)
    return clean


def fit_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted feature spec: ordered model inputs, their kind, source and category."""
    _, spec = clean_loans(spark, data_dir, presets.AS_OF)
    return features.spec_table(spark, spec)


def assemble_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean loan's model inputs as one vector in spec order (as ``array<double>``)."""
    clean, spec = clean_loans(spark, data_dir, presets.AS_OF)
    return features.features_array(clean, spec)


def _preprocess_sql() -> str:
    """The clean table in SQL, for data whose vocabularies are the serving vocabularies."""
    raw_numeric = [f.name for f in LOANS_SCHEMA.fields
                   if f.dataType.simpleString() == "double" or f.name in ("int_rate", "revol_util", "emp_length")]
    raw_numeric = [c for c in raw_numeric if c not in presets.REDUNDANT_COLUMNS]

    def num(c):
        if c in ("int_rate", "revol_util"):
            return _percent_sql(c)
        if c == "emp_length":
            return ("CASE WHEN emp_length = '< 1 year' THEN 0.0 "
                    "WHEN regexp_extract(emp_length, '(\\d+)', 1) <> '' "
                    "THEN CAST(regexp_extract(emp_length, '(\\d+)', 1) AS DOUBLE) END")
        return f"CASE WHEN NOT isnan({c}) THEN {c} END"

    base = ", ".join(f"{num(c)} AS {c}" for c in raw_numeric)
    age = CREDIT_AGE_YEARS_SQL.split("SELECT id,", 1)[1].split("FROM loans")[0].strip()
    age = age.replace(" AS credit_age_years", "")
    dummies = []
    for col, values in presets.SERVING_VOCABULARY:
        expr = "replace(trim(term), ' months', '')" if col == "term" else col
        for v in values:
            dummies.append(f"CAST(CASE WHEN {expr} = '{v}' THEN 1 ELSE 0 END AS INTEGER) "
                           f"AS {features.dummy_name(col, v)}")
    cols = ["id", *raw_numeric, "is_default", *presets.ENGINEERED_FEATURES,
            *[d.rsplit(' AS ', 1)[1] for d in dummies]]
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"""
WITH r AS (SELECT *, {DEFAULT_SQL} AS is_default FROM loans WHERE {RESOLVED_SQL}),
p AS (SELECT id, {base}, is_default, earliest_cr_line, grade, home_ownership, purpose, term,
             verification_status FROM r),
e AS (SELECT *,
        CASE WHEN annual_inc > 0 THEN loan_amnt / annual_inc END AS loan_to_income,
        CASE WHEN revol_util < 0 THEN 0.0 WHEN revol_util > 100 THEN 100.0 ELSE revol_util END / 100.0
          AS credit_utilization,
        CASE WHEN annual_inc > 0 THEN installment * 12 / annual_inc END AS payment_to_income,
        CAST(CASE WHEN pub_rec > 0 OR delinq_2yrs > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_derog,
        CASE WHEN total_acc > 0 THEN open_acc / total_acc END AS credit_breadth,
        {age} AS credit_age_years,
        {", ".join(dummies)}
      FROM p)
SELECT {", ".join(cols)} FROM e WHERE {not_null}
"""


PREPROCESS_LOANS_SQL = _preprocess_sql()
