"""The feature spec and the raw-to-clean training table.

``fit_feature_spec`` runs two small eager passes over the raw loans (null shares of all
columns, and the distinct values of five categorical columns); everything else is one
lazy projection, so Catalyst prunes columns and pushes the status filter into the scan.
The fitted spec (kept columns, vocabularies, feature order, reference date) is saved
beside the clean table and reused by scoring, so training and serving stay in step.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import presets
from riskloom.functions import columns as C
from riskloom.operators import cleaning

# Raw columns the engineered features and labels need; the null rule must not drop them.
NEEDED_COLUMNS = (
    "loan_status", "loan_amnt", "installment", "annual_inc", "open_acc", "total_acc",
    "revol_util", "pub_rec", "delinq_2yrs", "int_rate", "dti",
) + presets.CATEGORICAL_COLUMNS


def dummy_name(column: str, value: str) -> str:
    """``grade_b``, ``verification_status_source_verified``."""
    return f"{column}_{value}".lower().replace(" ", "_")


@dataclass
class FeatureSpec:
    """Everything training and scoring must agree on."""

    as_of: _dt.date
    dropped: list[str]
    numeric: list[str]
    engineered: list[str]
    vocabulary: dict[str, list[str]]
    has_credit_age: bool = True
    categoricals: list[str] = field(default_factory=lambda: list(presets.CATEGORICAL_COLUMNS))

    def dummies(self) -> list[tuple[str, str, str]]:
        """(dummy column, source column, value) for every kept value, in encoding order."""
        out = []
        for col in self.categoricals:
            for value in self.vocabulary.get(col, [])[1:]:
                out.append((dummy_name(col, value), col, value))
        return out

    def features(self) -> list[str]:
        return self.numeric + self.engineered + [d for d, _, _ in self.dummies()]

    def rows(self) -> list[tuple]:
        """(position, feature, kind, source, category, as_of) per model input."""
        out = []
        for name in self.numeric:
            out.append((name, "numeric", name, None))
        for name in self.engineered:
            out.append((name, "engineered", None, None))
        for name, col, value in self.dummies():
            out.append((name, "dummy", col, value))
        return [(i + 1, *r, self.as_of) for i, r in enumerate(out)]

    def to_json(self) -> str:
        return json.dumps({
            "as_of": self.as_of.isoformat(), "dropped": self.dropped, "numeric": self.numeric,
            "engineered": self.engineered, "vocabulary": self.vocabulary,
            "has_credit_age": self.has_credit_age, "categoricals": self.categoricals,
        })

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        d = json.loads(text)
        return FeatureSpec(
            as_of=_dt.date.fromisoformat(d["as_of"]), dropped=d["dropped"], numeric=d["numeric"],
            engineered=d["engineered"], vocabulary=d["vocabulary"],
            has_credit_age=d["has_credit_age"], categoricals=d["categoricals"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as a one-row table on the shared filesystem."""
        spark.createDataFrame([(self.to_json(),)], "spec string").coalesce(1) \
            .write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureSpec":
        return FeatureSpec.from_json(spark.read.parquet(path).first()["spec"])


SPEC_TABLE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("as_of", T.DateType()),
])


def spec_table(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    return spark.createDataFrame(spec.rows(), SPEC_TABLE_SCHEMA)


def _typed(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def normalized_categories(df: DataFrame) -> dict:
    """Category expressions as encoded: values as stored, except term without ``' months'``."""
    exprs = {c: F.col(c) for c in presets.CATEGORICAL_COLUMNS if c in df.columns}
    if "term" in exprs:
        exprs["term"] = C.normalize_term("term")
    return exprs


def category_values(df: DataFrame) -> DataFrame:
    """The distinct non-null values of each categorical column, as (column, value) rows."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), e.cast("string").alias("value"))
        for c, e in normalized_categories(df).items()]))
    return df.select(pairs.alias("p")).select("p.column", "p.value").where(F.col("value").isNotNull()).distinct()


def vocabulary_table(df: DataFrame) -> DataFrame:
    """Each category value with its rank in its column and its dummy column.

    Values are in code-point order, upper case before lower case; the first is the reference and
    has no dummy.
    """
    ranked = category_values(df).withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy("value")))
    kept = F.col("rank") > 1
    return ranked.select("column", "value", "rank", kept.alias("kept"),
                         F.when(kept, F.concat_ws("_", "column", "value")).alias("dummy"))


def fit_vocabulary(df: DataFrame) -> dict[str, list[str]]:
    """Sorted category values of each column, on the driver: each becomes a column of the clean table."""
    vocab: dict[str, list[str]] = {c: [] for c in normalized_categories(df)}
    for r in category_values(df).collect():
        vocab[r["column"]].append(r["value"])
    return {c: sorted(values) for c, values in vocab.items()}


def fit_feature_spec(raw: DataFrame, as_of: _dt.date = presets.AS_OF,
                     threshold: float = presets.SPARSE_NULL_THRESHOLD) -> FeatureSpec:
    """Fit the spec on raw loans: null rule over all rows, vocabularies over resolved rows."""
    return feature_spec(raw, cleaning.sparse_columns(raw, threshold), fit_vocabulary(cleaning.filter_resolved(raw)), as_of)


def feature_spec(raw: DataFrame, dropped: list[str], vocabulary: dict[str, list[str]], as_of: _dt.date) -> FeatureSpec:
    """The spec of raw loans whose sparse columns and category values are known."""
    lost = [c for c in NEEDED_COLUMNS if c in dropped]
    if lost:
        raise ValueError(f"needed columns dropped by the null rule: {lost}")
    kept = raw.drop(*dropped)
    numeric = [f.name for f in kept.schema.fields
               if f.name not in presets.REDUNDANT_COLUMNS and f.name not in presets.CATEGORICAL_COLUMNS]
    has_age = "earliest_cr_line" in kept.columns
    engineered = [e for e in presets.ENGINEERED_FEATURES if has_age or e != "credit_age_years"]
    return FeatureSpec(as_of=as_of, dropped=dropped, numeric=numeric, engineered=engineered,
                       vocabulary={c: v for c, v in vocabulary.items() if c in kept.columns}, has_credit_age=has_age)


FILE_STATS_SCHEMA = "source_file string, n_rows long, nulls map<string,long>, vocabulary map<string,array<string>>"


def file_stats(raw: DataFrame, source_file: str) -> DataFrame:
    """What the spec depends on, for each value of the column ``source_file``; additive over files.

    One scan gives the row count, the nulls of each column and the category values of resolved rows.
    """
    fields = [f for f in raw.schema.fields if f.name != source_file]
    nulls = [x for f in fields for x in (F.lit(f.name), F.count_if(C.is_missing(f"`{f.name}`", f.dataType)))]
    resolved = cleaning.resolved_condition()
    values = [x for c, e in normalized_categories(raw).items()
              for x in (F.lit(c), F.collect_set(F.when(resolved, e.cast("string"))))]
    return raw.groupBy(F.col(source_file).alias("source_file")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.create_map(*nulls).alias("nulls"), F.create_map(*values).alias("vocabulary"))


def merge_file_stats(stats: DataFrame, columns: Sequence[str],
                     threshold: float = presets.SPARSE_NULL_THRESHOLD) -> tuple[list[str], dict[str, list[str]]]:
    """The sparse columns and sorted category values of all files together."""
    n_rows = stats.agg(F.sum("n_rows")).first()[0] or 0
    nulls = {r["key"]: r["n"] for r in stats.select(F.explode("nulls")).groupBy("key").agg(F.sum("value").alias("n")).collect()}
    found = stats.select(F.explode("vocabulary")).select("key", F.explode("value").alias("value")).distinct().collect()
    vocabulary: dict[str, list[str]] = {c: [] for c in presets.CATEGORICAL_COLUMNS if c in columns}
    for r in found:
        vocabulary[r["key"]].append(r["value"])
    dropped = [c for c in columns if n_rows and nulls[c] / n_rows > threshold]
    return dropped, {c: sorted(values) for c, values in vocabulary.items()}


def engineered_columns(df: DataFrame, spec: FeatureSpec) -> list:
    exprs = {
        "loan_to_income": C.loan_to_income(),
        "credit_utilization": C.credit_utilization(),
        "payment_to_income": C.payment_to_income(),
        "has_derog": C.has_derog(),
        "credit_breadth": C.credit_breadth(),
        "credit_age_years": C.credit_age_years("earliest_cr_line", spec.as_of),
    }
    return [exprs[name].alias(name) for name in spec.engineered]


def dummy_columns(df: DataFrame, spec: FeatureSpec) -> list:
    cats = normalized_categories(df)
    out = []
    for name, col, value in spec.dummies():
        out.append(F.when(cats[col] == F.lit(value), F.lit(1)).otherwise(F.lit(0)).alias(name))
    return out


def apply_feature_spec(raw: DataFrame, spec: FeatureSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw loans to the clean training table, as one projection and two filters.

    Order of the result: ``id``, kept numerics in table order, ``is_default``, engineered
    features, dummies, then any ``carry`` columns passed through unchanged. Rows with any
    null (or NaN) among the clean columns are dropped at the end.
    """
    types = _typed(raw)
    df = raw.drop(*spec.dropped)
    df = cleaning.label_resolved(df)
    parsed = []
    for f in df.schema.fields:
        name = f.name
        if name in ("int_rate", "revol_util"):
            parsed.append(C.parse_percent(name, types[name]).alias(name))
        elif name == "emp_length":
            parsed.append(C.emp_length_years(name, types[name]).alias(name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            parsed.append(C.nan_to_null(F.col(name)).alias(name))
        else:
            parsed.append(F.col(f"`{name}`"))
    df = df.select(*parsed)
    df = df.select("*", *engineered_columns(df, spec), *dummy_columns(df, spec))
    keep = ["id"] + spec.numeric + ["is_default"] + spec.features()[len(spec.numeric):]
    # As fields of an unpacked struct: Spark would move a filter on plain columns below the projection and
    # parse the texts again for each condition.
    once = df.select(*carry, F.inline(F.array(F.struct(*keep))))
    return cleaning.drop_null_rows(once.select(*keep, *carry), subset=keep)


def preprocess(raw: DataFrame, as_of: _dt.date = presets.AS_OF) -> tuple[DataFrame, FeatureSpec]:
    spec = fit_feature_spec(raw, as_of)
    return apply_feature_spec(raw, spec), spec


def assemble_features(clean: DataFrame, spec: FeatureSpec, output: str = "features") -> DataFrame:
    """Model inputs in spec order as one ML vector column (``VectorAssembler``)."""
    return VectorAssembler(inputCols=spec.features(), outputCol=output,
                           handleInvalid="error").transform(clean)


def features_array(clean: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``id``, ``is_default`` and the spec-ordered inputs as ``array<double>``."""
    return clean.select("id", "is_default",
                        F.array(*[F.col(c).cast("double") for c in spec.features()]).alias("features"))
