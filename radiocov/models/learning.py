"""Shared training utilities: the holdout split and logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from radiocov.functions.sql import literal, named_exprs
from radiocov.sources.scratch import temporary_scratch

# Every fifth document is scored but excluded from training. The split is by document to avoid
# leakage, because samples from the same connection are correlated.
IS_HELD_OUT = "(doc_id % 5 = 0)"


def format_coefficient(value: float | None) -> str:
    """Format a coefficient as a SQL literal, rounding off digits that depend on summation order."""
    return literal(round(float(value or 0), 8))


def fit_logistic_sql(
    examples: DataFrame, label: str, features: Sequence[str], penalty: float
) -> str:
    """Fit a logistic regression and return SQL for the probability that ``label`` is true.

    ``features`` are SQL expressions, and null values are imputed with the feature's mean. Duplicate
    examples are aggregated into one weighted row before fitting. The probability is a constant
    unless both classes are present.
    """
    feature_exprs = {f"feature_{i}": f"double({sql})" for i, sql in enumerate(features)}
    weighted_examples = (
        examples.filter(f"{label} IS NOT NULL")
        .groupBy(*named_exprs(label=f"double({label})", **feature_exprs))
        .agg(*named_exprs(weight="double(count(*))"))
    )
    mean_exprs = {
        name: f"try_divide(sum({name} * weight), sum(IF({name} IS NULL, 0, weight)))"
        for name in ("label", *feature_exprs)
    }
    with temporary_scratch(examples.sparkSession) as scratch:
        train_df, means = scratch.keep_and_measure(weighted_examples, **mean_exprs)
        if means["label"] in (None, 0, 1):
            return literal(0.5 if means["label"] is None else means["label"])
        imputed_sql = ", ".join(
            f"coalesce({name}, {format_coefficient(means[name])})"
            for name in feature_exprs
        )
        vectors = train_df.withColumn(
            "features", array_to_vector(expr(f"array({imputed_sql})"))
        )
        model = LogisticRegression(weightCol="weight", regParam=penalty, tol=1e-4).fit(
            vectors
        )
    terms = (
        f"{format_coefficient(coefficient)} * coalesce({sql}, {format_coefficient(means[name])})"
        for coefficient, (name, sql) in zip(
            model.coefficients.toArray(), feature_exprs.items(), strict=True
        )
    )
    return (
        f"1 / (1 + exp(-({format_coefficient(model.intercept)} + {' + '.join(terms)})))"
    )
