"""Logistic regression, shared by the classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, exp, get, lit

from tollbook.functions.logic import array_literal
from tollbook.workspace import checkpoint_with_aggregates


def fit_and_score(
    df: DataFrame,
    label: Column,
    numeric_cols: Sequence[str],
    category_col: str | None = None,
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit a logistic regression on the boolean `label` and add the predicted probability to all rows as `score`.

    The features are `numeric_cols` and an optional `category_col` of small non-negative integers. Rows with
    a null label are scored but excluded from training. If either class has no examples, no model is fitted
    and every row gets the smoothed base rate.
    """
    df, counts = checkpoint_with_aggregates(
        df.withColumn("label", label.cast("double")),
        examples=count("label"),
        positives=count_if(col("label") == 1),
    )
    if not 0 < counts["positives"] < counts["examples"]:
        return df.withColumn(
            "score", lit((counts["positives"] + 1) / (counts["examples"] + 2))
        )

    train_df = df.filter(col("label").isNotNull())
    input_cols = list(numeric_cols)
    if category_col:
        encoder = OneHotEncoder(
            inputCol=category_col, outputCol="indicators", dropLast=False
        )
        train_df = encoder.fit(train_df).transform(train_df)
        input_cols = [*numeric_cols, "indicators"]
    train_df = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=reg_param).fit(train_df)

    # Score with a column expression to stay in whole-stage codegen and avoid building a feature vector per row.
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (col(name) * weight for name, weight in zip(numeric_cols, weights)),
        lit(model.intercept),
    )
    if category_col:
        category_weights = array_literal(weights[len(numeric_cols) :], "double")
        log_odds += coalesce(get(category_weights, col(category_col)), lit(0.0))
    return df.withColumn("score", 1 / (1 + exp(-log_odds)))
