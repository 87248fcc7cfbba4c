"""Predict the probability that a user likes a movie."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from tastekin.functions.ratings import LIKE_THRESHOLD
from tastekin.learning.factors import FactorModel
from tastekin.operators.cleaning import USER_ITEM_KEY, split_holdout
from tastekin.sources.scratch import materialize


def predict_like_probabilities(
    ratings: DataFrame, pairs: DataFrame, holdout_fraction: float = 0.1
) -> DataFrame:
    """Return ``user_id, item_id, probability`` for ``pairs``.

    A factor model predicts the rating, and logistic regression calibrates it into a probability.
    The regression is fitted on ratings held out from the factor model to avoid overconfidence.
    ``ratings`` must be unique per user and movie.
    """
    train, holdout = split_holdout(ratings, holdout_fraction)
    factor_model = FactorModel.fit(train)

    def with_features(df: DataFrame) -> DataFrame:
        return factor_model.predict(df).select(
            *df.columns, array_to_vector(array("prediction")).alias("features")
        )

    examples = with_features(holdout).selectExpr(
        "features", f"double(rating >= {LIKE_THRESHOLD}) AS label"
    )
    examples = materialize(examples, "examples")
    if examples.isEmpty():
        return pairs.select(*USER_ITEM_KEY, lit(0.5).alias("probability"))
    scored = (
        LogisticRegression(regParam=1e-4).fit(examples).transform(with_features(pairs))
    )
    return scored.select(
        *USER_ITEM_KEY, vector_to_array(col("probability"))[1].alias("probability")
    )
