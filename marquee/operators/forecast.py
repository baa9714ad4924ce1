"""Revenue forecasts for upcoming movies, learned from past ones.

A ridge regression of the logarithm of revenue on that of the budget and on the language, genres
and companies. Names are hashed to a fixed number of features, so the model is learned in one
pass over any number of movies, and unseen names still get a forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C

DEFAULT_CUTOFF = dt.date(2024, 1, 1)
FEATURES = 1024
# A name in this share of the movies keeps half of the effect that its movies show.
RIDGE = 0.001


def _with_features(m: DataFrame) -> DataFrame:
    def named(kind: str, names):
        return F.transform(names, lambda name: F.concat(F.lit(f"{kind}:"), name))

    names = F.concat(named("language", F.array("language_name")), named("genre", C.split_trimmed(F.col("genres"))),
                     named("company", C.split_trimmed(F.col("production_companies"))))
    return m.withColumn("log_budget", F.log("budget")).withColumn("names", names)


def forecast_revenue(m: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, features: int = FEATURES) -> DataFrame:
    """Forecasts for silver movies of known budget released on or after ``cutoff``.

    Learns from movies of known budget and revenue released before it. Forecasts stay within the
    revenues seen there; without any such movie, the forecast is the budget. actual_revenue is
    NULL while it is unknown.

    Names that share one of the hashed ``features`` share one effect. More features keep more
    studios apart; the model is solved from a matrix of features by features, which allows up to 4,095.
    """
    funded = m.where(F.col("budget") > 0)
    learning = (_with_features(funded.where((F.col("revenue") > 0) & (F.col("release_date") < F.lit(cutoff))))
                .select(F.log("revenue").alias("log_revenue"), "log_budget", "names"))
    coming = _with_features(funded.where(F.col("release_date") >= F.lit(cutoff)))
    lowest, highest = learning.agg(F.min("log_revenue"), F.max("log_revenue")).first()
    if lowest is None:
        predicted = coming.withColumn("predicted_revenue", F.col("budget").cast("double"))
    else:
        model = Pipeline(stages=[
            HashingTF(inputCol="names", outputCol="hashed", numFeatures=features, binary=True),
            VectorAssembler(inputCols=["log_budget", "hashed"], outputCol="features"),
            LinearRegression(labelCol="log_revenue", regParam=RIDGE, standardization=False, solver="normal"),
        ]).fit(learning)
        within = F.greatest(F.least("prediction", F.lit(highest)), F.lit(lowest))
        predicted = model.transform(coming).withColumn("predicted_revenue", F.exp(within))
    return predicted.select("id", "budget", F.nullif("revenue", F.lit(0)).alias("actual_revenue"), "predicted_revenue")
