"""Learned views of the readings with Spark ML: climate regions of places, a
next-temperature model and a rain classifier.

Features are built with DataFrame expressions and joins (previous readings come
from the skew-safe series lag), and models are fitted by Spark ML's distributed
estimators, so training reads the whole history without collecting it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslayers.functions.clock import hours_between, ntz_micros
from obslayers.operators.sequence import previous_in_series


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & ~c.isin(float("inf"), float("-inf")), c)


def _held_out(key: Column, test_fraction: float, salt: str = "split") -> Column:
    """A deterministic split: true for about ``test_fraction`` of keys, by hash."""
    bucket = F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(10_000))
    return bucket < F.lit(int(test_fraction * 10_000))


def place_clusters(places: DataFrame, silver: DataFrame, k: int = 6, seed: int = 7
                   ) -> DataFrame:
    """Registry places grouped into ``k`` climate regions by k-means.

    Features per place: position on the unit sphere (so longitudes wrap), mean
    temperature and mean humidity of its valid readings, standardised. A missing
    feature (no readings, no longitude) is filled with the column mean and the row
    is flagged ``imputed``; every place gets a cluster.
    """
    climate = silver.groupBy("city").agg(
        F.avg(_finite(F.col("temperature_celsius").cast("double"))).alias("mean_temperature"),
        F.avg(F.col("relative_humidity_pct").cast("double")).alias("mean_humidity"),
        F.count(F.lit(1)).alias("readings"))
    lat, lon = F.radians(F.col("lat")), F.radians(F.col("lon"))
    rows = places.select("city", "lat", "lon").join(climate, "city", "left").select(
        "city", "lat", "lon", "mean_temperature", "mean_humidity",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"))
    raw = ["x", "y", "z", "mean_temperature", "mean_humidity"]
    imputed = [f"{c}_f" for c in raw]
    flag = F.lit(False)
    for c in raw:
        flag = flag | F.col(c).isNull()
    rows = rows.withColumn("imputed", flag)
    pipeline = Pipeline(stages=[
        Imputer(inputCols=raw, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select(
        "city", "lat", "lon", "mean_temperature", "mean_humidity", "readings",
        F.col("cluster").cast("int").alias("cluster"), "imputed")


def _next_reading_features(silver: DataFrame) -> DataFrame:
    base = silver.select("city", "weather_timestamp",
                         _finite(F.col("temperature_celsius").cast("double")).alias("temp"))
    base = base.where(F.col("temp").isNotNull())
    one = previous_in_series(base, "city", "weather_timestamp", ["weather_timestamp", "temp"])
    two = previous_in_series(one, "city", "weather_timestamp", ["prev_temp"], prefix="p")
    hour = F.hour("weather_timestamp") + F.minute("weather_timestamp") / 60.0
    angle = hour * F.lit(2 * 3.141592653589793 / 24.0)
    return two.where(F.col("prev_temp").isNotNull() & F.col("pprev_temp").isNotNull()).select(
        "city", "weather_timestamp", F.col("temp").alias("label"),
        F.col("prev_temp").alias("lag1"), F.col("pprev_temp").alias("lag2"),
        hours_between(F.col("prev_weather_timestamp"), F.col("weather_timestamp")).alias("gap_hours"),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"))


def next_reading_temperature_model(silver: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Predict each reading's temperature from the city's two previous readings, the
    gap since the last one and the time of day; fitted on readings before a time
    cutoff, scored on the held-out readings after it.

    Returns the held-out rows with ``predicted``, the naive ``previous`` forecast,
    and the model's held-out ``rmse`` and the naive forecast's ``baseline_rmse``.
    """
    feats = _next_reading_features(silver).withColumn("t", ntz_micros(F.col("weather_timestamp")))
    cutoff = feats.select(F.percentile_approx("t", 1.0 - test_fraction, 10_000)).scalar()
    train, test = feats.where(F.col("t") < cutoff), feats.where(F.col("t") >= cutoff)
    cols = ["lag1", "lag2", "gap_hours", "hour_sin", "hour_cos"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted",
                         regParam=0.01),
    ])
    scored = pipeline.fit(train).transform(test).checkpoint(eager=True)
    rmse = RegressionEvaluator(labelCol="label", predictionCol="predicted").evaluate(scored)
    base = RegressionEvaluator(labelCol="label", predictionCol="lag1").evaluate(scored)
    return scored.select("city", "weather_timestamp", F.col("label").alias("temperature"),
                         "predicted", F.col("lag1").alias("previous"),
                         F.lit(rmse).alias("rmse"), F.lit(base).alias("baseline_rmse"))


def rain_occurrence_classifier(silver: DataFrame, places: DataFrame,
                               test_fraction: float = 0.2) -> DataFrame:
    """Whether a reading records precipitation, from humidity, temperature, wind and
    the place's coordinates; logistic regression fitted on about 80 % of the readings
    (chosen by a hash of city and time, so the split is stable) and applied to every
    reading with a known outcome.

    Returns every scored reading with ``wet``, ``probability``, ``predicted``, the
    ``held_out`` flag and the held-out area under the ROC curve ``auc``.
    """
    rows = silver.where(F.col("precipitation_mm").isNotNull()).select(
        "city", "weather_timestamp",
        (F.col("precipitation_mm") > 0).cast("double").alias("wet"),
        F.col("relative_humidity_pct").cast("double").alias("humidity"),
        _finite(F.col("temperature_celsius").cast("double")).alias("temperature"),
        F.col("wind_speed_kmh").cast("double").alias("wind"))
    rows = rows.join(places.select("city", "lat", "lon"), "city", "left")
    held = _held_out(F.concat_ws("|", F.col("city"), F.col("weather_timestamp").cast("string")),
                     test_fraction)
    rows = rows.withColumn("held_out", held)
    raw = ["humidity", "temperature", "wind", "lat", "lon"]
    filled = [f"{c}_f" for c in raw]
    prepare = Pipeline(stages=[
        Imputer(inputCols=raw, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]).fit(rows.where(~F.col("held_out")))
    features = prepare.transform(rows)
    model = LogisticRegression(featuresCol="features", labelCol="wet", maxIter=50).fit(
        features.where(~F.col("held_out")))
    # Score with the fitted weights as a column expression: a handful of numbers,
    # evaluated in the JVM with no per-row model call.
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    margin = F.aggregate(F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w),
                         F.lit(float(model.intercept)), lambda acc, v: acc + v)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    scored = features.withColumn("probability", probability).withColumn(
        "predicted", (F.col("probability") > F.lit(0.5)).cast("int")).checkpoint(eager=True)
    auc = BinaryClassificationEvaluator(labelCol="wet", rawPredictionCol="probability").evaluate(
        scored.where(F.col("held_out")))
    return scored.select("city", "weather_timestamp", "wet", "probability",
                         F.col("predicted").cast("int").alias("predicted"), "held_out",
                         F.lit(auc).alias("auc"))
