"""Models trained on trips with Spark's own aggregates and MLlib.

Splits into training and held-out rows use a hash of a row key, so they do
not depend on partitioning.  Each trainer returns a small table of held-out
metrics (and, for the forecast and clustering, its predictions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import duration_seconds
from farebox.sources.files import materialize

#: Trips of the city's own hourly shape that are added to each zone's, so that a few trips do not make a shape.
PRIOR_TRIPS = 50
#: Trips that one task keeps in memory while trees are grown.
TRIPS_PER_TASK = 1_000_000


def _holdout(key_cols: list[str], share: float = 0.2, seed: int = 7):
    h = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed)), F.lit(1000))
    return h < F.lit(int(share * 1000))


def fare_tariff_fit(clean_ops: DataFrame) -> DataFrame:
    """Least-squares base fare and per-mile rate: fare = base + rate x miles.

    Uses Spark's mergeable second-moment aggregates (covariance and
    variance), numerically stable and computed in one pass.
    """
    rows = clean_ops.where(F.col("fare_amount").isNotNull() & F.col("trip_distance").isNotNull())
    m = rows.agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("mx"), F.avg("fare_amount").alias("my"),
        F.covar_pop("trip_distance", "fare_amount").alias("cxy"),
        F.var_pop("trip_distance").alias("vx"), F.var_pop("fare_amount").alias("vy"))
    slope = F.col("cxy") / F.col("vx")
    return m.select(
        "trips",
        (F.col("my") - slope * F.col("mx")).alias("base_fare"),
        slope.alias("per_mile"),
        (F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"))


def _metrics_frame(spark, rows: list[tuple[str, float]]):
    return spark.createDataFrame([(k, float(v)) for k, v in rows], "metric string, value double")


def tip_classifier(clean_ops: DataFrame, seed: int = 7) -> DataFrame:
    """Logistic regression predicting a positive tip from payment type, pickup
    hour, pickup and dropoff zones (one-hot) and distance.  Returns held-out
    area under ROC, accuracy, base rate and split sizes."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    data = (clean_ops.where(F.col("tip_amount").isNotNull())
            .select("trip_id", F.col("payment_type").cast("string").alias("pay"),
                    F.col("pickup_hour").cast("string").alias("hour"),
                    F.col("pickup_location_id").cast("string").alias("pu"),
                    F.col("dropoff_location_id").cast("string").alias("do"),
                    "trip_distance", (F.col("tip_amount") > 0).cast("double").alias("label")))
    test_flag = _holdout(["trip_id"])
    train, test = data.where(~test_flag), data.where(test_flag)
    cats = ["pay", "hour", "pu", "do"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["trip_distance"], outputCol="features"))
    stages.append(LogisticRegression(maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    pred = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(pred)
    stats = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                     F.avg("label").alias("base"), F.count(F.lit(1)).alias("n")).first()
    n_train = train.count()
    return _metrics_frame(clean_ops.sparkSession, [
        ("test_auc", auc), ("test_accuracy", stats["acc"] or 0.0), ("test_tipped_share", stats["base"] or 0.0),
        ("train_rows", n_train), ("test_rows", stats["n"])])


def in_bounded_tasks(trips: DataFrame) -> DataFrame:
    """``trips`` in tasks of about ``TRIPS_PER_TASK`` at most.  A few columns of many trips make small files, which
    would be read by few tasks."""
    tasks = -(-trips.count() // TRIPS_PER_TASK)
    return trips.repartition(tasks) if tasks > trips.rdd.getNumPartitions() else trips


def trip_duration_model(clean: DataFrame) -> DataFrame:
    """Gradient-boosted trees predicting trip minutes from distance, pickup
    and dropoff zones and pickup hour; held-out RMSE, MAE and R squared."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    data = materialize(clean.select(
        "trip_distance", F.col("pickup_location_id").cast("double").alias("pu"),
        F.col("dropoff_location_id").cast("double").alias("do"),
        F.col("pickup_hour").cast("double").alias("hour"), F.col("trip_duration_mins").alias("label"),
        _holdout(["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount"]).alias("test")),
        "duration_features")
    rows = VectorAssembler(inputCols=["trip_distance", "pu", "do", "hour"], outputCol="features",
                           handleInvalid="skip").transform(in_bounded_tasks(data))
    model = GBTRegressor(maxIter=20, maxDepth=5, seed=7).fit(rows.where("not test"))
    off = F.col("label") - F.col("prediction")
    m = model.transform(rows.where("test")).agg(
        F.avg(off * off).alias("square"), F.avg(F.abs(off)).alias("mae"), F.var_pop("label").alias("spread"),
        F.count(F.lit(1)).alias("n")).first()
    square, spread = m["square"] or 0.0, m["spread"] or 0.0
    return _metrics_frame(clean.sparkSession, [
        ("test_rmse", square ** 0.5), ("test_mae", m["mae"] or 0.0),
        ("test_r2", 1 - square / spread if spread else 0.0),
        ("train_rows", rows.where("not test").count()), ("test_rows", m["n"])])


def zone_hour_profiles(clean: DataFrame) -> DataFrame:
    """Per pickup zone, total trips and its 24 hour-of-day shares."""
    counts = clean.groupBy("pickup_location_id", "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    wide = counts.groupBy("pickup_location_id").pivot("pickup_hour", list(range(24))).agg(F.first("n"))
    total = sum(F.coalesce(F.col(str(h)), F.lit(0)) for h in range(24))
    return wide.select("pickup_location_id", total.alias("trips"),
                       *[(F.coalesce(F.col(str(h)), F.lit(0)) / total).alias(f"h{h}") for h in range(24)])


def zone_demand_clusters(clean: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of pickup zones by hour-of-day demand shape.

    Zones weigh as much as they have trips, and those with few trips are drawn
    towards the shape of the whole city.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    prof = materialize(zone_hour_profiles(clean), "zone_profiles")
    city = prof.agg(*[(F.sum(F.col(f"h{h}") * F.col("trips")) / F.sum("trips")).alias(f"city{h}") for h in range(24)])
    drawn = [((F.col(f"h{h}") * F.col("trips") + F.col(f"city{h}") * PRIOR_TRIPS) / (F.col("trips") + PRIOR_TRIPS))
             .alias(f"s{h}") for h in range(24)]
    shaped = prof.join(F.broadcast(city)).select(*prof.columns, *drawn)  # ``city`` is one row
    vec = VectorAssembler(inputCols=[f"s{h}" for h in range(24)], outputCol="features").transform(shaped)
    model = KMeans(k=k, seed=seed, maxIter=50, weightCol="trips").fit(vec)
    peak = F.array_position(F.array(*[F.col(f"h{h}") for h in range(24)]),
                            F.array_max(F.array(*[F.col(f"h{h}") for h in range(24)]))) - 1
    return (model.transform(vec)
            .select("pickup_location_id", F.col("prediction").cast("int").alias("cluster"), "trips",
                    peak.cast("int").alias("peak_hour")))


def hourly_demand_forecast(clean_ops: DataFrame, weather_by_date: DataFrame) -> DataFrame:
    """Next-day hourly trip counts from the same hour one and seven days
    before, its mean over those seven days, and the day's weather snapshot (linear regression).

    Every hour of every date counts, also those without trips.  Trained on the
    dates that have both earlier days; a day without a weather record is taken
    to have the mean of the known ones.  Returns a back-test of the last date
    (actual and predicted) and the forecast of all 24 hours of the next date.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    keys = ["pickup_date", "pickup_hour"]
    counts = materialize(clean_ops.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("trips")), "hour_counts")
    span = counts.agg(F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last"))
    first, last = span.first()
    hours = (span.where("first is not null")
             .select(F.explode(F.sequence("first", F.date_add("last", 1))).alias("pickup_date"))
             .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    known = hours.join(counts, keys, "left").withColumn(
        "trips", F.when(F.col("pickup_date") <= F.lit(last), F.coalesce("trips", F.lit(0.0))))

    by_date = Window.partitionBy("pickup_hour").orderBy("pickup_date")  # one row a day
    known = known.select("*", F.lag("trips", 1).over(by_date).alias("lag1"), F.lag("trips", 7).over(by_date).alias("lag7"),
                         F.avg("trips").over(by_date.rowsBetween(-7, -1)).alias("week"))
    means = weather_by_date.agg(F.avg("temperature_f").alias("t"), F.avg("rain_1h_mm").alias("r")).first()
    data = (known.where("lag7 is not null").join(
                weather_by_date.select("pickup_date", "temperature_f", "rain_1h_mm"), "pickup_date", "left")
            .fillna({"temperature_f": means["t"] or 0.0, "rain_1h_mm": means["r"] or 0.0}))
    data = materialize(data, "forecast_features")
    rows = VectorAssembler(inputCols=["lag1", "lag7", "week", "temperature_f", "rain_1h_mm"], outputCol="features").transform(data)
    train = rows.where(F.col("pickup_date") < F.lit(last))
    if train.isEmpty():  # under nine days of trips: nothing to learn from
        return rows.limit(0).select(*keys, F.col("trips").alias("actual_trips"), F.col("trips").alias("predicted_trips"))
    model = LinearRegression(regParam=0.1, labelCol="trips").fit(train)
    return (model.transform(rows.where(F.col("pickup_date") >= F.lit(last)))
            .select(*keys, F.col("trips").alias("actual_trips"),
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_trips")))


def fare_anomaly_flags(clean: DataFrame, k: float = 6.0) -> DataFrame:
    """Trips whose total is far from what their distance and duration imply
    for their rate code.

    Per rate code a least-squares plane total = a + b miles + c minutes is
    fitted from one pass of second-moment sums; residuals are scaled by the
    code's median absolute residual (a mergeable quantile sketch), and trips
    beyond ``k`` scaled units are returned with their expected fare.  Most trips
    have the same rate code, so they stay where they are: the fitted planes and
    scales, one row for each code, are sent to them.
    """
    secs = duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    t = clean.withColumn("_m", secs / 60.0).withColumn("_rc", F.coalesce(F.col("ratecode_id"), F.lit(-1)))
    x1, x2, y = F.col("trip_distance"), F.col("_m"), F.col("total_amount")
    s = t.groupBy("_rc").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.covar_pop(x1, x1).alias("s11"), F.covar_pop(x2, x2).alias("s22"), F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    ok = F.abs(det) > F.lit(1e-12)
    b = F.when(ok, (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det).otherwise(F.lit(0.0))
    c = F.when(ok, (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det).otherwise(F.lit(0.0))
    coef = s.select("_rc", b.alias("b"), c.alias("c"), "m1", "m2", "my").select(
        "_rc", "b", "c", (F.col("my") - F.col("b") * F.col("m1") - F.col("c") * F.col("m2")).alias("a"))
    fitted = t.join(F.broadcast(coef), "_rc").withColumn(
        "expected_total", F.col("a") + F.col("b") * x1 + F.col("c") * x2).withColumn(
        "residual", y - F.col("expected_total"))
    scale = fitted.groupBy("_rc").agg(
        F.percentile_approx(F.abs(F.col("residual")), 0.5, 10_000).alias("mad"))
    flagged = (fitted.join(F.broadcast(scale), "_rc")
               .withColumn("score", F.abs(F.col("residual")) / F.greatest(F.col("mad"), F.lit(0.01)))
               .where(F.col("score") > k))
    return flagged.select("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "ratecode_id",
                          "trip_distance", F.col("_m").alias("trip_minutes"), "total_amount",
                          F.round("expected_total", 2).alias("expected_total"),
                          F.round("residual", 2).alias("residual"), F.round("score", 2).alias("score"))
