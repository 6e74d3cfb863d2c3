"""How likely a crash is to be fatal, learned from the circumstances of other crashes."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.locations import new_run_folder

LABELS = ("county", "light", "weather", "surface", "hours", "weekday", "month", "lenses", "gearbox", "speed_known")
NUMBERS = ("limit", "speed", "excess")


def circumstances(records: DataFrame, checks: DataFrame) -> DataFrame:
    """``CRASH_ID``, ``is_fatal`` and what was known of time, place, road and drivers of every crash."""
    drivers = checks.groupBy("CRASH_ID").agg(
        F.max("TRAVEL_SPEED_MPH").alias("_speed"), F.max("LENSES_WORN_FL").alias("lenses"), F.max("VEH_TRANSM_ID").alias("gearbox")
    )
    limit, speed = F.col("CRASH_SPEED_LIMIT"), F.col("_speed")
    return records.join(drivers, "CRASH_ID", "left").select(
        "CRASH_ID",
        (F.col("CRASH_SEV_ID") == "KILLED").alias("is_fatal"),
        F.upper(F.trim("CNTY_ID")).alias("county"),
        F.col("LGHT_COND_ID").alias("light"),
        F.col("WTHR_COND_ID").alias("weather"),
        F.col("SURF_COND_ID").alias("surface"),
        F.floor(F.hour("CRASH_TS") / 3).cast("string").alias("hours"),
        F.weekday("CRASH_TS").cast("string").alias("weekday"),
        F.month("CRASH_TS").cast("string").alias("month"),
        "lenses",
        "gearbox",
        speed.isNotNull().cast("string").alias("speed_known"),
        # Steps of five miles an hour around the usual value, which a missing number counts as.
        *[F.coalesce(F.least(F.greatest(v, F.lit(-20.0)), F.lit(20.0)), F.lit(0.0)).alias(n) for n, v in zip(NUMBERS, ((limit - 45) / 5, (speed - 35) / 5, (speed - limit) / 5))],
    )


def fatal_crash_risk(records: DataFrame, checks: DataFrame, folds: int = 5, penalty: float = 40.0) -> DataFrame:
    """``CRASH_ID``, ``is_fatal`` and ``fatal_risk``, from a model fitted without the crash's own fold.

    Crashes are dealt to ``folds`` by their id. Each fold is scored by a logistic regression on
    the others, with a ``penalty`` that holds the effect of rare labels near zero. Where the others
    are all fatal or all not, the risk is their smoothed share.
    """
    spark = records.sparkSession
    hashed = FeatureHasher(inputCols=[*LABELS, *NUMBERS], outputCol="features", numFeatures=1 << 12).transform(circumstances(records, checks))
    to = new_run_folder(spark, "fatal_risk")
    fold = F.pmod(F.xxhash64("CRASH_ID"), F.lit(folds)).cast("int")
    hashed.select("CRASH_ID", "is_fatal", "features", F.col("is_fatal").cast("double").alias("label"), fold.alias("fold")).write.parquet(f"{to}/crashes")
    crashes = spark.read.parquet(f"{to}/crashes")
    seen = {r.fold: (r.n, r.fatal) for r in crashes.where("label IS NOT NULL").groupBy("fold").agg(F.count("label").alias("n"), F.sum("label").alias("fatal")).collect()}

    def scored(k: int) -> DataFrame:
        n = sum(v[0] for f, v in seen.items() if f != k)
        fatal = sum(v[1] for f, v in seen.items() if f != k)
        own = crashes.where(F.col("fold") == k)
        if not 0 < fatal < n:
            return own.select("CRASH_ID", "is_fatal", F.lit((fatal + 1) / (n + 2)).alias("fatal_risk"))
        fit = LogisticRegression(regParam=penalty / n, standardization=False, maxIter=50)
        fit.fit(crashes.where((F.col("fold") != k) & F.col("label").isNotNull())).save(f"{to}/model-{k}")
        # Read again, the model no longer holds its training data's session, which tasks can't take.
        model = LogisticRegressionModel.load(f"{to}/model-{k}")
        risk = vector_to_array("probability")[1]
        return model.transform(own).select("CRASH_ID", "is_fatal", F.least(F.greatest(risk, F.lit(1e-9)), F.lit(1 - 1e-9)).alias("fatal_risk"))

    return reduce(DataFrame.unionByName, map(scored, range(folds)))


def fatal_crash_risk_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return fatal_crash_risk(spark.read.parquet(f"{folder}/crash_records.parquet"), spark.read.parquet(f"{folder}/crash_driver_checks.parquet"))
