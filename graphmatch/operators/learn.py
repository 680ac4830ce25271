"""Learning run times from the run log with Spark ML.

Run time is modelled as a start-up cost plus a work term that is a power of
the input edges per core, with its own exponent and scale per algorithm:
``seconds = startup + exp(b0 + b1 log(edges/core) + ...)``.  The start-up cost
is taken just below the fastest training run (that run is almost all start-up),
and the work term is a linear regression in log space, fitted by Spark ML.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.operators.runlog import algorithm_name, distinct_runs

_FEATURES = ("log_per_core", "log_per_core_luby", "is_luby", "is_greedy", "set_partitions", "log_partitions")
# The start-up cost is this fraction of the fastest training run.
STARTUP_FRACTION = 0.999


def run_features(runs: DataFrame) -> DataFrame:
    """Add model features to runs with known cluster size."""
    cores = F.col("workers") * F.col("cores_per_worker")
    algo = algorithm_name(missing="unknown")
    log_per_core = F.log(F.greatest(F.col("input_edges"), F.lit(1)) / cores)
    return runs.withColumn("algo", algo).select(
        "*",
        log_per_core.alias("log_per_core"),
        (log_per_core * (F.col("algo") == "luby").cast("double")).alias("log_per_core_luby"),
        (F.col("algo") == "luby").cast("double").alias("is_luby"),
        (F.col("algo") == "greedy").cast("double").alias("is_greedy"),
        F.col("partitions").isNotNull().cast("double").alias("set_partitions"),
        F.coalesce(F.log(F.greatest("partitions", F.lit(1))), F.lit(0.0)).alias("log_partitions"),
    )


def training_runs(runs: DataFrame) -> DataFrame:
    """Succeeded runs with a measured time and a known cluster size, one row per run."""
    return run_features(
        distinct_runs(runs).where(
            (F.col("status") == "succeeded")
            & F.col("run_seconds").isNotNull()
            & F.col("workers").isNotNull()
            & F.col("cores_per_worker").isNotNull()
        )
    )


def fit_run_time_model(train: DataFrame):
    """Fit the model; returns ``(assembler, regression model, startup seconds)``."""
    fastest = train.agg(F.min("run_seconds")).first()[0]
    startup = STARTUP_FRACTION * float(fastest or 0.0)
    work = F.log(F.greatest(F.col("run_seconds") - F.lit(startup), F.lit(1e-6)))
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    model = LinearRegression(
        featuresCol="features", labelCol="log_work", regParam=1e-6, elasticNetParam=0.0
    ).fit(assembler.transform(train.withColumn("log_work", work)))
    return assembler, (model, startup)


def predict_seconds(assembler, fitted, rows: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` (start-up plus predicted work, always positive)."""
    model, startup = fitted
    out = model.transform(assembler.transform(rows))
    return out.withColumn("predicted_seconds", F.lit(startup) + F.exp("prediction"))


def holdout_predictions(runs: DataFrame, folds: int = 5) -> DataFrame:
    """Fit on runs with ``run_id % folds != 0`` and predict the others."""
    data = training_runs(runs)
    held = F.pmod(F.col("run_id"), F.lit(folds)) == 0
    assembler, model = fit_run_time_model(data.where(~held))
    return predict_seconds(assembler, model, data.where(held)).select(
        "run_id", "run_seconds", "predicted_seconds"
    )


def algorithm_choice(runs: DataFrame) -> DataFrame:
    """Faster algorithm per cluster shape and input-size decade, by the learned model.

    For each observed ``(cluster, floor(log10(input_edges)))`` the model predicts
    both algorithms at the bucket's mean input size and cluster size, with the
    default partitions.
    """
    data = training_runs(runs)
    assembler, model = fit_run_time_model(data)
    buckets = (
        data.withColumn("cluster", F.coalesce("cluster", F.lit("unknown")))
        .withColumn("size_decade", F.floor(F.log10("input_edges")).cast("int"))
        .groupBy("cluster", "size_decade")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.avg("input_edges").alias("input_edges"),
            F.avg("workers").alias("workers"),
            F.avg("cores_per_worker").alias("cores_per_worker"),
        )
        .withColumn("partitions", F.lit(None).cast("int"))
    )
    both = buckets.withColumn("algorithm", F.explode(F.array(F.lit("greedy"), F.lit("luby"))))
    pred = predict_seconds(assembler, model, run_features(both))
    wide = pred.groupBy("cluster", "size_decade", "n_runs").agg(
        F.max(F.when(F.col("algo") == "greedy", F.col("predicted_seconds"))).alias("greedy_seconds"),
        F.max(F.when(F.col("algo") == "luby", F.col("predicted_seconds"))).alias("luby_seconds"),
    )
    return wide.withColumn(
        "algorithm",
        F.when(F.col("greedy_seconds") <= F.col("luby_seconds"), F.lit("greedy")).otherwise(F.lit("luby")),
    )
