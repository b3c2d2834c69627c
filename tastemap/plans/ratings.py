"""Rating jobs over a folder of tables (rating_log, test_ratings, scorer_output).

Evaluation rescales predictions onto 1..5 stars by the range of the scored test
predictions and reports RMSE and a five-bin error histogram; every test row counts once.
The factor-model jobs hold test keys out of the rating log, fit ALS (rank 10, 20
iterations, regularisation 0.5, fixed seed), score the test keys and evaluate them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import als, evaluate, holdout, validate
from tastemap.operators.neighbours import neighbour_predictions
from tastemap.operators.recommend import recommend
from tastemap.operators.sets import interactions
from tastemap.plans.common import Run
from tastemap.sources import sinks, tables

LOG_COLUMNS = ["user_id", "item_id", "rating"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.rating_log(spark, tables_dir, LOG_COLUMNS)


def _test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.test_ratings(spark, tables_dir)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.join_actuals(_test(spark, tables_dir), tables.scorer_output(spark, tables_dir))


# ---------------------------------------------------------------- delivered predictions


def prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.prediction_requests(_test(spark, tables_dir))


def join_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir)


def prediction_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.prediction_range(_scored(spark, tables_dir))


def rescale_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.rescale_predictions(_scored(spark, tables_dir))


def prediction_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.prediction_rmse(evaluate.rescale_predictions(_scored(spark, tables_dir)))


def error_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.error_histogram(evaluate.rescale_predictions(_scored(spark, tables_dir)))


def evaluate_scorer_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.evaluation_report(_test(spark, tables_dir), tables.scorer_output(spark, tables_dir))


# ---------------------------------------------------------------- training sets


def exclude_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout.exclude_holdout(_log(spark, tables_dir), _test(spark, tables_dir))


def exclude_holdout_row_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout.exclude_holdout_row_match(_log(spark, tables_dir), _test(spark, tables_dir))


def cold_start_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = holdout.exclude_holdout(_log(spark, tables_dir), _test(spark, tables_dir))
    return holdout.cold_start_requests(train, _test(spark, tables_dir))


def evaluate_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = _test(spark, tables_dir)
    train = holdout.exclude_holdout(_log(spark, tables_dir), test)
    preds = evaluate.mean_baseline_predictions(train, test)
    return evaluate.evaluation_report(test, preds)


def evaluate_item_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of predictions from similar products, to compare with the factor model's."""
    test = _test(spark, tables_dir)
    train = holdout.exclude_holdout(_log(spark, tables_dir), test)
    return evaluate.evaluation_report(test, neighbour_predictions(train, test))


# ---------------------------------------------------------------- data quality


def validate_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_rating_log(tables.rating_log(spark, tables_dir))


def validate_test_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_test_ratings(_test(spark, tables_dir), tables.rating_log(spark, tables_dir, ["user_id", "item_id"]))


# ---------------------------------------------------------------- factor model


def run_als_evaluation(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    job: str,
    settings: als.AlsSettings = als.AlsSettings(),
    out_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Fit on ``train``, score the distinct test keys, write predictions, report metrics.

    The run folder keeps the Spark ML model, its dense-id maps (user_ids, item_ids), the
    factor table keyed by original ids, predictions and reports.  Returns the persisted
    factor table, predictions and one-row report.
    """
    run = Run(spark, job, out_dir)
    prepared = als.prepare(train)
    fitted = als.fit(prepared, settings, model_path=run.path("als_model"))
    factor_table = run.materialise(fitted.as_table(), "factors")
    run.materialise(prepared.users, "user_ids")
    run.materialise(prepared.items, "item_ids")
    factors = als.FittedFactors.from_table(factor_table)
    predictions = run.materialise(als.predict(factors, evaluate.prediction_requests(test)), "predictions_table")
    sinks.write_predictions(predictions, run.path("predictions"))
    report = run.report(evaluate.evaluation_report(test, predictions, "n_cold"), "report")
    run.report(evaluate.error_histogram(evaluate.rescale_predictions(evaluate.join_actuals(test, predictions))), "histogram")
    return {"factors": factor_table, "predictions": predictions, "report": report, "run": run}


def fit_als_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = _test(spark, tables_dir)
    train = holdout.exclude_holdout(_log(spark, tables_dir), test)
    run = Run(spark, "fit_als_factors")
    factors = als.fit(als.prepare(train))
    return run.materialise(factors.as_table(), "factors")


def als_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = _test(spark, tables_dir)
    train = holdout.exclude_holdout(_log(spark, tables_dir), test)
    return run_als_evaluation(spark, train, test, "als_test_predictions")["predictions"]


def evaluate_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = _test(spark, tables_dir)
    train = holdout.exclude_holdout(_log(spark, tables_dir), test)
    return run_als_evaluation(spark, train, test, "evaluate_als")["report"]


def evaluate_als_row_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = _test(spark, tables_dir)
    train = holdout.exclude_holdout_row_match(_log(spark, tables_dir), test)
    return run_als_evaluation(spark, train, test, "evaluate_als_row_match")["report"]


def recommend_unrated_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` products with the highest predictions among those without any row of theirs."""
    log = _log(spark, tables_dir)
    run = Run(spark, "recommend_unrated_items")
    fitted = als.fit(als.prepare(log.where("rating IS NOT NULL")))
    factors = als.FittedFactors.from_table(run.materialise(fitted.as_table(), "factors"))
    return run.materialise(recommend(factors, interactions(log), k), "recommendations")


def choose_als_settings(
    spark: SparkSession, tables_dir: str, choices: Sequence[als.AlsSettings] = als.COMPARED_SETTINGS
) -> DataFrame:
    """Errors of several settings on training ratings set aside, and the test error of the best.

    A tenth of the rated keys, chosen by their hash and the same for every setting, is set aside with
    all its rows.  The best setting is fitted again on all training rows and kept in the run folder.
    Of equal errors the first setting wins.
    """
    test = _test(spark, tables_dir)
    run = Run(spark, "choose_als_settings")
    train = run.materialise(holdout.exclude_holdout(_log(spark, tables_dir), test), "training_ratings")
    aside = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(10)) == 0
    rest = als.prepare(train.where(~aside))
    errors = [als.squared_error(als.fit(rest, x), train.where(aside)).first()["rmse"] for x in choices]
    best = min(range(len(choices)), key=lambda i: (errors[i] is None, errors[i], i))
    final = als.fit(als.prepare(train), choices[best], model_path=run.path("als_model"))
    factors = als.FittedFactors.from_table(run.materialise(final.as_table(), "factors"))
    test_error = als.squared_error(factors, test).first()["rmse"]
    rows = [
        (x.rank, x.max_iter, x.reg_param, error, i == best, test_error if i == best else None)
        for i, (x, error) in enumerate(zip(choices, errors))
    ]
    columns = "rank int, iterations int, reg_param double, validation_rmse double, chosen boolean, test_rmse double"
    return run.report(spark.createDataFrame(rows, columns), "settings")


def fold_in_new_users(spark: SparkSession, tables_dir: str, cutoff: str = "2025-07-01 00:00:00+00:00") -> DataFrame:
    """Factors of the ratings loaded before ``cutoff``, and of the users who came later.

    The fitted factors stay in the run folder, so that later users need no new fit.
    """
    log = tables.rating_log(spark, tables_dir, [*LOG_COLUMNS, "loaded_at"]).where("rating IS NOT NULL")
    early = F.col("loaded_at") < F.lit(cutoff).cast("timestamp")
    run = Run(spark, "fold_in_new_users")
    settings = als.AlsSettings()
    fitted = run.materialise(als.fit(als.prepare(log.where(early)), settings).as_table(), "factors")
    factors = als.FittedFactors.from_table(fitted)
    newcomers = log.where(~early).join(factors.users, "user_id", "left_anti")
    new = als.fold_in(factors.items, newcomers, settings.reg_param)
    return fitted.unionByName(new.select(F.lit("new_user").alias("side"), F.col("user_id").alias("id"), "features"))


QUARTERS = (("2025-01-01", "2025-04-01"), ("2025-04-01", "2025-07-01"), ("2025-07-01", "2025-10-01"), ("2025-10-01", "2026-01-01"))


def backtest_als(spark: SparkSession, tables_dir: str, periods: Sequence[tuple[str, str]] = QUARTERS) -> DataFrame:
    """Errors of the factor model as it would have run: fitted before each period, judged by its new ratings.

    Periods are UTC days, the last one excluded.  A rating is new if its user and product had none
    together before the period; it is cold if one of them had none at all.
    """
    run = Run(spark, "backtest_als")
    log = tables.rating_log(spark, tables_dir, [*LOG_COLUMNS, "loaded_at"]).where("rating IS NOT NULL")
    # In order of arrival, so that a period's training rows are the first files.
    log = run.materialise(log.repartitionByRange("loaded_at").sortWithinPartitions("loaded_at"), "ratings")
    midnight = lambda day: F.lit(f"{day} 00:00:00+00:00").cast("timestamp")
    rows = []
    for start, end in periods:
        train = log.where(F.col("loaded_at") < midnight(start))
        later = log.where((F.col("loaded_at") >= midnight(start)) & (F.col("loaded_at") < midnight(end)))
        test = run.materialise(later.join(train.select(*als.KEY).distinct(), als.KEY, "left_anti"), f"new_ratings_{start}")
        n_train, mean = train.agg(F.count(F.lit(1)), F.avg("rating")).first()
        scored = test.withColumn("prediction", F.lit(None).cast("double")).limit(0)
        if n_train:
            scored = run.materialise(evaluate.join_actuals(test, als.predict(als.fit(als.prepare(train)), test)), f"scored_{start}")
        errors = evaluate.prediction_rmse(evaluate.rescale_predictions(scored)).first()
        from_mean = F.col("rating") - F.lit(mean).cast("double")
        rmse_mean = scored.agg(F.sqrt(F.avg(from_mean * from_mean))).first()[0]
        n_test = test.count()
        rows.append((dt.date.fromisoformat(start), n_train, n_test, errors["n_scored"], n_test - errors["n_scored"], errors["rmse_scaled"], errors["rmse_raw"], rmse_mean))
    columns = "period_start date, n_train long, n_test long, n_scored long, n_cold long, rmse_scaled double, rmse_raw double, rmse_mean double"
    return run.report(spark.createDataFrame(rows, columns), "backtest")


def als_training_objective(spark: SparkSession, tables_dir: str, iterations: int = 20) -> DataFrame:
    """Objective and training RMSE after each of ``iterations`` ALS iterations.

    Spark's ALS does not expose intermediate factors, so the model is refitted with
    1, 2, ... iterations from the same seed and materialised training rows; each fit
    retraces the first iterations of the longer ones.
    """
    test = _test(spark, tables_dir)
    train = holdout.exclude_holdout(_log(spark, tables_dir), test)
    settings = als.AlsSettings()
    prepared = als.prepare(train)
    rows = []
    for it in range(1, iterations + 1):
        factors = als.fit(prepared, settings, max_iter=it)
        rows.append(als.training_objective(prepared, factors, settings.reg_param).first())
    return spark.createDataFrame(
        [(i + 1, float(r["objective"]), float(r["train_rmse"])) for i, r in enumerate(rows)],
        "iteration int, objective double, train_rmse double",
    )
