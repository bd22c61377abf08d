"""Model evaluation. ``scored_df`` inputs must have ``target`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import money, statistics
from offerlens.functions.shaping import explode_rows
from offerlens.modeling.features import filter_labelled
from offerlens.modeling.model import LABEL_COL, Model
from offerlens.operators.ranking import compute_rank_correlation
from offerlens.operators.skew import join_dimension
from offerlens.schema import SPLITS, TEST, TRAIN
from offerlens.sources.scratch import checkpoint

METRICS = ("rmse", "r2", "spearman_correlation")
N_BINS = 30


def regression_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``METRICS`` on each group's labelled rows; null where undefined."""
    row_id = F.monotonically_increasing_id().alias("row_id")
    labelled_df = checkpoint(
        filter_labelled(scored_df).select(*keys, row_id, "target", "prediction")
    )
    actual = F.col("target")
    predicted = F.col("prediction")
    return compute_rank_correlation(
        labelled_df,
        keys,
        "target",
        "prediction",
        statistics.rmse(actual, predicted).alias("rmse"),
        statistics.r2(actual, predicted).alias("r2"),
    )


def metrics_report(scored_df: DataFrame) -> DataFrame:
    """Return one row per metric with its train and test values."""
    metrics_df = regression_metrics(scored_df, ["split"]).agg(
        *(
            F.max(F.when(F.col("split") == split, F.col(metric))).alias(
                f"{split}_{metric}"
            )
            for split in SPLITS
            for metric in METRICS
        )
    )
    return metrics_df.select(
        explode_rows(
            {"metric": metric} | {split: F.col(f"{split}_{metric}") for split in SPLITS}
            for metric in METRICS
        )
    )


def predict_offer_means(df: DataFrame) -> DataFrame:
    """Predict the mean training spend per offer, as a baseline for fitted models.

    A null ``offer_id`` forms its own group. Offers with no training rows fall back to the global
    training mean.
    """
    offer_key = F.struct("offer_id").alias("offer")
    labelled_df = checkpoint(
        filter_labelled(df).select("transaction_id", "split", "target", offer_key)
    )
    train_df = filter_labelled(labelled_df, TRAIN)
    mean_spend = money.mean(F.col("target"))
    offer_means_df = train_df.groupBy("offer").agg(mean_spend.alias("offer_mean"))
    prediction = F.coalesce("offer_mean", train_df.select(mean_spend).scalar())
    return join_dimension(labelled_df, offer_means_df, ["offer"]).select(
        "transaction_id", "split", "target", prediction.alias("prediction")
    )


def error_by(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute test error by ``group_col`` to compare model performance across segments."""
    actual = F.col("target")
    predicted = F.col("prediction")
    grouped = filter_labelled(scored_df, TEST).groupBy(group_col)
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.avg(actual).alias("mean_target"),
        F.avg(predicted).alias("mean_prediction"),
        statistics.rmse(actual, predicted).alias("rmse"),
    )


def boosting_curve(model: Model, df: DataFrame) -> DataFrame:
    """Compute train and test RMSE after each boosting iteration, in one pass per split."""
    n_trees = model.trees.getNumTrees

    def evaluate_split(split: str) -> list[float | None]:
        encoded_df = model.encode(filter_labelled(df, split)).withColumn(
            LABEL_COL, F.col("target")
        )
        if encoded_df.isEmpty():
            return [None] * n_trees
        return [
            mse**0.5 for mse in model.trees.evaluateEachIteration(encoded_df, "squared")
        ]

    train_rmse = evaluate_split(TRAIN)
    test_rmse = evaluate_split(TEST)
    best_iteration = None if test_rmse[0] is None else test_rmse.index(min(test_rmse))
    return df.sparkSession.createDataFrame(
        [
            (i + 1, train_rmse[i], test_rmse[i], i == best_iteration)
            for i in range(n_trees)
        ],
        "n_trees int, train_rmse double, test_rmse double, is_best boolean",
    )


def _edge(index: Column, n_bins: int) -> Column:
    return F.col("lo") + index * (F.col("hi") - F.col("lo")) / n_bins


def _clamp_bin(index: Column, n_bins: int) -> Column:
    clamped = F.greatest(F.lit(0), F.least(index, F.lit(n_bins - 1)))
    return F.when(F.col("hi") > F.col("lo"), clamped).otherwise(0).cast("int")


def _bin_index(value: Column, n_bins: int) -> Column:
    scaled = F.try_divide(n_bins * (value - F.col("lo")), F.col("hi") - F.col("lo"))
    return _clamp_bin(F.floor(scaled), n_bins)


def _value_bounds(df: DataFrame, column: str) -> DataFrame:
    bounds_df = df.groupBy("split").agg(
        F.min(column).alias("lo"), F.max(column).alias("hi")
    )
    return checkpoint(bounds_df)


def _with_empty_bins(
    counts_df: DataFrame, bounds_df: DataFrame, n_bins: int
) -> DataFrame:
    bins_df = bounds_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    )
    filled_df = bins_df.join(counts_df, ["split", "bin"], "left").fillna(0)
    return filled_df.withColumn("lower_edge", _edge(F.col("bin"), n_bins))


def prediction_histogram(scored_df: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Bin actual and predicted spend per split, using equal-width bins over the target range."""
    labelled_df = checkpoint(
        filter_labelled(scored_df).select(
            "transaction_id", "split", "target", "prediction"
        )
    )
    bounds_df = _value_bounds(labelled_df, "target")
    exploded_bins = explode_rows(
        {"bin": _bin_index(F.col(column), n_bins), "actual": column == "target"}
        for column in ("target", "prediction")
    )
    is_actual = F.col("actual")
    counts_df = (
        join_dimension(labelled_df, bounds_df, ["split"])
        .select("split", exploded_bins)
        .groupBy("split", "bin")
        .agg(
            F.count_if(is_actual).alias("n_actual"),
            F.count_if(~is_actual).alias("n_predicted"),
        )
    )
    return _with_empty_bins(counts_df, bounds_df, n_bins).select(
        "split", "bin", "lower_edge", "n_actual", "n_predicted"
    )


def residual_histogram(scored_df: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Compute an equal-width histogram of test residuals (actual minus predicted spend).

    The last bin includes its upper edge.
    """
    residual_expr = (F.col("target") - F.col("prediction")).alias("residual")
    residuals_df = checkpoint(
        filter_labelled(scored_df, TEST).select(
            "transaction_id", "split", residual_expr
        )
    )
    bounds_df = _value_bounds(residuals_df, "residual")

    # Floating-point rounding can leave the bin index off by one relative to the reported edges.
    residual = F.col("residual")
    approx_bin = _bin_index(F.col("residual"), n_bins)
    shift_up = (residual >= _edge(approx_bin + 1, n_bins)).cast("int")
    shift_down = (residual < _edge(approx_bin, n_bins)).cast("int")
    counts_df = (
        join_dimension(residuals_df, bounds_df, ["split"])
        .groupBy(
            "split", _clamp_bin(approx_bin + shift_up - shift_down, n_bins).alias("bin")
        )
        .agg(F.count("*").alias("n_rows"))
    )
    next_bin = F.col("bin") + 1
    upper_edge = F.when(next_bin < n_bins, _edge(next_bin, n_bins)).otherwise(
        F.col("hi")
    )
    return _with_empty_bins(counts_df, bounds_df, n_bins).select(
        "bin",
        "lower_edge",
        upper_edge.alias("upper_edge"),
        "n_rows",
        residuals_df.select(F.count("*")).scalar().alias("n_total"),
    )
