"""Aggregate expressions for forecast metrics. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.settings import TOLERANCE

METRICS = ("mae", "mse", "rmse")


def absolute_error(
    prediction_col: str = "prediction", actual_col: str = "actual"
) -> Column:
    """Return the absolute difference between the predicted and actual values."""
    return F.abs(F.col(prediction_col) - F.col(actual_col))


def error_metrics(error: Column) -> dict[str, Column]:
    """Compute MAE, MSE and RMSE from absolute errors."""
    mse = F.avg(error * error)
    return {"mae": F.avg(error), "mse": mse, "rmse": F.sqrt(mse)}


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage rounded half to even at two decimals, e.g. 1/32 gives 3.12."""
    return F.rint(numerator * 10000.0 / denominator) / 100


def tolerance_accuracy(
    error: Column, threshold: float = TOLERANCE
) -> dict[str, Column]:
    """Return the count and percentage of errors strictly below `threshold`, and the total count."""
    num_accurate = F.count_if(error < threshold)
    total = F.count(error)
    return {
        "good_pred": num_accurate,
        "number_pred": total,
        "accuracy": percentage(num_accurate, total),
    }


def scorecard_metrics(error: Column, threshold: float = TOLERANCE) -> dict[str, Column]:
    """Return the seven metrics included in every scorecard."""
    return (
        error_metrics(error)
        | {"max_error": F.max(error)}
        | tolerance_accuracy(error, threshold)
    )
