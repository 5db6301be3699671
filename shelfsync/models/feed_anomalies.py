"""Detect feed files that deviate from their library's historical baseline."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    collect_list,
    count_if,
    datediff,
    exp,
    get,
    greatest,
    hypot,
    lag,
    lit,
    log,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

from shelfsync.functions.times import date_literal
from shelfsync.operators.feeds import build_feed_entries, feed_lines
from shelfsync.operators.ledger import SENT_FILE_KEY, parse_archive_lines
from shelfsync.operators.sync_jobs import build_archive_rows, planned, build_sync_jobs
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.schedule import DEFAULT_RUN_DATE, LOOKBACK_DAYS, get_reference_date
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.sources.settings import Settings, load_settings

SERIES_KEY = ["tenant_id", "operation", "collection_id"]
DEFAULT_BASELINE_FILES = 10
MIN_BASELINE_FILES = 4
DEFAULT_THRESHOLD = 4.0

# Minimum variation tolerated even in a very stable series: relative to the baseline for file
# size, and absolute for each share of lines.
_SIZE_TOLERANCE = 0.25
_SHARE_TOLERANCE = {"damaged": 0.01, "repeated": 0.02, "unfamiliar": 0.12}
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def unusual_feed_detection(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    baseline_files: int = DEFAULT_BASELINE_FILES,
) -> DataFrame:
    """Score each sent file against earlier files for the same library, operation and collection.

    Only earlier files are used, so the verdict matches what a check before sending would have given.
    """
    return score_files(
        open_catalog(spark, source)["feed_archive"], threshold, baseline_files
    )


def pre_shipment_review(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    baseline_files: int = DEFAULT_BASELINE_FILES,
    run_date: date = DEFAULT_RUN_DATE,
    settings: Settings = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score the non-empty files that the run on ``run_date`` would write against the archive."""
    catalog = open_catalog(spark, source)
    run_date_lit = date_literal(run_date)
    jobs = planned(build_sync_jobs(load_settings(catalog, settings), run_date))
    pending = build_archive_rows(
        jobs,
        feed_lines(build_feed_entries(catalog, get_reference_date(run_date), policy)),
    )
    history = catalog["feed_archive"].filter(col("run_date") < run_date_lit)
    scored = score_files(history.unionByName(pending), threshold, baseline_files)
    return scored.filter(col("run_date") == run_date_lit)


def score_files(archive: DataFrame, threshold: float, baseline_files: int) -> DataFrame:
    """Return one row per file with a ``verdict`` of ``unusual``, ``normal`` or ``learning``.

    The baseline is the median and median absolute deviation (MAD) of the previous
    ``baseline_files`` files in the series, which is robust to outliers such as an initial load or
    a past incident. The verdict is ``learning`` until the series has enough history.
    ``anomaly_score`` is the largest deviation, measured in standard deviations, and ``reasons``
    lists the deviations that exceed the threshold.
    """
    has_baseline = size("past_size") >= MIN_BASELINE_FILES
    score = array_max(map_values("deviations"))
    verdict = when(score > threshold, "unusual").when(has_baseline, "normal")
    reasons = map_keys(map_filter("deviations", lambda _, value: value > threshold))
    return (
        _with_baselines(profile_files(archive), baseline_files)
        .withColumn("deviations", when(has_baseline, _deviations_by_reason()))
        .select(
            *SENT_FILE_KEY,
            "line_count",
            when(has_baseline, F.round(exp("usual_size"), 1)).alias("expected_lines"),
            F.round(score, 3).alias("anomaly_score"),
            verdict.otherwise("learning").alias("verdict"),
            array_join(reasons, ",").alias("reasons"),
        )
    )


def profile_files(archive: DataFrame) -> DataFrame:
    """Compute each file's ``line_count`` and its count of suspicious lines by category.

    A line is ``damaged`` if it cannot be parsed, ``repeated`` if it duplicates a number in the same
    file, and ``unfamiliar`` if its number appears in no earlier file of the series.
    """
    is_valid = col("number").isNotNull()
    occurrences = col("count")
    # After the aggregation, each window partition has at most one row per day.
    first_sent_date = F.min("run_date").over(Window.partitionBy(*SERIES_KEY, "number"))
    return (
        parse_archive_lines(archive)
        .groupBy(*SENT_FILE_KEY, "number")
        .count()
        .withColumn("is_first", col("run_date") == first_sent_date)
        .groupBy(SENT_FILE_KEY)
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(when(is_valid, 0).otherwise(occurrences)).alias("damaged"),
            F.sum(when(is_valid, occurrences - 1).otherwise(0)).alias("repeated"),
            count_if(is_valid & col("is_first")).alias("unfamiliar"),
        )
    )


def _with_baselines(profiles: DataFrame, baseline_files: int) -> DataFrame:
    """Add each file's metrics, their trailing values (``past_*``) and medians (``usual_*``)."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("run_date")
    baseline_window = series_window.rowsBetween(-baseline_files, -1)
    shares = {
        category: col(category) / col("line_count") for category in _SHARE_TOLERANCE
    }
    metrics = {"size": log("line_count"), **shares}
    return (
        profiles.withColumns(metrics)
        .withColumn(
            "days_since_last", datediff("run_date", lag("run_date").over(series_window))
        )
        .withColumns(
            {
                f"past_{name}": collect_list(name).over(baseline_window)
                for name in metrics
            }
        )
        .withColumns(
            {f"usual_{name}": _median(col(f"past_{name}")) for name in metrics}
        )
    )


def _deviations_by_reason() -> Column:
    """Build a map column from each anomaly reason to the file's deviation score for it."""
    line_count = col("line_count")
    size_deviation = _deviation_score(
        "size", sqrt(1 / exp("usual_size")), _SIZE_TOLERANCE
    )
    deviations = {"too_large": size_deviation, "too_small": -size_deviation}
    for category, tolerance in _SHARE_TOLERANCE.items():
        baseline = col(f"usual_{category}")
        standard_error = sqrt((baseline * (1 - baseline) + 1 / line_count) / line_count)
        deviations[f"{category}_lines"] = _deviation_score(
            category, standard_error, tolerance
        )
    # After a gap between runs the lookback windows no longer overlap, so new numbers are expected.
    lookback_overlaps = col("days_since_last") < LOOKBACK_DAYS
    deviations["unfamiliar_lines"] = when(
        lookback_overlaps, deviations["unfamiliar_lines"]
    )
    return map_from_arrays(lit(list(deviations)), array(*deviations.values()))


def _deviation_score(metric: str, standard_error: Column, tolerance: float) -> Column:
    """Compute a metric's robust z-score, accounting for historical spread and sampling noise."""
    baseline = col(f"usual_{metric}")
    abs_deviations = transform(f"past_{metric}", lambda value: F.abs(value - baseline))
    sigma = greatest(
        _MAD_TO_SIGMA * _median(abs_deviations), hypot(standard_error, lit(tolerance))
    )
    return (col(metric) - baseline) / sigma


def _median(values: Column) -> Column:
    """Return the lower median of a small array, or null if the array is empty."""
    return get(sort_array(values), ((size(values) - 1) / 2).cast("int"))
