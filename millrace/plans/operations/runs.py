"""Job run reports built from a landed ``job_log`` or the warehouse's own run log."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import count_time_boundaries, timestamp_ntz_lit
from millrace.operators.latest import get_last_per_group
from millrace.operators.percentiles import exact_percentiles
from millrace.settings import AS_OF, SLOW_MS, SLOW_WINDOW_DAYS
from millrace.sources.landing import Landing
from millrace.sources.replay import JobCall
from millrace.storage.scratch import Scratch
from millrace.storage.table import Table
from millrace.storage.warehouse import Load, Warehouse

SUCCESS_RATE_TARGET = Decimal("0.995")
PERCENTILES = (50, 95, 99)

_RECORD_ORDER = ["created_at", "log_id"]


def _read_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).table("job_log")


def _with_duration(df: DataFrame) -> DataFrame:
    duration_ms = count_time_boundaries(
        F.col("start_time"), F.col("end_time"), timedelta(milliseconds=1)
    )
    return df.withColumn("duration_ms", duration_ms)


def _get_latest_run_records(log_df: DataFrame) -> DataFrame:
    return get_last_per_group(log_df, ["job_id"], _RECORD_ORDER)


def get_successful_runs(log_df: DataFrame) -> DataFrame:
    """Return runs whose latest record has status 'Success' and an end time, with their durations."""
    return _with_duration(
        _get_latest_run_records(log_df).filter(
            "status = 'Success' AND end_time IS NOT NULL"
        )
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient truncated to an integer, or null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def get_run_states(log_df: DataFrame) -> DataFrame:
    """Return the latest record for each run, with its duration and log record count."""
    state_columns = [
        "job_name",
        "status",
        "start_time",
        "end_time",
        "rows_processed",
        "error_message",
    ]
    runs_df = log_df.groupBy("job_id").agg(
        F.max_by(F.struct(*state_columns), F.struct(*_RECORD_ORDER)).alias("last"),
        F.count("*").alias("record_count"),
    )
    states_df = _with_duration(runs_df.select("job_id", "last.*", "record_count"))
    return states_df.select("job_id", *state_columns, "duration_ms", "record_count")


def job_log_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce start and completion records to the current state of each run.

    A run with no completion record stays 'Running'. If it has several, the latest is used.
    """
    return get_run_states(_read_job_log(spark, data_dir))


def compute_daily_statistics(log_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute durations, exact percentiles and row counts of successful runs per job and day."""
    group_keys = ["job_name", "run_date"]
    duration = F.col("duration_ms")
    histogram_df = (
        get_successful_runs(log_df)
        .groupBy("job_name", F.to_date("start_time").alias("run_date"), duration)
        .agg(
            F.count("*").alias("frequency"), F.sum("rows_processed").alias("processed")
        )
    )
    run_count = F.sum("frequency")
    total_duration = F.sum(duration.cast("decimal(18,0)") * F.col("frequency"))
    # Truncate to three decimal places before rounding; decimal division would round twice.
    avg_duration = _integer_divide(total_duration * 1000, run_count) * Decimal("0.001")
    aggregates = [
        run_count.alias("run_count"),
        F.sum("processed").alias("total_rows"),
        F.min(duration).cast("decimal(18,2)").alias("min_duration_ms"),
        F.max(duration).cast("decimal(18,2)").alias("max_duration_ms"),
        avg_duration.cast("decimal(18,2)").alias("avg_duration_ms"),
    ]
    percentiles = {
        f"p{percentile}_duration_ms": percentile for percentile in PERCENTILES
    }
    return exact_percentiles(
        scratch.pin(histogram_df).rows,
        group_keys,
        "duration_ms",
        percentiles,
        aggregates,
    )


def statistics_table(warehouse: Warehouse) -> Table:
    return warehouse.table("job_statistics", ["job_name", "run_date"])


def update_statistics(warehouse: Warehouse, log_df: DataFrame, load: Load) -> Table:
    """Upsert statistics for the days covered by the log, leaving older days unchanged."""
    table = statistics_table(warehouse)
    warehouse.load_table(
        table,
        load,
        lambda since, scratch: table.upserting(
            compute_daily_statistics(log_df, scratch)
        ),
    )
    return table


def job_stats_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Load the daily performance table: durations, percentiles and row counts per job and day."""
    call = JobCall.open(spark, data_dir, warehouse_dir, load)
    for load, source in call.loads():
        table = update_statistics(call.warehouse, source.table("job_log"), load)
    return table.read()


def compute_success_rates(log_df: DataFrame) -> DataFrame:
    """Compute status counts and the success rate of finished runs per job and week."""
    run_date = F.to_date("start_time")
    status = F.col("status")
    failure_sort_key = F.when(status == "Failed", F.struct("start_time", "log_id"))
    success_count = F.count_if(status == "Success")
    finished_count = F.count_if(status.isin("Success", "Failed", "Cancelled"))
    return (
        _get_latest_run_records(log_df)
        .groupBy(
            "job_name", F.date_sub(run_date, F.weekday(run_date)).alias("week_start")
        )
        .agg(
            success_count.alias("succeeded"),
            F.count_if(status == "Failed").alias("failed"),
            F.count_if(status == "Cancelled").alias("cancelled"),
            (F.count("*") - finished_count).alias("unfinished"),
            F.try_divide(success_count, finished_count).alias("success_rate"),
            F.when(
                finished_count > 0,
                success_count >= finished_count * SUCCESS_RATE_TARGET,
            ).alias("meets_target"),
            F.max_by("error_message", failure_sort_key).alias("last_error"),
        )
    )


def job_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each job's weekly success rate against the target of 99.5 percent.

    Weeks start on Monday. Unfinished runs are excluded from the rate.
    """
    return compute_success_rates(_read_job_log(spark, data_dir))


def slow_jobs(
    log_df: DataFrame,
    as_of: datetime,
    lookback_days: int = SLOW_WINDOW_DAYS,
    threshold_ms: int = SLOW_MS,
) -> DataFrame:
    """Return jobs whose recent successful runs averaged longer than the threshold, slowest first."""
    duration = F.col("duration_ms")
    avg_duration = _integer_divide(
        F.sum(duration.cast("decimal(18,0)")), F.count(duration)
    )
    recent_df = log_df.filter(
        F.col("start_time") >= timestamp_ntz_lit(as_of - timedelta(lookback_days))
    )
    job_stats_df = (
        _with_duration(recent_df.filter("status = 'Success'"))
        .groupBy("job_name")
        .agg(
            F.count("*").alias("execution_count"),
            avg_duration.alias("avg_duration_ms"),
            F.max(duration).alias("max_duration_ms"),
            F.min(duration).alias("min_duration_ms"),
            F.max("end_time").alias("last_run"),
        )
    )
    slow_jobs_df = job_stats_df.filter(F.col("avg_duration_ms") > threshold_ms)
    return slow_jobs_df.orderBy(F.desc("avg_duration_ms"), "job_name")


def diag_slow_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the jobs that averaged over five seconds in the last seven days."""
    return slow_jobs(_read_job_log(spark, data_dir), as_of)


def estimate_duration_quantiles(log_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate duration percentiles per job from mergeable sketches with rank error 1 / accuracy."""
    quantiles = F.percentile_approx(
        "duration_ms", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        get_successful_runs(log_df)
        .groupBy("job_name")
        .agg(
            F.count("*").alias("run_count"),
            F.min("duration_ms").alias("min_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def job_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's median, 95th and 99th percentile duration over the whole log."""
    return estimate_duration_quantiles(_read_job_log(spark, data_dir))


def fit_duration_model(log_df: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Fit a least-squares regression of duration on row count per job, and score recent runs.

    ``slowdown`` is the ratio of actual to predicted total duration for the recent runs.
    Fitting and scoring only need sums, so both happen in a single aggregation.
    """
    is_training = F.col("start_time") < timestamp_ntz_lit(training_cutoff)
    row_count = F.col("rows_processed").cast("double")
    duration = F.col("duration_ms").cast("double")
    x = F.when(is_training, row_count)
    y = F.when(is_training, duration)
    slope = F.when(F.min(x) < F.max(x), F.regr_slope(y, x)).otherwise(0.0)
    intercept = F.avg(y) - slope * F.avg(x)
    recent_run_count = F.count_if(~is_training)
    predicted_duration = recent_run_count * intercept + slope * F.sum(
        F.when(~is_training, row_count)
    )
    return (
        get_successful_runs(log_df)
        .groupBy("job_name")
        .agg(
            F.count(x).alias("training_runs"),
            recent_run_count.alias("recent_runs"),
            intercept.alias("base_ms"),
            slope.alias("ms_per_row"),
            F.when(
                predicted_duration > 0,
                F.sum(F.when(~is_training, duration)) / predicted_duration,
            ).alias("slowdown"),
        )
        .filter("training_runs > 0")
    )


def job_duration_model(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime = AS_OF - timedelta(days=10),
) -> DataFrame:
    """Detect job slowdowns that are not explained by data volume."""
    return fit_duration_model(_read_job_log(spark, data_dir), training_cutoff)
