"""Accounts receivable reports: invoice ageing and payment delay prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.money import coalesce_zero, total
from millrace.functions.text import coalesce_unknown
from millrace.model import INVOICE, ORDER
from millrace.operators.joins import lookup_join
from millrace.settings import AS_OF
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource, supplied_by
from millrace.storage.scratch import Scratch

DEFAULT_DELAY_DAYS = 30.0
MAX_DELAY_DAYS = 365


def get_payment_tracked_invoices(source: RecordSource) -> DataFrame:
    """Return live, dated invoices from ERPs that record payments, with the order's customer ID."""
    tracks_payments = supplied_by(INVOICE, "paid_amount")
    invoices = source.live(INVOICE).filter(
        tracks_payments & F.isnotnull("invoice_date")
    )
    orders = (
        source.live(ORDER).filter(tracks_payments).select(*ORDER.key, "customer_id")
    )
    return lookup_join(invoices.drop("customer_id"), orders, ORDER.key)


def compute_receivables_ageing(source: RecordSource, as_of: date) -> DataFrame:
    """Aggregate each customer's outstanding amounts into ageing buckets."""
    outstanding = F.col("outstanding_amount")
    age_days = F.datediff(F.lit(as_of), "invoice_date")
    age_buckets = {
        "age_0_30": age_days <= 30,
        "age_31_60": age_days.between(31, 60),
        "age_61_90": age_days.between(61, 90),
        "age_over_90": age_days > 90,
    }
    return (
        get_payment_tracked_invoices(source)
        .filter(outstanding > 0)
        .groupBy(coalesce_unknown("customer_id").alias("customer_id"))
        .agg(
            F.count("*").alias("open_invoices"),
            total(outstanding).alias("total_outstanding"),
            F.min("invoice_date").alias("oldest_invoice_date"),
            *(
                total(F.when(in_bucket, outstanding)).alias(name)
                for name, in_bucket in age_buckets.items()
            ),
        )
    )


def receivables_ageing(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF.date()
) -> DataFrame:
    """Report each customer's outstanding invoice amounts by ageing bucket.

    Buckets are based on days since the invoice date and help prioritise collections. Only ERPs
    that record payments are included.
    """
    return compute_receivables_ageing(Landing(spark, data_dir), as_of)


def predict_delays(settled_invoices: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to invoices, fitted on the ``actual_days`` of settled invoices.

    Uses a Buhlmann-Straub credibility model. Each customer's mean delay is shrunk towards the mean
    across customers. Shrinkage is stronger when the customer has few invoices or when the
    between-customer variance is small relative to the within-customer variance. Customers are
    weighted equally in all three moments, and standard deviations are averaged before squaring, so
    a very large or high-variance customer has little effect on the other predictions.
    """
    customer_stats = settled_invoices.groupBy("customer_id").agg(
        F.count("*").cast("double").alias("n"),
        F.avg("actual_days").alias("mean"),
        F.stddev("actual_days").alias("spread"),
    )
    n, mean = F.col("n"), F.col("mean")
    within_var_expr = coalesce_zero(F.avg("spread")) ** 2
    between_var_expr = F.var_samp(mean) - within_var_expr * F.avg(1 / n)
    [(overall_mean, within_var, between_var)] = customer_stats.agg(
        F.coalesce(F.avg(mean), F.lit(DEFAULT_DELAY_DAYS)),
        within_var_expr,
        coalesce_zero(between_var_expr),
    ).collect()
    credibility = n / (n + within_var / between_var) if between_var > 0 else F.lit(0)
    customer_effects = customer_stats.select(
        "customer_id", (credibility * (mean - overall_mean)).alias("habit")
    )
    # Round off floating-point noise, which varies with summation order.
    predicted_days = F.round(coalesce_zero("habit") + overall_mean, 4).alias(
        "predicted_days"
    )
    return lookup_join(invoices, customer_effects, ["customer_id"]).select(
        *invoices.columns, predicted_days
    )


def backtest_payment_delays(source: RecordSource, train_before: date) -> DataFrame:
    """Return predicted and actual days to pay for invoices dated on or after ``train_before``."""
    days_to_pay = F.datediff(F.to_date("payment_date"), "invoice_date")
    is_settled = (F.col("payment_status") == "Paid") & days_to_pay.between(
        0, MAX_DELAY_DAYS
    )
    labelled_invoices = get_payment_tracked_invoices(source).select(
        F.col("invoice_number").alias("invoice_id"),
        "customer_id",
        F.when(is_settled, days_to_pay).alias("actual_days"),
        (F.col("invoice_date") < train_before).alias("is_past"),
    )
    invoices = Scratch(labelled_invoices.sparkSession).pin(labelled_invoices).rows
    training_set = invoices.filter("is_past AND actual_days IS NOT NULL")
    return predict_delays(training_set, invoices.filter("NOT is_past").drop("is_past"))


def invoice_payment_delay_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Fit a payment delay model on settled invoices and predict days to pay for newer invoices.

    The model is trained only on invoices dated before ``train_before``, so the remaining invoices
    and their ``actual_days`` form a holdout set.
    """
    return backtest_payment_delays(Landing(spark, data_dir), train_before)
