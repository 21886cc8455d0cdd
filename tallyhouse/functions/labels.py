"""The bank's bucket thresholds and business labels. Null inputs have no label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, lower, trim, when

from tallyhouse.functions.columns import ColumnOrName, as_column

# Income segments, and the minimum annual income for each segment after the first.
INCOME_SEGMENTS = ("Mass Market", "Mass Affluent", "Affluent", "High Net Worth")
INCOME_BOUNDS = (30_000, 75_000, 150_000)

# Credit tiers, and the minimum score for each tier after the first.
CREDIT_TIERS = ("Poor", "Fair", "Good", "Very Good", "Exceptional")
CREDIT_BOUNDS = (580, 670, 740, 800)

# Churn statuses by increasing risk, and the minimum days of inactivity for each status after the first.
ACTIVE = "Active"
SLIPPING = "Slipping"
AT_RISK = "At Risk"
CHURNED = "Churned"
CHURN_STATUSES = (ACTIVE, SLIPPING, AT_RISK, CHURNED)
CHURN_DAYS = (30, 60, 90)

# RFM segments with their minimum total score. Lower totals fall back to segments with a minimum recency score.
SEGMENTS_BY_TOTAL = (
    ("Champions", 13),
    ("Loyal Customers", 10),
    ("Potential Loyalists", 7),
)
SEGMENTS_BY_RECENCY = (("New Customers", 4), ("Needs Attention", 3), ("Lost", 1))

# Loan lead priorities with their minimum credit score and annual income.
LEAD_PRIORITIES = (
    ("Priority 1 — Pre-Approve Now", 750, 75_000),
    ("Priority 2 — Strong Candidate", 700, 50_000),
    ("Priority 3 — Standard Offer", 650, 30_000),
)
DEFAULT_LEAD_PRIORITY = "Monitor"

# Payment channels, and the fallback label for a missing or unknown channel.
CHANNELS = ("POS", "Online", "Mobile", "ATM", "Branch", "ACH")
OTHER_CHANNEL = "Other"


def bucketize(
    value: ColumnOrName, bounds: Sequence[int], labels: Sequence[str]
) -> Column:
    """Return the label of the bucket containing ``value``. Lower bounds are inclusive."""
    if len(labels) != len(bounds) + 1 or list(bounds) != sorted(bounds):
        raise ValueError(
            f"{len(labels)} bands need {len(labels) - 1} ascending bounds, got {bounds}"
        )
    value = as_column(value)
    result = when(value >= bounds[-1], labels[-1])
    for bound, label in zip(bounds, labels):
        result = result.when(value < bound, label)
    return result


def churn_status(
    inactive_days: ColumnOrName, thresholds: Sequence[int] = CHURN_DAYS
) -> Column:
    """Map days of inactivity to a churn status. A future-dated last transaction counts as active."""
    return bucketize(inactive_days, thresholds, CHURN_STATUSES)


def risk_rank(status: ColumnOrName) -> Column:
    """Return the 1-based risk rank of a churn status, or 0 for an unknown status."""
    return array_position(lit(list(CHURN_STATUSES)), as_column(status)).cast("int")


def rfm_label(r_score: ColumnOrName, rfm_total: ColumnOrName) -> Column:
    """Map a total RFM score (3 to 15) to a segment. The lowest-scoring customers are segmented by recency.

    There is no "At Risk" segment: a lapsed customer with a total of seven or more is already
    labelled by that total. Use the churn status to identify at-risk customers.
    """
    by_total = [
        when(as_column(rfm_total) >= min_score, label)
        for label, min_score in SEGMENTS_BY_TOTAL
    ]
    by_recency = [
        when(as_column(r_score) >= min_score, label)
        for label, min_score in SEGMENTS_BY_RECENCY
    ]
    return coalesce(*by_total, *by_recency)


def lead_priority(credit_score: ColumnOrName, annual_income: ColumnOrName) -> Column:
    """Return the highest priority whose credit score and income thresholds are both met."""
    score = as_column(credit_score)
    income = as_column(annual_income)
    matches = [
        when((score >= min_score) & (income >= min_income), label)
        for label, min_score, min_income in LEAD_PRIORITIES
    ]
    return coalesce(
        *matches, when(score.isNotNull() & income.isNotNull(), DEFAULT_LEAD_PRIORITY)
    )


def channel_index(channel: ColumnOrName) -> Column:
    """Return a channel's 1-based index in ``CHANNELS``, ignoring case and surrounding spaces, or 0 if not found."""
    known_channels = lit([name.lower() for name in CHANNELS])
    return coalesce(array_position(known_channels, lower(trim(channel))), lit(0)).cast(
        "int"
    )


def channel_label(channel: ColumnOrName) -> Column:
    """Normalize a channel to its canonical label."""
    return lit([OTHER_CHANNEL, *CHANNELS])[channel_index(channel)]
