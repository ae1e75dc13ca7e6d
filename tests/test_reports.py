"""Tests for reports, using a small hand-written set of daily metrics."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest

from feedhouse.operators import reports
from feedhouse.queries.reports import engagement_quantiles_approx
from tests.samples import ACCOUNTS
from tests.support import make_df, rows_of, run_sql


def january(day):
    return date(2026, 1, day)


@pytest.fixture(scope="module")
def metrics(spark):
    def make_row(row_hash, account_id, day, hour=0, **values):
        metric_date = day and datetime(2026, 1, day, hour)
        return {
            "row_hash": row_hash,
            "account_id": account_id,
            "metric_date": metric_date,
            **values,
        }

    rows = [
        make_row("a", 1, 1, followers_gained=1, impressions=100),
        make_row(
            "b",
            1,
            2,
            followers_total=3,
            followers_gained=50,
            impressions=10,
            engagements=5,
        ),
        make_row("c", 1, 5, followers_gained=999, impressions=999),
        make_row("d", 1, 5, 9, unfollows=7, updated_at=datetime(2026, 2, 1)),
        make_row("e", 1, None, impressions=999),
        make_row("f", 2, 7, impressions=0, engagements=3),
    ]
    return make_df(spark, "stored_metrics", rows)


def test_follower_totals(metrics):
    assert rows_of(reports.follower_totals(metrics).filter("account_id = 1")) == [
        (1, january(1), 1, None, "unknown"),
        (1, january(2), 50, 3, "stored"),
        (1, january(5), -7, -4, "derived"),
    ]


def test_missing_days(metrics):
    assert rows_of(reports.missing_days(metrics)) == [
        (1, january(3), january(4), 2, False),
        (1, january(6), january(7), 2, True),
    ]


def test_rollup_rates_use_only_days_with_both_metrics(spark, metrics):
    rollup = reports.monthly_rollup(
        metrics, make_df(spark, "social_accounts", ACCOUNTS)
    )
    assert rows_of(rollup.drop("brand_id", "month_start")) == [
        ("ALL", 4, 110, 8, 51, 0.8),
        ("LinkedIn", 1, 0, 3, None, 0.0),
        ("X", 3, 110, 5, 51, 0.5),
    ]


def test_restatements_skip_runs_missing_the_date_and_treat_nulls_as_equal(spark):
    metric_key = {"account_id": 1, "metric_date": datetime(2026, 1, 1)}
    impressions_by_run_day = {2: None, 3: None, 6: 5, 7: 5}
    rows = [
        {
            **metric_key,
            "updated_at": datetime(2026, 1, run_day),
            "impressions": impressions,
        }
        for run_day, impressions in impressions_by_run_day.items()
    ]
    changes = reports.restatements(make_df(spark, "stored_metrics", rows))
    assert rows_of(changes, "previous_updated_at", "impressions", "days_late") == [
        (datetime(2026, 1, 3), 5, 5)
    ]


def test_approximate_quantiles_are_observed_rates_within_rank_tolerance(
    spark, medium_data
):
    groups = run_sql(
        """SELECT channel, date_trunc('month', posted_at)::DATE, list_sort(list(engagement_rate))
        FROM post_feed JOIN social_accounts USING (account_id)
        WHERE isfinite(engagement_rate) AND posted_at IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
        medium_data,
    )[1]
    actual = rows_of(engagement_quantiles_approx(spark, medium_data))
    for (channel, month, rates), row in zip(groups, actual, strict=True):
        assert row[:3] == (channel, month, len(rates))
        for quantile, rate in zip(reports.QUANTILES.values(), row[3:], strict=True):
            ranks = range(bisect_left(rates, rate) + 1, bisect_right(rates, rate) + 1)
            rank_error = min(
                (abs(rank - quantile * len(rates)) for rank in ranks), default=math.inf
            )
            assert rank_error <= 0.005 * len(rates) + 1
