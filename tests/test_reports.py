"""App-store and ride reports checked against reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry.plans import apps


def test_kpi_display_text(spark):
    row = spark.createDataFrame(
        [(0.912, 1234567.0, 4.1234, None, -0.12345)],
        "free_share_apps double, total_installs double, avg_rating_free double, avg_rating_paid double, "
        "corr_price_rating_paid double")
    out = apps.app_kpi_display(row).first()
    assert out["free_share_apps_text"] == "91.2%"
    assert out["total_installs_text"] == "1,234,567"
    assert out["avg_rating_free_text"] == "4.12"
    assert out["avg_rating_paid_text"] == "n/a"
    assert out["corr_text"] == "-0.123"
