"""Test the daily run's crash recovery on a cluster's own storage before relying on it."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.daily import DailyRun, tolerating_failed_checks
from waybill.plans.models import ENRICHED
from waybill.workspace import resolve_output_folder


class _SimulatedCrash(BaseException):
    """Simulates a killed process: the failure is neither retried nor recorded in the journal."""


def _crash_between_models(stored: str) -> None:
    if stored == ENRICHED:
        raise _SimulatedCrash


def daily_refresh_restart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Crash a daily run between model builds, resume it, and report each stage's attempts."""
    daily_run = DailyRun(
        spark,
        source,
        resolve_output_folder(spark, target, "drill"),
        retry_wait_seconds=0,
    )
    with tolerating_failed_checks():
        with suppress(_SimulatedCrash):
            replace(daily_run, on_stored=_crash_between_models).run()
        daily_run.run()
    return daily_run.stage_report().drop("total_shipping_cost")
