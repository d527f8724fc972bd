"""Publish and analyse the daily snapshots of a data catalog with Spark."""

from catalog_press.operators.documents import catalog_rows
from catalog_press.plans.publishing.daily import publish_day
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.snapshots import Snapshots

__all__ = ["DayTable", "Snapshots", "catalog_rows", "publish_day"]
