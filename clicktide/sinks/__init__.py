"""Sinks that write results to the console, a database or Parquet tables."""

from clicktide.sinks.base import ConsoleSink, InvalidMessage, Sink, StopOnInvalid
from clicktide.sinks.keyed import KeyedTable
from clicktide.sinks.tables import AppendTable, DailyTable, DistinctTable

__all__ = [
    "AppendTable",
    "ConsoleSink",
    "DailyTable",
    "DistinctTable",
    "InvalidMessage",
    "KeyedTable",
    "Sink",
    "StopOnInvalid",
]
