"""Spark jobs that turn raw weather-station readings into validated daily and monthly tables."""

__version__ = "0.1.0"
