"""Trackloom turns stored railway timetable pages and crawl logs into clean tables with Apache Spark."""

__version__ = "0.1.0"
