"""lendscope: lending-operations and customer-outreach analytics as Spark jobs."""

__version__ = "0.1.0"
