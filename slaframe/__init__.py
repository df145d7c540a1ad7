"""slaframe: help-desk ticket and SLA analytics as Spark DataFrame jobs.

Monthly ticket exports arrive as files whose headers drift between desks and
over time.  slaframe binds those headers to fixed roles, tags each file with
its month, derives one clean ticket table (customer, category, request,
agent, timestamps, SLA / 72-hour / one-hour statuses) and computes KPIs,
rankings, month-over-month comparisons, rule-based findings and data-quality
audits from it.  Every operator takes and returns a DataFrame, so the work is
planned by Catalyst and runs on the cluster; only small configuration tables
are read on the driver.
"""

from slaframe.config import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
