"""consentry: consent, access-risk and audit analytics for a digital-identity registry on Spark.

The package turns the registry's tables (people, credentials, consents,
organisations, access requests, audit logs, alerts, violations) into
DataFrame jobs: data-quality checks, policy lookups and risk scoring, batch
change processing of command feeds, operational / trend / audit reports and
Structured Streaming jobs.  Every job is a lazy DataFrame plan; nothing is
collected to the driver.
"""

from consentry.sources.registry import Registry
from consentry.session import build_session

AS_OF = "2025-12-31 23:59:59"

__all__ = ["Registry", "build_session", "AS_OF"]
