"""Quality checks, policy lookups, risk scoring, change jobs and trigger rules."""
