"""kestrel: onboarding-risk analytics on Spark.

Composable DataFrame jobs for spotting risky account applications and keeping
their scoring healthy: data-quality gates, deduplication, sentinel imputation,
behavioural risk scores, an isolation forest stored as a node table, drift
statistics, identity and biometric checks, service health and the same scoring
on Structured Streaming.
"""

from kestrel.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
