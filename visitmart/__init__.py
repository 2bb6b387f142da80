"""A Spark data warehouse for outpatient visits, claims and referrals, with data quality gates."""

__version__ = "0.1.0"
