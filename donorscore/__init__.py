"""Rule-based bequest-likelihood scoring of CRM donor accounts on Spark."""

__version__ = "0.1.0"
