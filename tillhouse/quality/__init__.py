"""Data quality: reusable checks, declarative model tests and raw table audits."""
