"""Composed jobs: extracts, loads into the target, run series, audits."""
