"""Execution log analysis: latest runs, failures and runtime regressions."""
