"""Remediation of missing and inconsistent values, with each repair recorded in a fix log."""
