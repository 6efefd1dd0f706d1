"""Spend analytics: providers, payroll and expense audits."""
