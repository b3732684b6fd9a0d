"""Operational and financial reports for the relay."""
