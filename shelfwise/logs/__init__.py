"""Operational logs: job timing logs and web server access logs."""
