"""Composite plans: dashboard views, batch answers to logged requests, the daily pipeline."""
