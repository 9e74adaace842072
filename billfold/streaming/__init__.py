"""Structured Streaming jobs: the request-quota audit and the billing-event fold."""
