"""Batch operators for subscriptions, stored messages and consumer logs."""
