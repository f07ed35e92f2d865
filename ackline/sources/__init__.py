"""Message sources: subscriptions (streaming), topics (batch) and tables (streaming or batch)."""
