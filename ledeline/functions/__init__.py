"""Column expressions for text, timestamps, JSON Lines, feed XML and keyword digests."""
