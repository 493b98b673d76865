"""Statistical models of creatives and campaigns."""
