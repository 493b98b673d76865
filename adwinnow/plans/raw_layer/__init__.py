"""The unified raw layer, built from the primary and fallback sources."""
