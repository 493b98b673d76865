"""Creative lineage and identity resolution."""
