"""The scheduled daily pipeline that runs all stages in order."""
