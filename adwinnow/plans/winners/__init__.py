"""Winner levels, the scorecard and winner analyses."""
