"""Layer jobs: bronze loads, silver builds, gold marts and analyses."""
