"""Data sources and sinks: hospital extracts, the staging and exchange stores, and databases."""
