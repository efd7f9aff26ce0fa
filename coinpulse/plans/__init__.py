"""The pipeline's tables and reports, each a DataFrame -> DataFrame function."""
