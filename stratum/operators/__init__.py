"""DataFrame -> DataFrame operators used by the pipelines."""
