"""DataFrame -> DataFrame operators over raw lines and parsed records."""
