"""DataFrame -> DataFrame operators over order tables."""
