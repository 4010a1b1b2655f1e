"""DataFrame -> DataFrame operators over the raw and derived tables."""
