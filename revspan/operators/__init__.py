"""DataFrame -> DataFrame operators of the revenue model."""
