"""Models of the registration data, each trained on counts from a few aggregations."""
