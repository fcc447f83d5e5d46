"""Jobs that train, evaluate and apply the demand and conversion models."""
