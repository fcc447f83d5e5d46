"""Jobs that turn the raw inputs into the prepared catalog, the train set and exports."""
