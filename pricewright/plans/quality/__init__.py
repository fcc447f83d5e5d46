"""Jobs that profile the inputs and detect data quality issues that would distort the features."""
