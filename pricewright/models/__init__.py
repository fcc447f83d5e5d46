"""Models trained on the tables, and the price optimisation built on them."""
