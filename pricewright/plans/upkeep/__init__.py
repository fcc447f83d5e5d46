"""Jobs that keep stored tables up to date as files, quotes and purchases arrive."""
