"""Jobs that price requests from competitor quotes, and reports on those prices."""
