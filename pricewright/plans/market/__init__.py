"""Reports on competitor prices and how our prices compare."""
