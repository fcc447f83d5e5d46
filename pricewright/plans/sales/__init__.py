"""Reports on demand, prices paid, promotions, plans and margins."""
