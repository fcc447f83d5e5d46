"""Jobs that process the logged exchanges with the pricing service."""
