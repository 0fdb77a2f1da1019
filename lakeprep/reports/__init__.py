"""Business reports on services, coverage, taxi trips and sales."""
