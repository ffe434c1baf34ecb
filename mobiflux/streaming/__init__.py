"""Structured Streaming jobs that keep typed tables and province roll-ups current as
delivered files arrive."""
