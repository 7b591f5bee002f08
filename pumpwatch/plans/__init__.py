"""Jobs that compose operators to read and publish lake tables."""
