"""Jobs that build, publish and audit the master leads table."""
