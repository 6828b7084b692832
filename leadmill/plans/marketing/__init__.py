"""Marketing and sales reports built on the master table."""
