"""Entity resolution for people and companies."""
