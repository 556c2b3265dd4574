"""User registrations and changes."""
