"""Readers for the maintenance tables and the stores jobs write to."""
