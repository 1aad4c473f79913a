"""Definitions of the source files, the warehouse tables and their constraints."""
