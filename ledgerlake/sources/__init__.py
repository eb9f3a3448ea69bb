"""Readers: extract files as positioned byte lines, CSV records, warehouse tables."""
