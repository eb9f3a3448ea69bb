"""Column-level functions: null markers, code pages, dates, types and export text."""
