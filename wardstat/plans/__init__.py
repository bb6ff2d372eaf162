"""Whole reports and jobs, and the catalogue of named queries over a warehouse folder."""
