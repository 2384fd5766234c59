"""Readers for change tables (batch and stream) and the lookup tables that configure a job."""
