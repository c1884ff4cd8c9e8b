"""Scans and sinks: collections, templates, legacy JSON reports and BSON dumps."""
