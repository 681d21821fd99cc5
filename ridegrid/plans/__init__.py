"""End-to-end jobs over the input tables and the extract-enrich-load plans."""
