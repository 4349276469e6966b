"""End-to-end table pipelines: read stored state, compute, write, report."""
