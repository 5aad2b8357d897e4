"""Retail plans: silver and gold layers, analytics, quality checks, incremental loads,
layer jobs, sketches, graphs and models over marketplace exports."""
