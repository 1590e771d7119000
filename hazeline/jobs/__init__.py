"""Batch jobs that write their results: training, dashboards, lake maintenance and the end-to-end pipeline."""
