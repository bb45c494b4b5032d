"""Sinks: text lines, labelled outputs and tag-partitioned folders."""
