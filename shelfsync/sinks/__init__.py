"""Sinks that write feed files to the output folder and deliver them to the receiver."""
