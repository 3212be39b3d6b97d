"""The named jobs and reports, each built from operators and functions."""
