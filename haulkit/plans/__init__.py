"""The mine's jobs, built from the raw tables with DataFrame operators."""
