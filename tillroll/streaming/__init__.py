"""Structured Streaming jobs: the same results as the batch jobs, kept up to date as
order files, gateway polls and web-analytics rows arrive. Each keeps its progress in a
checkpoint folder and writes versioned tables, so a restart resumes without loss or
repeats."""
