"""Generic topic operations: producing, consuming, partitioning, archiving and profiling messages."""
