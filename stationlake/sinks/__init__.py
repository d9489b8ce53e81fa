"""The stored summary table and the staging area of a run."""
