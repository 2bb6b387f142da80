"""Storage layer for pipeline outputs. This package never deletes data written by a previous run."""
