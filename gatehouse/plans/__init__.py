"""Compositions of operators: the retail models, the gated pipeline, jobs and incremental loads."""
