"""Structured Streaming versions of the jobs: results enriched as they land,
enriched rows routed as they arrive, and the notification feed filtered and
counted as it is delivered.  Every stream resumes from its checkpoint and
ends with the same rows as the batch job over the whole input."""
