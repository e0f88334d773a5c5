"""Jobs on stored tables: read the latest version, apply operators and commit the next version.

Commits are atomic. If a job fails at any point, readers still see the previous version and the job
can be safely rerun.
"""
