"""Run a job: python -m rillet JOB DATA_DIR OUTPUT."""

from rillet.cli import main

main()
