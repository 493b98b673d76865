"""Run a corpus job from the command line: ``python -m adwinnow.llm JOB DATA_DIR [options]``."""

from adwinnow.cli import run_job_cli
from adwinnow.llm.jobs import JOBS

run_job_cli({job.__name__: job for job in JOBS}, "adwinnow.llm")
