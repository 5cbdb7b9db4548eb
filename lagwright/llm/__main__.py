"""Entry point for running corpus jobs with ``python -m lagwright.llm``."""

from lagwright.cli import get_module_jobs, main
from lagwright.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
