"""Run a corpus job from the command line: ``python -m seedline.llm JOB --data-dir FOLDER``."""

from seedline.cli import main
from seedline.llm import jobs

if __name__ == "__main__":
    main(None, jobs)
