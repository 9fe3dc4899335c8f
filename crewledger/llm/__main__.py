"""Run a corpus job from the command line: ``python -m crewledger.llm JOB SOURCE_DIR``."""

from crewledger.cli import main
from crewledger.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        description="Text corpus preparation on Spark.",
    )
