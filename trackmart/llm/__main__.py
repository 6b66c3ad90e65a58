"""Command-line entry point for the corpus jobs: `python -m trackmart.llm JOB --data FOLDER`."""

from trackmart.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
