"""Run a corpus job, with ``python -m roadtick.llm`` or ``spark-submit``."""

from roadtick.llm.cli import main

if __name__ == "__main__":
    main()
