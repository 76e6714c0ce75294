"""Entry point for ``python -m adtally.llm`` and ``spark-submit``."""

from adtally import llm
from adtally.cli import main

if __name__ == "__main__":
    main(packages=[llm])
