"""Apply a corpus operator to a data folder with ``python -m closecall.llm``."""

from closecall.cli import main
from closecall.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
