"""Run a job with ``python -m closecall``."""

from closecall.cli import main

if __name__ == "__main__":
    main()
