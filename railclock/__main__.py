"""Entry point for ``python -m railclock`` and ``spark-submit``."""

from railclock.cli import main

if __name__ == "__main__":
    main()
