"""Entry point for ``python -m missionlake``. This file can also be passed to ``spark-submit``."""

from missionlake.cli import main

if __name__ == "__main__":
    main()
