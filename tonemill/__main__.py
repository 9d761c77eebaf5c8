"""Entry point for ``python -m tonemill`` and for ``spark-submit``."""

from tonemill.cli import main

if __name__ == "__main__":
    main()
