"""Entry point for ``python -m hfc_analytics`` and ``spark-submit``."""

from hfc_analytics.cli import main

if __name__ == "__main__":
    main()
