"""Entry point for ``python -m offerlens`` and ``spark-submit offerlens/__main__.py``."""

from offerlens.cli import main

if __name__ == "__main__":
    main()
